"""Packing documents into training sequences by conflict-constrained best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.storage import stored

GROUP_PIECES = 4000


class Bins:
    """Open bins in order of the room they have left, each with its conflict bitmaps."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.order: list[tuple[int, int]] = []      # (room left, bin)
        self.held: list[tuple[int, int]] = []       # per bin: source bits, cluster bits

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest bin that has room and no conflict; ``(bin, start)``.

        ``source`` and ``cluster`` are bitmaps.  The search starts at the
        smallest sufficient room and moves on to the next larger one until a
        bin shares no bit with the piece; without any, a new bin opens.
        """
        for i in range(bisect_left(self.order, (size, -1)), len(self.order)):
            room, bin_ = self.order[i]
            sources, clusters = self.held[bin_]
            if not (sources & source or clusters & cluster):
                del self.order[i]
                break
        else:
            room, bin_, sources, clusters = self.capacity, len(self.held), 0, 0
            self.held.append((0, 0))
        self.held[bin_] = sources | source, clusters | cluster
        if room > size:
            insort(self.order, (room - size, bin_))
        return bin_, self.capacity - room


def _pack(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id", "piece"], ascending=[False, True, True])
        bits = lambda column: [0 if code < 0 else 1 << int(code) for code in pd.factorize(column)[0]]
        bins = Bins(capacity)
        placed = [bins.place(*row) for row in zip(group["size"].tolist(), bits(group["source"]),
                                                  bits(group["cluster"]))]
        group["bin"] = [b for b, _ in placed]
        group["start"] = [s for _, s in placed]
        return group[["doc_id", "piece", "first_word", "size", "group", "bin", "start"]]

    return run


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pack_documents(docs: DataFrame, capacity: int = 2048, sources_together: bool = False,
                   groups: DataFrame | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Returns ``doc_id, piece, first_word, size, bin_id, start``: words
    ``first_word`` to ``first_word + size`` of the document lie at ``start`` of
    sequence ``bin_id``.  Sequences hold ``capacity`` words.  A longer document
    is cut into full pieces, each a sequence of its own, and a rest.  Two pieces
    of one source never share a sequence, nor do pieces of equal texts or, with
    ``groups`` (``doc_id, component_id``), pieces of one group of documents;
    ``sources_together`` lifts the first rule.  A null source conflicts with
    nothing.  A document without words takes no room and gets a row with null
    ``bin_id``.

    Rests are dealt by hash into groups of about ``GROUP_PIECES``, each packed
    by itself, largest piece first; a frequent source spreads evenly over them.
    """
    text = F.col("text").cast("string")
    source = F.lit(None).cast("string") if sources_together else F.col("source").cast("string")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"),
                        F.xxhash64(text).alias("cluster"), word_count(text).alias("words"))
    if groups is not None:
        # rows that repeat a doc_id count as one group
        groups = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
        sized = sized.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("component_id", "cluster")) \
            .drop("component_id")
    sized = stored(sized, "document-sizes")
    words, full = F.col("words"), F.floor(F.col("words") / capacity)
    whole = sized.where(words >= capacity) \
        .select("doc_id", F.explode(F.sequence(F.lit(0).cast("long"), full - 1)).alias("piece")) \
        .select("doc_id", "piece", (F.col("piece") * capacity).alias("first_word"),
                F.lit(capacity).cast("long").alias("size"),
                F.concat_ws("-", F.lit("full"), "doc_id", "piece").alias("bin_id"),
                F.lit(0).cast("long").alias("start"))
    rests = sized.where(words % capacity > 0)
    deals = max(1, rests.count() // GROUP_PIECES)
    rests = rests.select("doc_id", full.alias("piece"), (full * capacity).alias("first_word"),
                         (words % capacity).alias("size"), "source", "cluster",
                         F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(deals)).alias("group"))
    packed = rests.groupBy("group").applyInPandas(
        _pack(capacity), "doc_id long, piece long, first_word long, size long, group long, bin long, start long") \
        .select("doc_id", "piece", "first_word", "size",
                F.concat_ws("-", F.lit("mixed"), "group", "bin").alias("bin_id"), "start")
    nothing = sized.where("words = 0").select(
        "doc_id", *[F.lit(0).cast("long").alias(c) for c in ("piece", "first_word", "size")],
        F.lit(None).cast("string").alias("bin_id"), F.lit(None).cast("long").alias("start"))
    return whole.unionAll(packed).unionAll(nothing)
