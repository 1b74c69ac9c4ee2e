"""Benchmark passages inside documents, by SimHash fingerprints of item-sized windows.

A multi-index over blocks of the fingerprints finds every benchmark item within
a Hamming radius of a window; an exact similarity of weighted word shingles
then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.storage import stored
from pennant.llm.text_arrays import Texts, text_chunks

WIDTH = 5                   # words in a shingle
BLOCKS, BLOCK_RADIUS = 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
ITEMS_AT_ONCE = 20_000

_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FILTER_BITS = 22


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Full-width shingles of each text, in order, and where each text's begin."""
    words = texts.words(_BREAKS)
    n = words.counts()
    hashes, text_of = words.shingles(WIDTH)
    keep = n[text_of] >= WIDTH
    return hashes[keep], np.concatenate([[0], np.cumsum(np.maximum(n - WIDTH + 1, 0))])


def fingerprints(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of each non-empty window ``hashes[start:end]``."""
    size = ends - starts
    first = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(first - starts, size)
    bits = np.unpackbits(hashes[at].view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
    sums = np.add.reduceat((2 * bits - 1) * weights[at, None].astype(np.float32), first, axis=0)
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Shingles, weights and fingerprints of some benchmark items."""

    ids: np.ndarray
    hashes: np.ndarray          # all items' shingles, item by item
    bounds: np.ndarray
    known: np.ndarray           # the distinct shingles, sorted, with their weights
    weights: np.ndarray
    prints: np.ndarray
    near: tuple[tuple[np.ndarray, np.ndarray], ...]     # per block: items near each byte value

    @staticmethod
    def of(items: pa.Table) -> "BenchmarkIndex":
        ids, hashes, sizes = [], [], []
        column = items.column(1)
        for texts in text_chunks(column):
            found, bounds = _shingles(texts)
            hashes.append(found)
            sizes.append(np.diff(bounds))
            ids.append(items.column(0).to_numpy()[texts.first:texts.first + len(texts)])
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        ids, hashes, sizes = join(ids, np.int64), join(hashes, np.uint64), join(sizes, np.int64)
        ids, sizes = ids[sizes > 0], sizes[sizes > 0]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        known, n = np.unique(hashes, return_counts=True)
        weights = np.log1p(max(len(ids), 1) / n)        # a phrase of many items says little about one
        prints = fingerprints(hashes, weights[np.searchsorted(known, hashes)], bounds[:-1], bounds[1:]) \
            if len(ids) else np.zeros(0, np.uint64)
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        near = []
        differing = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
        for b in range(BLOCKS):
            value, item = np.nonzero(differing[np.arange(256)[:, None] ^ blocks[None, :, b]] <= BLOCK_RADIUS)
            near.append((np.searchsorted(value, np.arange(257)), item))
        return BenchmarkIndex(ids, hashes, bounds, known, weights, prints, tuple(near))

    def near_items(self, print_: np.uint64) -> np.ndarray:
        """All items whose fingerprint differs from ``print_`` in at most ``RADIUS`` bits.

        If no block of two fingerprints agrees up to ``BLOCK_RADIUS`` bits, they
        differ in more than ``RADIUS`` bits altogether, so the blocks miss none.
        """
        values = np.array([print_]).view(np.uint8).tolist()
        found = np.unique(np.concatenate([item[at[v]:at[v + 1]] for (at, item), v in zip(self.near, values)]))
        return found[np.bitwise_count(self.prints[found] ^ print_) <= RADIUS]

    def weight(self, hashes: np.ndarray) -> np.ndarray:
        """Weights of shingles; one that no item has weighs as much as one that a single item has."""
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[place] == hashes, self.weights[place], np.log1p(len(self.ids)))

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Shared weight over total weight of the distinct shingles of a window and an item."""
        window, own = np.unique(window), np.unique(self.hashes[self.bounds[item]:self.bounds[item + 1]])
        shared = self.weight(np.intersect1d(window, own, assume_unique=True)).sum()
        return float(shared / (self.weight(window).sum() + self.weight(own).sum() - shared))


def _matches(index: BenchmarkIndex, least: float):
    """Arrow task: the benchmark items found in each text."""
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[index.hashes >> np.uint64(64 - _FILTER_BITS)] = True
    order = np.argsort(index.hashes, kind="stable")
    sorted_hashes = index.hashes[order]
    item_of = np.repeat(np.arange(len(index.ids)), np.diff(index.bounds))[order]
    offset = order - index.bounds[item_of]

    def found_in(hashes: np.ndarray) -> dict[int, tuple[float, int]]:
        at = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(sorted_hashes, hashes[at], side) for side in ("left", "right"))
        n = high - low
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
        # the window that puts the shared shingle where the item has it
        start = np.repeat(at, n) - offset[entry]
        end = start + np.diff(index.bounds)[item_of[entry]]
        windows = np.unique(np.stack([np.maximum(start, 0), np.minimum(end, len(hashes))], axis=1), axis=0)
        best: dict[int, tuple[float, int]] = {}
        if len(windows):
            prints = fingerprints(hashes, index.weight(hashes), windows[:, 0], windows[:, 1])
            for (a, b), print_ in zip(windows, prints):
                for item in index.near_items(print_):
                    if (score := index.similarity(hashes[a:b], item)) >= least:
                        best[item] = max(best.get(item, (0.0, 0)), (score, -int(a)))
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_chunks(batch.column(1)):
                hashes, bounds = _shingles(texts)
                hit = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
                for i in np.unique(np.searchsorted(bounds, hit, "right") - 1):
                    doc = batch.column(0)[texts.first + int(i)].as_py()
                    rows += [(doc, int(index.ids[item]), -at, score)
                             for item, (score, at) in found_in(hashes[bounds[i]:bounds[i + 1]]).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in
                 enumerate((pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "item_id", "first_word", "similarity"])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """``doc_id, item_id, first_word, similarity``: each benchmark item found in each document.

    Words are runs of letters and digits in lower case, shingles have five
    words, and windows are as long as the item.  A window without any shingle of
    an item cannot be similar to it, so only windows over a shared shingle are
    fingerprinted.  Of several places in one document the most similar one is
    reported, and of equals the first.  Items with fewer than five words are
    too short to tell a leak from ordinary text and are left out, as are null
    texts.  The benchmark is read in blocks of at most ``ITEMS_AT_ONCE`` items.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = benchmark.where("text is not null and item_id is not null") \
        .select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    n_blocks = max(1, -(-items.count() * 5 // (ITEMS_AT_ONCE * 4)))
    found = None
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        index = BenchmarkIndex.of(own.orderBy("item_id").toArrow())
        if len(index.ids):
            part = texts.mapInArrow(_matches(index, least),
                                    "doc_id long, item_id long, first_word long, similarity double")
            found = part if found is None else found.unionAll(part)
    if found is None:
        found = docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, first_word long, similarity double")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = stored(find_benchmark_passages(docs, benchmark, least).select("doc_id").distinct(), "leaked-ids")
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")
