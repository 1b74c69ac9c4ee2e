"""Ranked search of whole documents for many queries at once, over bit-sliced Bloom signatures.

Documents are taken in blocks.  A block's signature has one bitmap over its
documents per hash slot; a term's slots, combined, mark every document that may
hold it, and some that do not.  Terms are entered once more for every doubling of
their occurrences, so the marks also bound how often a term occurs.  The marks,
weighted and summed, give an upper bound of each document's score for each query.
Every document whose bound reaches the lowest score still listed is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.storage import stored
from pennant.llm.text_arrays import Texts, distinct_per_text, mix, text_chunks

QUERIES_AT_ONCE = 10_000
SLOTS_PER_TERM = 16         # signature slots for each distinct term of an average document
PROBES = 3                  # slots that a term is entered in

# Bytes that end a term: ASCII without letters and digits.
ENDS_TERM = np.ones(256, bool)
ENDS_TERM[0x80:] = False
for low, high in (b"09", b"AZ", b"az"):
    ENDS_TERM[low:high + 1] = False


@dataclass
class Queries:
    """Some queries as rows of terms: ``times[i, t]`` is how often query ``i`` has term ``t``."""

    ids: np.ndarray
    terms: np.ndarray           # hashes of the distinct terms, ascending
    query_of: np.ndarray        # the distinct (query, term) pairs
    term_of: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Queries":
        """Queries from the columns ``item_id`` and ``text``."""
        hashes, query_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for texts in text_chunks(table.column(1)):
            words = texts.lowered().words(ENDS_TERM)
            hashes.append(words.hashes())
            query_of.append(texts.first + np.repeat(np.arange(len(texts)), words.counts()))
        terms, term_of = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, times = np.unique(np.stack([np.concatenate(query_of), term_of]), axis=1, return_counts=True)
        return cls(table.column(0).to_numpy(), terms, pairs[0], pairs[1], times)


@dataclass
class Statistics:
    """What a score needs to know about all documents."""

    n_docs: int                 # documents with at least one term
    n_terms: int                # all their terms, with repeats
    weights: np.ndarray         # int64, one per query term

    @classmethod
    def of(cls, n_docs: int, n_terms: int, holding: np.ndarray) -> "Statistics":
        """``holding`` is the number of documents that hold each query term."""
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding]
        return cls(n_docs, n_terms, np.array(weights, np.int64))

    def lengths(self, n: np.ndarray) -> np.ndarray:
        """The part of the score that grows with a document's length."""
        return 25 + (75 * n * self.n_docs) // max(self.n_terms, 1)


def impact(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How much ``times`` occurrences count in a document; more of them never count less."""
    return (1_000_000_000 * times) // (1000 * times + 8 * lengths)


@dataclass
class Block:
    """The distinct terms of some documents, by document, then hash."""

    ids: np.ndarray
    sizes: np.ndarray           # terms of each document, with repeats
    hashes: np.ndarray
    doc_of: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: Texts) -> "Block":
        words = texts.lowered().words(ENDS_TERM)
        hashes, doc_of = words.hashes(), np.repeat(np.arange(len(texts)), words.counts())
        order = np.lexsort((hashes, doc_of))
        hashes, doc_of = hashes[order], doc_of[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (doc_of[1:] != doc_of[:-1])
        at = np.flatnonzero(new)
        return cls(ids, words.counts(), hashes[at], doc_of[at], np.diff(np.append(at, len(hashes))))


def _slots(terms: np.ndarray, level: int, n_slots: int) -> list[np.ndarray]:
    return [(mix(terms + np.uint64(level * PROBES + probe + 1)) % np.uint64(n_slots)).astype(np.int64)
            for probe in range(PROBES)]


def _signature(block: Block, level: int, n_slots: int) -> np.ndarray:
    """One bitmap over the block's documents per slot, of the terms with at least ``2 ** level`` occurrences."""
    often = block.times >= 1 << level
    marks = np.zeros((n_slots, len(block.ids)), bool)
    for slots in _slots(block.hashes[often], level, n_slots):
        marks[slots, block.doc_of[often]] = True
    return np.packbits(marks, axis=1)


def upper_bounds(block: Block, queries: Queries, statistics: Statistics) -> np.ndarray:
    """For every query and document a score that the exact one does not exceed."""
    lengths = statistics.lengths(block.sizes)
    bounds = np.zeros((len(queries.ids), len(block.ids)))
    weighted = (statistics.weights[queries.term_of] * queries.times).astype(float)
    n_slots = 1 << int(SLOTS_PER_TERM * len(block.hashes) / max(len(block.ids), 1)).bit_length()
    before = np.zeros(len(lengths), np.int64)
    for level in range(int(block.times.max(initial=0)).bit_length()):
        slices = _signature(block, level, n_slots)
        first, *others = _slots(queries.terms, level, n_slots)
        maybe = slices[first]
        for slots in others:
            maybe &= slices[slots]
        held = np.flatnonzero(maybe.any(axis=1))
        place = np.full(len(queries.terms), -1)
        place[held] = np.arange(len(held))
        used = place[queries.term_of] >= 0
        weights = np.zeros((len(queries.ids), len(held)))
        weights[queries.query_of[used], place[queries.term_of[used]]] = weighted[used]
        most = impact(np.full(len(lengths), (2 << level) - 1), lengths)
        # whole numbers below 2 ** 53: sums of doubles are exact
        bounds += weights @ np.unpackbits(maybe[held], axis=1, count=len(lengths)).astype(float) * (most - before)
        before = most
    return bounds


def exact_scores(block: Block, queries: Queries, statistics: Statistics, query: np.ndarray,
                 doc: np.ndarray) -> np.ndarray:
    """The score of each pair of a query and a document of the block."""
    known = np.searchsorted(queries.terms, block.hashes)
    known[known == len(queries.terms)] = 0
    own = queries.terms[known] == block.hashes
    keys = block.doc_of[own] * len(queries.terms) + known[own]
    times = block.times[own]
    firsts = np.searchsorted(queries.query_of, np.arange(len(queries.ids) + 1))
    n = np.diff(firsts)[query]
    pair = np.repeat(np.arange(len(query)), n)
    entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - firsts[query], n)
    wanted = doc[pair] * len(queries.terms) + queries.term_of[entry]
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    found = np.flatnonzero(keys[at] == wanted) if len(keys) else np.zeros(0, np.int64)
    entry, pair, at = entry[found], pair[found], at[found]
    parts = statistics.weights[queries.term_of[entry]] * queries.times[entry] * \
        impact(times[at], statistics.lengths(block.sizes)[doc[pair]])
    scores = np.zeros(len(query), np.int64)
    np.add.at(scores, pair, parts)
    return scores


class Best:
    """The ``k`` best documents of every query so far."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(n_queries, np.int64)       # a score below this can no longer be listed

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        order = order[score[order] > 0]
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.doc, self.score = query[kept], doc[order][kept], score[order][kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[order][last]


def _statistics(terms: np.ndarray):
    """Arrow task: documents that hold each query term; under -1 and -2 all documents and all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals = np.zeros(len(terms), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                words = texts.lowered().words(ENDS_TERM)
                hashes, n = words.hashes(), words.counts()
                totals += [np.count_nonzero(n), n.sum()]
                at = np.searchsorted(terms, hashes)
                at[at == len(terms)] = 0
                own = terms[at] == hashes if len(terms) else np.zeros(0, np.int64)
                found, _ = distinct_per_text(at[own], np.repeat(np.arange(len(texts)), n)[own])
                holding += np.bincount(found, minlength=len(terms))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(len(terms)), [-1, -2])), pa.array(np.concatenate([holding, totals]))],
            names=["term", "n"])

    return run


def _ranked(queries: Queries, statistics: Statistics, k: int):
    """Arrow task: the best documents of each query among the task's own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_chunks(batch.column(1)):
                block = Block.of(ids[texts.first:texts.first + len(texts)], texts)
                bounds = upper_bounds(block, queries, statistics)
                # the most promising ones first, which raises what the others must reach
                first = np.argpartition(-bounds, min(k, bounds.shape[1]) - 1, axis=1)[:, :k]
                open_ = np.zeros(bounds.shape, bool)
                np.put_along_axis(open_, first, True, axis=1)
                for chosen in (open_, ~open_):
                    query, doc = np.nonzero(chosen & (bounds >= best.least[:, None]))
                    best.add(query, block.ids[doc], exact_scores(block, queries, statistics, query, doc))
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids[best.query]), pa.array(best.doc), pa.array(best.score)],
            names=["item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query in ``items``.

    Terms are runs of letters and digits, with A-Z in lower case and every
    character beyond ASCII taken as a letter.  A score sums, over the query's
    terms with repeats, the term's weight (rarer terms weigh more) times its
    occurrences in the document, damped by their number and the document's
    length; all of it in whole numbers.  Equal scores are ordered by ``doc_id``.

    Null texts and ids take no part; documents without a common term are not
    listed, so a query may have fewer than ``k`` rows or none.  Rows that repeat
    a ``doc_id`` are ranked one by one; of items that repeat an ``item_id`` the
    one with the smallest text counts.  Items are read in blocks of about
    ``QUERIES_AT_ONCE``, each of which is held by every task and searched in one
    pass over the documents.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("text").cast("string").alias("text"))
    items = stored(items.where("item_id is not null and text is not null")
                   .groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")), "queries")
    n_blocks = max(1, -(-items.count() // QUERIES_AT_ONCE))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(n_blocks):
        queries = Queries.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == number).toArrow())
        if not len(queries.terms):
            continue
        counts = texts.mapInArrow(_statistics(queries.terms), "term long, n long").groupBy("term").agg(F.sum("n"))
        counts = dict(counts.toArrow().to_pandas().itertuples(index=False))
        if not counts.get(-1):
            continue
        statistics = Statistics.of(int(counts[-1]), int(counts[-2]),
                                   np.array([counts[t] for t in range(len(queries.terms))]))
        found = found.unionAll(texts.mapInArrow(_ranked(queries, statistics, k),
                                                "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
