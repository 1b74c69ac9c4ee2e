"""Runs of repeated word sequences inside documents, found with suffix trees.

A run is a stretch of words that repeats one short sequence several times and
cannot be extended by either neighbouring word.  Every run holds a Lyndon word as
its repeated sequence: one that begins at some word and ends before the next
suffix that is smaller (or, in the opposite order, larger).  So each word gives
two candidates.  How far a candidate's period holds to the right and to the left
is the longest common extension of two places, which suffix trees of the words and
of their reversal answer in constant time.

Trees are built only over stretches whose five-word sequences all occur again
within the stretch; no run of at least six words and four periods lies outside
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.text_arrays import text_chunks

LEAST_WORDS = 6
LEAST_REPEATS = 4
_GRAM = 5       # words that a run of the least size repeats one period later


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 on.

    ``rank`` is each suffix's place in sorted order.
    """

    def __init__(self, numbers: list[int]):
        self.rank, shallowest = self._tour(*self._build(numbers + [0]))
        # minima over spans of 1, 2, 4, ... neighbours, so that two lookups answer any span
        self._minima = [shallowest]
        while len(self._minima[-1]) > 1 << (len(self._minima) - 1):
            last, step = self._minima[-1], 1 << (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _build(numbers: list[int]):
        """Parent, first place in the text and end of every node's label; leaves have no end."""
        width = max(numbers) + 1
        parent, start, end, link = [0], [0], [0], [0]
        child: dict[int, int] = {}
        node = edge = length = waiting = 0
        for at, number in enumerate(numbers):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + numbers[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(parent)
                    parent.append(node)
                    start.append(at)
                    end.append(0)
                    link.append(0)
                    made = node
                else:
                    begin = start[below]
                    size = (end[below] or at + 1) - begin
                    if length >= size:
                        edge += size
                        length -= size
                        node = below
                        continue
                    if numbers[begin + length] == number:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    made = child[key] = len(parent)
                    parent += (node, made)
                    start += (begin, at)
                    end += (begin + length, 0)
                    link += (0, 0)
                    parent[below] = made
                    start[below] = begin + length
                    child[made * width + numbers[begin + length]] = below
                    child[made * width + number] = made + 1
                if unlinked:
                    link[unlinked] = made
                unlinked = made
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        return np.array(parent), np.array(start), np.array(end), np.array(numbers)

    @staticmethod
    def _tour(parent: np.ndarray, start: np.ndarray, end: np.ndarray, numbers: np.ndarray):
        """An Euler tour: each suffix's rank, and the depth where the way to the next leaf turns."""
        total = len(numbers)
        order = np.lexsort((-numbers[start[1:]], parent[1:])) + 1       # children, last one first
        bounds = np.searchsorted(parent[order], np.arange(len(parent) + 1)).tolist()
        size = np.where(end > 0, end, total) - start
        order, leaf, size = order.tolist(), (end == 0).tolist(), size.tolist()
        leaf[0] = False
        suffixes, turns = [], []
        stack, depths = [0], [0]
        above = [0]
        while stack:
            node, depth, turn = stack.pop(), depths.pop(), above.pop()
            if leaf[node]:
                suffixes.append(total - depth)
                turns.append(turn)
                continue
            children = order[bounds[node]:bounds[node + 1]]
            for below in children:
                stack.append(below)
                depths.append(depth + size[below])
                above.append(depth)
            # the first leaf below is reached from where the way came to this node
            above[-1] = turn
        rank = np.empty(total, np.int64)
        rank[suffixes] = np.arange(total)
        return rank, np.array(turns, np.int64)

    def common(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two different places have in common."""
        low, high = np.sort(np.stack([self.rank[first], self.rank[second]]), axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            minima = self._minima[k]
            out[own] = np.minimum(minima[low[own] + 1], minima[high[own] + 1 - (1 << k)])
        return out


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value; the last one has none and is left out."""
    values = values.tolist()
    found, waiting = [0] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return np.array(found[:-1])


def runs_of(numbers: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """``start, length, period`` of every run, one per row, by start, then period.

    Equal numbers stand for equal words.  The period is a run's smallest one;
    ``least_repeats`` must be at least 2.
    """
    n = len(numbers)
    _, numbers = np.unique(numbers, return_inverse=True)
    ahead, behind = SuffixTree((numbers + 1).tolist()), SuffixTree((numbers[::-1] + 1).tolist())
    start = np.tile(np.arange(n), 2)
    # the rank of the empty suffix is the smallest; in the opposite order it ends no sequence
    follower = np.concatenate([_next_smaller(ahead.rank), _next_smaller(-ahead.rank)])
    own = (follower > start) & (follower < n)
    start, follower = start[own], follower[own]
    period = follower - start
    right = ahead.common(start, follower)
    left = behind.common(n - start, n - follower)
    found = np.stack([start - left, left + period + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least_words, least_repeats * period)], axis=0)


def _stretches(grams: np.ndarray, place: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of the stretches in which every sequence occurs twice or more."""
    group = text_of
    while True:
        order = np.lexsort((grams, group))
        same = (grams[order[1:]] == grams[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
        again = np.zeros(len(grams), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        done = again.all()
        grams, place, group = grams[again], place[again], group[again]
        new = np.ones(len(grams), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(group) != 0)
        if done:
            first = np.flatnonzero(new)
            return list(zip(place[first].tolist(), place[np.append(first[1:], len(place)) - 1].tolist())) \
                if len(first) else []
        group = np.cumsum(new)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: the runs of each text, and its words without the repeats."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            words = texts.words()
            hashes, counts = words.hashes(), words.counts()
            grams, text_of = words.shingles(_GRAM, hashes)
            # a text with fewer words than a sequence gives one as well, but holds no run
            place = np.arange(len(grams)) - np.searchsorted(text_of, text_of) + words.bounds[:-1][text_of]
            runs: list[list[dict]] = [[] for _ in counts]
            dropped = np.zeros(len(words) + 1, np.int64)
            for first, last in _stretches(grams, place, text_of):
                text = int(np.searchsorted(words.bounds, first, "right")) - 1
                for start, length, period in (runs_of(hashes[first:last + _GRAM]) + [first, 0, 0]).tolist():
                    runs[text].append({"start": start - int(words.bounds[text]), "length": length, "period": period})
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
            kept = np.cumsum(dropped)[:-1] == 0
            data = texts.data.tobytes()
            collapsed = []
            for i in range(len(texts)):
                own = slice(words.bounds[i], words.bounds[i + 1])
                collapsed.append(b" ".join([data[a:b] for a, b in zip(words.starts[own][kept[own]].tolist(),
                                                                      words.ends[own][kept[own]].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array(runs, _RUNS),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs``.

    Words are runs of bytes other than ASCII white space, compared exactly and
    numbered from 0.  ``runs`` lists every run of at least six words and four
    periods as ``start, length, period``, by start, then period.  ``collapsed``
    is the text with one space between words and each run cut down to its first
    period.  A null or empty text has no runs and collapses to an empty text;
    rows that repeat a ``doc_id`` each get a row of their own.

    A task holds one text at a time, and about 300 bytes for each word of its
    longest repetitive stretch.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_found, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                    "collapsed string")


def strongest_run(runs):
    """Of a column of runs the one that repeats its period most often, the first of equals; null without any."""
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.size(runs)), better)
