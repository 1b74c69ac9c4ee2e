"""Runs of repeated words against trying every period at every place."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pennant.llm.repeated_runs import find_runs, strongest_run


def _runs(words):
    """Every maximal stretch of at least six words and four smallest periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                    i <= start and i + n >= start + length and period % q == 0 for i, n, q in found):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words):
    dropped = {i for start, length, period in _runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_trying_every_period(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x y " * 5, "a b " * 3 + "a"]
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(1, 50):
            root = [f"w{rng.randrange(rng.choice((1, 2, 5)))}" for _ in range(rng.randrange(1, 6))]
            words += root * rng.randrange(1, 7) + root[:rng.randrange(len(root) + 1)]
        texts.append("  ".join(words))
    texts.append("one two three " * 20_000)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in find_runs(docs).collect():
        words = [w for w in (texts[row.doc_id] or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        if len(words) < 1000:
            assert ([tuple(r) for r in row.runs], row.collapsed) == (_runs(words), _collapsed(words)), words
        else:
            assert ([tuple(r) for r in row.runs], row.collapsed) == ([(0, 60_000, 3)], "one two three")


def test_the_strongest_run_is_the_first_of_equals(spark):
    texts = ["a b " * 4 + "c " * 6 + "d " * 6, "no run here"]
    found = find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    best = dict(found.select("doc_id", strongest_run(F.col("runs"))).collect())
    assert tuple(best[0]) == (8, 6, 1) and best[1] is None


def test_an_empty_table_gives_an_empty_result(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
