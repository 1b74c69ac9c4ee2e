"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pennant.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    total = sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 25 + (75 * sum(c.values()) * len(docs)) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1)))
                        * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def test_the_best_documents_equal_scoring_all(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Été", "x9", "漢字"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, text(rng.choice((1, 5, 40, 400)))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(30)]                  # ties, more than are listed
    docs += [(700, None), (701, ""), (702, ".,-"), (703, "W1 w1-w1_w1!" * 5000), (5, "w3 with a repeated id")]
    items = [(i, text(rng.choice((1, 8, 30)))) for i in range(40)]
    items += [(50, docs[7][1]), (51, "never seen"), (52, ""), (53, "w1 w1 w1 W1")]
    found = rank_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
                           .repartition(5), spark.createDataFrame(items + [(None, "w1"), (60, None)],
                                                                  "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 7)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(docs.limit(0), items).collect() == []
