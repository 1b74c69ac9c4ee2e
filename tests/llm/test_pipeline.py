"""The whole pipeline from raw documents to packed sequences, and its stages on tables with odd columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pennant.llm import toxicity

CLASHING = ("quality", "label_doc", "dropped_id", "leak_id", "component_id", "toxic", "score", "id", "a")


def test_documents_become_sequences(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = packed.select("doc_id").distinct().join(docs, "doc_id")
    assert 0 < kept.count() < docs.count()
    assert kept.where("text <> ''").count() == kept.select("text").where("text <> ''").distinct().count()
    room = packed.where("bin_id is not null").groupBy("bin_id").agg(F.sum("size").alias("n")).agg(F.max("n")).first()[0]
    assert 0 < room <= 2048


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_with_clashing_names(spark, sf_small, name, stage):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = docs.withColumns({c: F.lit(i) for i, c in enumerate(CLASHING)})
    result = stage(spark, odd, sf_small)
    assert result.columns == odd.columns and 0 < result.count() <= docs.count()
    assert stage(spark, odd.limit(0), sf_small).count() == 0


def test_a_threat_needs_somebody_it_is_aimed_at(spark):
    examples = [(i, f"a calm text number {i} about the weather", 0) for i in range(9)] + [(10, "you idiot", 1)]
    labels = spark.createDataFrame([(i, y) for i, _, y in examples] + [(1, 0), (11, 1), (3, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in examples], "doc_id long, text string, toxic string")
    sample = toxicity.labelled_sample(docs, labels)
    assert sorted(tuple(r) for r in sample.collect()) == sorted(examples)
    harmless = ["They beat the visitors in the final", "You can beat the eggs and sugar", "he hurt his knee last week", None]
    hostile = ["I will kill you", "you stupid idiot"]
    scores = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(harmless + hostile)), "doc_id long, text string"),
                                     toxicity.fit_toxicity(sample)).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in scores] == [False] * 4 + [True] * 2
