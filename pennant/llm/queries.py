"""The text operators over a folder of tables, one function of (spark, tables_dir) per job.

``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` are read
from the folder as Parquet; every job works on its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import decontamination, language, main_text, near_duplicates, packing, personal_data, quality, \
    ranked_search, text_likelihood, token_counts, toxicity, vector_search
from pennant.tables import load_table

GOOD_FROM = TOXIC_FROM = 0.7
CONTEXT_TOKENS = 4096


def _remainder(divisor: int) -> Column:
    """A fixed, even split of the documents into ``divisor`` parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier; a quarter of the labels is held out."""
    return quality.fit_quality(docs, labels.where(_remainder(4) != 2))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a grammar fitted on two thirds of the labelled ones."""
    held_out = _remainder(3) == 1
    docs, labels = _documents(spark, tables_dir), load_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels.where(~held_out)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by embeddings trained on three quarters of the labelled ones."""
    docs = _documents(spark, tables_dir)
    model = fit_quality(docs, load_table(spark, tables_dir, "labels"))
    return docs.withColumn("score", quality.quality_score(F.col("text"), model)).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by filters built from four fifths of them."""
    held_out = _remainder(5) == 0
    docs = _documents(spark, tables_dir)
    return language.identify_language(docs, language.fit_language(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 words; near copies lie apart."""
    docs = _documents(spark, tables_dir)
    return packing.pack_documents(docs, groups=near_duplicates.near_duplicate_groups(docs))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors of every fiftieth vector, by inner product."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def find_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_documents(spark, tables_dir))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(load_table(spark, tables_dir, "pages"))


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return decontamination.find_benchmark_passages(_documents(spark, tables_dir),
                                                   load_table(spark, tables_dir, "benchmark"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, by a model learned from six sevenths of them."""
    scores = text_likelihood.score_texts(_documents(spark, tables_dir), _remainder(7) != 2)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a model's context.

    The tokenizer lies in the folder that ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_documents(spark, tables_dir), model).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_documents(spark, tables_dir), load_table(spark, tables_dir, "benchmark"))
