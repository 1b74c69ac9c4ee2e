"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pennant.session import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs no more than the tasks it was running.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
