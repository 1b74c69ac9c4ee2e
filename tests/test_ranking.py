"""Numbering within groups matches a window row_number for any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pennant.operators.ranking import number_within_groups


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_positions_match_row_number(spark, parts):
    rnd = random.Random(parts)
    keys = {(rnd.randrange(3), "".join(rnd.choice("ab湖 ,") for _ in range(rnd.randrange(0, 6))))
            for _ in range(400)}
    df = spark.createDataFrame(sorted(keys), "g int, k string").repartition(5)
    got = number_within_groups(df, "g", ["k"], num_partitions=parts)
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(got.collect()) == sorted(expected.select("g", "k", "pos").collect())


def test_one_hot_group_is_spread_over_partitions(spark):
    df = spark.range(0, 3000).select(F.lit(0).alias("g"), F.format_string("%06d", "id").alias("k"))
    got = number_within_groups(df, "g", ["k"], num_partitions=6)
    per_part = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_part) > 1
    assert sorted(r.pos for r in got.collect()) == list(range(1, 3001))


def test_positions_with_many_default_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        df = spark.range(0, 500).select((F.col("id") % 3).cast("int").alias("g"),
                                        F.format_string("%04d", "id").alias("k"))
        got = number_within_groups(df, "g", ["k"])
        expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")))
        assert sorted(got.collect()) == sorted(expected.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
