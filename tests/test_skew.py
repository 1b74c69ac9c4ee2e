"""A team holding a third of all lines: the shuffle-join path splits it and stays exact."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pennant.operators import asof, profiles
from pennant.operators.lookup import TeamLookup, rename_and_tag
from pennant.operators.titles import count_titles_renamed
from pennant.sources.finals import valid_finals

from helpers import QUIRK_ALIASES, QUIRK_AREAS, T0, aliases_df, areas_df, lines_df

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _skewed_finals(spark, n=30000):
    # Made-up finals: team B (renamed to C) wins a third of them, the rest spread over 500 teams.
    return spark.range(n).select(
        (F.lit(1960) + F.col("id") % 30).cast("int").alias("season"),
        F.when(F.col("id") % 3 == 0, F.lit("B"))
        .otherwise(F.concat(F.lit("T"), (F.col("id") % 500).cast("string"))).alias("champion"),
        F.concat(F.lit("R"), (F.col("id") % 7).cast("string")).alias("runner_up"),
    ).repartition(16)


def test_hot_team_is_split_on_the_shuffle_join_path(spark):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    finals = _skewed_finals(spark)
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        shuffled_lookup = TeamLookup.store(aliases, areas)
        joined = rename_and_tag(finals, aliases, areas, lookup=shuffled_lookup)
        counts = joined.groupBy("champion", "area").count()
        rows = counts.collect()
        plan = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    broadcast_rows = rename_and_tag(finals, aliases, areas,
                                    lookup=TeamLookup.store(aliases, areas)) \
        .groupBy("champion", "area").count().collect()
    assert sorted(rows, key=str) == sorted(broadcast_rows, key=str)
    assert sum(r["count"] for r in rows) == 30000
    assert {r["count"] for r in rows if r.champion == "C" and r.area == "E"} == {6000}


def test_pre_aggregated_count_sees_one_row_per_name(spark):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    counts = count_titles_renamed(_skewed_finals(spark), aliases, areas)
    rows = counts.collect()
    assert sum(r.titles for r in rows) == 30000
    assert {(r.champion, r.area, r.titles) for r in rows if r.champion == "C"} == {
        ("C", None, 4000), ("C", "E", 6000)}


def test_history_of_a_season_delivered_very_often(spark):
    rng = random.Random(8)
    years = [2000 if rng.random() < 0.9 else rng.randrange(1990, 1995) for _ in range(4000)]
    lines = [f"{year},4.1-4.9,{rng.choice('AAAB')},4-0,C" for year in years]
    finals = valid_finals(lines_df(spark, lines))
    want, last = [], {}
    for number, line in enumerate(lines, 1):
        year, champion = int(line[:4]), line.split(",")[2]
        if last.get(year, (0, None))[1] != champion:
            last[year] = (last.get(year, (0,))[0] + 1, champion)
            want.append((year, *last[year], T0 + dt.timedelta(seconds=number - 1)))
    until = {(year, version - 1): start for year, version, _, start in want}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")       # keep all ranges, however small
    try:
        rows = profiles.season_history(finals).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted((r.year, r.version, r.champion, r.valid_from, r.valid_to) for r in rows) == \
        sorted((year, version, champion, start, until.get((year, version))) for year, version, champion, start in want)


def test_what_every_task_gets_does_not_grow_with_the_seasons(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append(df.count()) or df)
    finals = valid_finals(lines_df(spark, [f"{year},4.1-4.9,A,4-0,C" for year in range(1000, 1600)] * 2))
    assert profiles.season_history(finals).count() == 600
    names = aliases_df(spark, [(f"old {i}", "new") for i in range(600)])
    assert asof.alias_pieces(names).count() == 600
    assert max(sent) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
