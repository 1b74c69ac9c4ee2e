"""Titles rolled up over areas, competitions and decades, and sketches of the champions of each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, RECORDS_CTE, with_parts
from pennant.operators.dictionaries import current_aliases
from pennant.operators.lookup import DEFAULT_SINCE
from pennant.operators.teams import distinct_records, tagged_counts

# Size of a sketch: 2 ** 14 registers give a standard error of 0.8 % in at most 16 KB.
SKETCH_BITS = 14


def titles_rollup(records: DataFrame, aliases: DataFrame, areas: DataFrame, since: int = DEFAULT_SINCE) -> DataFrame:
    """``level, area, competition, decade, titles, champions``, with a row for every subtotal.

    Level 3 has one row per area, competition and decade, level 2 per area and
    competition, level 1 per area, and level 0 is the grand total.  A null area or
    decade is a value of its own; only ``level`` tells it from a subtotal.  A team
    that won in two decades counts once in their subtotal.  Each record counts
    once; those without a champion are left out.

    Records are first counted per champion, so the subtotals are built from that
    much smaller table, and distinct champions are found by a grouping on the
    champion, never in one task.
    """
    decade = (F.floor(F.col("season") / 10) * 10).cast("int").alias("decade")
    recs = distinct_records(records.select("record_id", "competition", "season", "champion")) \
        .where(F.col("champion").isNotNull()).select("competition", "season", decade, "champion")
    counts = tagged_counts(recs, aliases, areas, since, ("competition", "decade"))
    keys = ("area", "competition", "decade")
    return counts.rollup(*keys).agg(
        # grouping_id has a bit for every column that a row does not group by: 0, 1, 3 or 7
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.sum("titles").cast("bigint").alias("titles"), F.count_distinct("champion").alias("champions"),
    ).select("level", *keys, "titles", "champions")


def champion_sketches(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """``season, sketch``: a HyperLogLog sketch of the renamed champions of each season.

    Records without a champion or season are left out; repeated records change
    nothing.  Sketches can be stored and merged later, so counts over any
    seasons need no second look at the records.
    """
    won = records.where("champion is not null and season is not null").select("season", "champion").distinct()
    current = current_aliases(aliases).select(F.col("old_name").alias("champion"), "new_name")
    return won.join(current, "champion", "left").groupBy("season").agg(
        F.hll_sketch_agg(F.coalesce("new_name", "champion"), F.lit(SKETCH_BITS)).alias("sketch"))


def champions_since(sketches: DataFrame) -> DataFrame:
    """``season, champions, champions_since``, estimated from stored sketches alone.

    ``champions_since`` counts a team that won in several of the seasons once.
    The sketches are merged season by season in one task; there is one for each
    calendar year, whatever the number of records.
    """
    later = Window.orderBy(F.desc("season")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(
        "season", F.hll_sketch_estimate("sketch").cast("double").alias("champions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(later)).cast("double").alias("champions_since"))


# Checking SQL (DuckDB) for the rollup.
TITLES_ROLLUP_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE) + r"""
, once AS (SELECT DISTINCT record_id, competition, champion, area,
                  CAST(floor(season / 10) * 10 AS INTEGER) AS decade
           FROM tagged_records WHERE champion IS NOT NULL)
SELECT CAST(3 - bit_count(grouping(area, competition, decade)) AS INTEGER) AS level,
       area, competition, decade, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(DISTINCT champion) AS BIGINT) AS champions
FROM once GROUP BY ROLLUP (area, competition, decade)
"""
