"""Reigns: from which season to which a team held the record for most titles of its competition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE
from pennant.operators.lookup import canonicalize_names
from pennant.operators.teams import distinct_records


def title_record_holders(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """``competition, team, first_season, last_season, titles``: one row per reign.

    After each season of a competition its record holders are the teams with the
    most titles so far, level teams included.  A reign is a longest run of
    successive seasons after which the same team is a holder; years without a
    final do not end it.  ``titles`` is the team's number at the end of the reign.
    Champions are renamed, copies of a record count once, and records without a
    champion or season are left out.

    Titles are first counted per season, so the windows run over seasons and not
    over records: their size is bounded by the calendar.
    """
    renamed = canonicalize_names(distinct_records(
        records.select("record_id", "competition", "season", "champion", "runner_up")), aliases)
    won = renamed.where(F.col("champion").isNotNull() & F.col("season").isNotNull()) \
        .groupBy("competition", F.col("champion").alias("team"), "season").agg(F.count(F.lit(1)).alias("won"))
    by_team = Window.partitionBy("competition", "team").orderBy("season")
    counts = won.select("competition", "team", "season", F.sum("won").over(by_team).alias("titles"))

    by_season = Window.partitionBy("competition").orderBy("season")
    records_by_season = counts.groupBy("competition", "season").agg(F.max("titles").alias("most")).select(
        "competition", "season", F.max("most").over(by_season).alias("most"),
        F.lag("season").over(by_season).alias("season_before"))
    seasons = records_by_season.withColumn(
        "beaten_after", F.max("season").over(Window.partitionBy("competition", "most"))) \
        .withColumnRenamed("competition", "of_competition").withColumnRenamed("season", "at_season")

    # a title opens a hold if it reaches the record; the hold lasts until the record
    # is beaten, or until the team's next title, which opens the next one
    next_title = F.lead("season_before").over(by_team)
    holds = counts.join(seasons, F.col("competition").eqNullSafe(F.col("of_competition"))
                        & (F.col("season") == F.col("at_season"))) \
        .withColumn("until", F.least("beaten_after", next_title)) \
        .withColumn("holds", F.col("titles") == F.col("most")) \
        .withColumn("goes_on", F.lag(F.col("holds") & (F.col("until") == next_title)).over(by_team)) \
        .where("holds")
    reign = F.count_if(~F.coalesce("goes_on", F.lit(False))).over(by_team)
    return holds.withColumn("reign", reign).groupBy("competition", "team", "reign").agg(
        F.min("season").alias("first_season"), F.max("until").alias("last_season"),
        F.max("titles").cast("bigint").alias("titles")).drop("reign")


# Checking SQL (DuckDB): the titles of every team after every season, then runs of seasons at the top.
TITLE_RECORD_HOLDERS_SQL = "WITH " + ALIASES_CTE.strip() + r""",
rec AS (SELECT DISTINCT r.record_id, r.competition, r.season, coalesce(c.new_name, r.champion) AS team
        FROM championships r LEFT JOIN cur c ON r.champion = c.old_name
        WHERE r.champion IS NOT NULL AND r.season IS NOT NULL),
seasons AS (SELECT competition, season, row_number() OVER (PARTITION BY competition ORDER BY season) AS n
            FROM (SELECT DISTINCT competition, season FROM rec)),
standings AS (SELECT s.competition, s.season, s.n, r.team, count(*) AS titles
              FROM seasons s JOIN rec r ON r.competition = s.competition AND r.season <= s.season
              GROUP BY ALL),
holders AS (SELECT * FROM standings
            QUALIFY titles = max(titles) OVER (PARTITION BY competition, season)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY competition, team ORDER BY n) AS run FROM holders)
SELECT competition, team, min(season) AS first_season, max(season) AS last_season,
       CAST(max(titles) AS BIGINT) AS titles
FROM runs GROUP BY competition, team, run
"""
