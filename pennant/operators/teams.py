"""Per-team and per-pairing summaries of the typed finals records.

Typed records can be loaded twice with the same ``record_id``; such copies
are dropped first (an aggregation with a partial step, so a record copied a
million times is reduced inside each task).  Names are renamed one hop.
Every count is taken on raw names first and the per-name counts are then
renamed, which keeps the lookup joins at dictionary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, FINALS_CTE, RECORDS_CTE, with_parts
from pennant.operators.dictionaries import current_aliases
from pennant.operators.lookup import DEFAULT_SINCE, champion_lookup


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id.

    Rows with the same ``record_id`` are copies, so dropping whole-row
    duplicates keeps exactly one row per id; as a keys-only hash aggregation
    it reduces a record copied many times inside each task.
    """
    return records.distinct()


def _renamed(df: DataFrame, aliases: DataFrame, column: str) -> DataFrame:
    current = current_aliases(aliases).select(
        F.col("old_name").alias(f"_o_{column}"), F.col("new_name").alias(f"_n_{column}")
    )
    return (
        df.join(current, df[column] == current[f"_o_{column}"], "left")
        .withColumn(column, F.coalesce(F.col(f"_n_{column}"), F.col(column)))
        .drop(f"_o_{column}", f"_n_{column}")
    )


def finals_appearances(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Titles, finals lost and appearances per renamed team."""
    recs = distinct_records(records.select("record_id", "champion", "runner_up"))
    sides = F.explode(F.array(
        F.struct(F.col("champion").alias("team"), F.lit(1).alias("w"), F.lit(0).alias("l")),
        F.struct(F.col("runner_up").alias("team"), F.lit(0).alias("w"), F.lit(1).alias("l")),
    )).alias("_s")
    per_raw = recs.select(sides).select("_s.*").where(F.col("team").isNotNull()) \
        .groupBy("team").agg(F.sum("w").alias("_w"), F.sum("l").alias("_l"))
    renamed = _renamed(per_raw, aliases, "team")
    return renamed.groupBy("team").agg(
        F.sum("_w").cast("bigint").alias("titles"),
        F.sum("_l").cast("bigint").alias("runner_ups"),
    ).withColumn("appearances", F.col("titles") + F.col("runner_ups"))


def matchup_counts(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Finals per ordered (champion, runner-up) pair, with first and last season."""
    recs = distinct_records(records.select("record_id", "season", "champion", "runner_up")).where(
        F.col("champion").isNotNull() & F.col("runner_up").isNotNull()
    )
    per_raw = recs.groupBy("champion", "runner_up").agg(
        F.count(F.lit(1)).alias("_n"), F.min("season").alias("_f"), F.max("season").alias("_l")
    )
    renamed = _renamed(_renamed(per_raw, aliases, "champion"), aliases, "runner_up")
    return renamed.groupBy("champion", "runner_up").agg(
        F.sum("_n").cast("bigint").alias("finals"),
        F.min("_f").alias("first_season"),
        F.max("_l").alias("last_season"),
    )


def mvp_awards(records: DataFrame) -> DataFrame:
    """Awards and distinct competitions per exact MVP text."""
    recs = distinct_records(records.select("record_id", "competition", "mvp")).where(
        F.col("mvp").isNotNull())
    per_comp = recs.groupBy("mvp", "competition").agg(F.count(F.lit(1)).alias("_n"))
    return per_comp.groupBy("mvp").agg(
        F.sum("_n").cast("bigint").alias("awards"),
        F.count(F.lit(1)).cast("bigint").alias("competitions"),
    )


def tagged_counts(records: DataFrame, aliases: DataFrame, areas: DataFrame, since: int,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, renamed champion, area) record counts, counted before renaming."""
    flag = F.coalesce(F.col("season") >= since, F.lit(False)).alias("_tagged")
    per_raw = records.groupBy(*keys, F.col("champion").alias("_raw"), flag) \
        .agg(F.count(F.lit(1)).alias("_n"))
    lookup = champion_lookup(aliases, areas)
    joined = per_raw.join(lookup, per_raw["_raw"] == lookup["name"], "left")
    return joined.groupBy(
        *keys,
        F.coalesce(F.col("renamed"), F.col("_raw")).alias("champion"),
        F.when(F.col("_tagged"), F.col("renamed_area")).alias("area"),
    ).agg(F.sum("_n").cast("bigint").alias("titles"))


def titles_by_competition(records: DataFrame, aliases: DataFrame, areas: DataFrame,
                          since: int = DEFAULT_SINCE) -> DataFrame:
    """Titles per (competition, renamed champion, area), each record once."""
    recs = distinct_records(records.select("record_id", "competition", "season", "champion"))
    return tagged_counts(recs, aliases, areas, since, ("competition",))


def approx_distinct_champions_by_area(records: DataFrame, aliases: DataFrame, areas: DataFrame,
                                      since: int = DEFAULT_SINCE) -> DataFrame:
    """Distinct champions and titles per area (null area included).

    Renaming already reduces the records to one row per (renamed champion,
    area) with its title count, a table the size of the team dictionary; the
    number of those rows per area is the distinct count itself, so it is
    exact and costs one more small aggregation.  A HyperLogLog sketch would
    only add error here: its buffers at the precision needed for a 5 % bound
    cost more than counting the already-distinct rows.
    """
    counts = tagged_counts(records, aliases, areas, since)
    return counts.groupBy("area").agg(
        F.count("champion").cast("double").alias("distinct_champions"),
        F.sum("titles").cast("bigint").alias("titles"),
    )


def unlisted_champions(finals: DataFrame, aliases: DataFrame, areas: DataFrame,
                       since: int = DEFAULT_SINCE, season_col: str = "year") -> DataFrame:
    """Renamed champions from ``since`` on that no area list contains."""
    recent = finals.where(F.col(season_col) >= since)
    per_raw = recent.groupBy(F.col("champion").alias("_raw")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(season_col).alias("_f"), F.max(season_col).alias("_l")
    )
    lookup = champion_lookup(aliases, areas)
    joined = per_raw.join(lookup, per_raw["_raw"] == lookup["name"], "left") \
        .where(F.col("renamed_area").isNull())
    return joined.groupBy(F.coalesce(F.col("renamed"), F.col("_raw")).alias("champion")).agg(
        F.sum("_n").cast("bigint").alias("titles"),
        F.min("_f").alias("first_year"),
        F.max("_l").alias("last_year"),
    )


# Checking SQL (DuckDB) for the summaries above, over the raw tables.

_RECORDS_ONCE = r"""
rec AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM championships) WHERE rn = 1),
rn_rec AS (
    SELECT r.record_id, r.competition, r.season,
           COALESCE(c1.new_name, r.champion) AS champion,
           COALESCE(c2.new_name, r.runner_up) AS runner_up, r.mvp
    FROM rec r LEFT JOIN cur c1 ON r.champion = c1.old_name
               LEFT JOIN cur c2 ON r.runner_up = c2.old_name)"""

FINALS_APPEARANCES_SQL = with_parts(ALIASES_CTE, _RECORDS_ONCE) + r"""
, u AS (SELECT champion AS team, 1 AS w, 0 AS l FROM rn_rec WHERE champion IS NOT NULL
        UNION ALL
        SELECT runner_up AS team, 0 AS w, 1 AS l FROM rn_rec WHERE runner_up IS NOT NULL)
SELECT team, CAST(sum(w) AS BIGINT) AS titles, CAST(sum(l) AS BIGINT) AS runner_ups,
       CAST(sum(w) + sum(l) AS BIGINT) AS appearances
FROM u GROUP BY team
"""

MATCHUP_COUNTS_SQL = with_parts(ALIASES_CTE, _RECORDS_ONCE) + r"""
SELECT champion, runner_up, CAST(count(*) AS BIGINT) AS finals,
       min(season) AS first_season, max(season) AS last_season
FROM rn_rec WHERE champion IS NOT NULL AND runner_up IS NOT NULL
GROUP BY champion, runner_up
"""

MVP_AWARDS_SQL = with_parts(ALIASES_CTE, _RECORDS_ONCE) + r"""
SELECT mvp, CAST(count(*) AS BIGINT) AS awards,
       CAST(count(DISTINCT competition) AS BIGINT) AS competitions
FROM rec WHERE mvp IS NOT NULL GROUP BY mvp
"""

TITLES_BY_COMPETITION_SQL = with_parts(ALIASES_CTE, AREAS_CTE, _RECORDS_ONCE) + r"""
SELECT r.competition, r.champion,
       CASE WHEN r.season >= 1970 THEN ta.area END AS area, CAST(count(*) AS BIGINT) AS titles
FROM rn_rec r LEFT JOIN ta ON r.champion = ta.team
GROUP BY 1, 2, 3
"""

UNLISTED_CHAMPIONS_SQL = with_parts(FINALS_CTE, ALIASES_CTE, AREAS_CTE) + r"""
, renamed AS (
    SELECT COALESCE(c.new_name, v.champion) AS champion, v.year
    FROM valid v LEFT JOIN cur c ON v.champion = c.old_name WHERE v.year >= 1970)
SELECT r.champion, CAST(count(*) AS BIGINT) AS titles,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM renamed r LEFT JOIN ta ON r.champion = ta.team
WHERE ta.team IS NULL
GROUP BY r.champion
"""


def title_leaders(counts: DataFrame, k: int = 10) -> DataFrame:
    """``area, rank, champion, titles``: each area's teams with a rank of at most ``k``.

    ``counts`` has one row per champion and area.  Level teams share a rank, so
    more than ``k`` may be listed; untagged titles are a list of their own.
    """
    order = Window.partitionBy("area").orderBy(F.desc("titles"))
    return counts.where(F.col("champion").isNotNull()).withColumn("rank", F.rank().over(order)) \
        .where(F.col("rank") <= k).select("area", "rank", "champion", "titles")


def titles_per_decade(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Titles per decade (``1970`` for 1970-1979) and renamed champion, each record once.

    Records without a season fall into a null decade; vacated titles (no
    champion) are left out.
    """
    recs = distinct_records(records.select("record_id", "season", "champion")).where(
        F.col("champion").isNotNull())
    per_raw = recs.groupBy(
        (F.floor(F.col("season") / 10) * 10).cast("int").alias("decade"), "champion"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return _renamed(per_raw, aliases, "champion").groupBy("decade", "champion").agg(
        F.sum("_n").cast("bigint").alias("titles"))


def title_streaks(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each renamed champion's longest run of titles in consecutive seasons, per competition.

    One row per (competition, champion) with a title in a known season:
    ``longest`` (seasons in the run), ``first_season`` and ``last_season`` of
    that run, the earliest run winning a tie.  A season without a title for
    the team ends a run.  The seasons a team won in one competition are a set
    bounded by the calendar, so they are gathered per group and folded with
    Spark's array functions.
    """
    recs = distinct_records(records.select("record_id", "competition", "season", "champion")) \
        .where(F.col("champion").isNotNull() & F.col("season").isNotNull())
    renamed = _renamed(recs, aliases, "champion")
    seasons = renamed.groupBy("competition", "champion").agg(
        F.array_sort(F.collect_set("season")).alias("_s"))
    start = F.struct(
        F.lit(None).cast("int").alias("prev"), F.lit(0).alias("run"), F.lit(None).cast("int").alias("run_start"),
        F.lit(0).alias("best"), F.lit(None).cast("int").alias("best_start"),
    )

    def step(acc, season):
        extends = acc["prev"].isNotNull() & (season == acc["prev"] + 1)
        run = F.when(extends, acc["run"] + 1).otherwise(F.lit(1))
        run_start = F.when(extends, acc["run_start"]).otherwise(season)
        better = run > acc["best"]
        return F.struct(
            season.alias("prev"), run.alias("run"), run_start.alias("run_start"),
            F.when(better, run).otherwise(acc["best"]).alias("best"),
            F.when(better, run_start).otherwise(acc["best_start"]).alias("best_start"),
        )

    folded = seasons.select("competition", "champion", F.aggregate("_s", start, step).alias("_a"))
    return folded.select(
        "competition", "champion",
        F.col("_a.best").cast("int").alias("longest"),
        F.col("_a.best_start").alias("first_season"),
        (F.col("_a.best_start") + F.col("_a.best") - 1).cast("int").alias("last_season"),
    )


TITLES_PER_DECADE_SQL = with_parts(ALIASES_CTE, _RECORDS_ONCE) + r"""
SELECT CAST(floor(season / 10) * 10 AS INTEGER) AS decade, champion,
       CAST(count(*) AS BIGINT) AS titles
FROM rn_rec WHERE champion IS NOT NULL
GROUP BY 1, 2
"""

TITLE_STREAKS_SQL = with_parts(ALIASES_CTE, _RECORDS_ONCE) + r"""
, won AS (SELECT DISTINCT competition, champion, season FROM rn_rec
          WHERE champion IS NOT NULL AND season IS NOT NULL),
islands AS (
    SELECT competition, champion, season,
           season - row_number() OVER (PARTITION BY competition, champion ORDER BY season) AS grp
    FROM won),
runs AS (
    SELECT competition, champion, min(season) AS first_season, max(season) AS last_season,
           count(*) AS n
    FROM islands GROUP BY competition, champion, grp)
SELECT competition, champion, CAST(n AS INTEGER) AS longest, first_season, last_season
FROM (SELECT *, row_number() OVER (PARTITION BY competition, champion
                                   ORDER BY n DESC, first_season ASC) AS rk FROM runs)
WHERE rk = 1
"""

DISTINCT_CHAMPIONS_BY_AREA_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE) + r"""
SELECT area, CAST(count(DISTINCT champion) AS DOUBLE) AS distinct_champions,
       CAST(count(*) AS BIGINT) AS titles
FROM tagged_records GROUP BY area
"""
