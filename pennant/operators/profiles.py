"""Profiles of the raw archive: coverage, repeated deliveries and corrections.

Every profile is built from grouped aggregations whose partial step runs
before the shuffle; "the row delivered last" is a ``max`` over a struct that
starts with the delivery time, so a season delivered a million times still
reduces to one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.sql_parts import FINALS_CTE, with_parts
from pennant.functions.text import drop_trailing_commas, field, is_blank, split_fields
from pennant.storage import stored

VERSION_COLUMNS = ("date_range", "champion", "score", "runner_up", "mvp")


MOST_LISTED_YEARS = 1_000_000


def _with_gaps(finals: DataFrame) -> DataFrame:
    """Per source file its years in order, the gaps between them, and the lines held."""
    per_year = finals.groupBy("src_file", "year").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_year.groupBy("src_file").agg(
        F.array_sort(F.collect_list("year")).alias("_years"),
        F.sum("_n").cast("bigint").alias("n_lines"),
    )
    around = F.arrays_zip(F.slice("_years", 1, F.size("_years") - 1).alias("before"),
                          F.slice("_years", 2, F.size("_years")).alias("after"))
    gaps = F.transform(F.filter(around, lambda g: g["after"].cast("bigint") - g["before"] > 1),
                       lambda g: F.struct((g["before"] + 1).alias("first"), (g["after"] - 1).alias("last")))
    return per_file.withColumn("_gaps", gaps)


def season_gaps(finals: DataFrame) -> DataFrame:
    """Each stretch of missing years of a source file, by its first and last year.

    The result depends on the years that are there, not on how far apart they lie.
    """
    return _with_gaps(finals).select("src_file", F.explode("_gaps").alias("g")).select(
        "src_file", F.col("g.first").alias("first_missing"), F.col("g.last").alias("last_missing"),
        (F.col("g.last").cast("bigint") - F.col("g.first") + 1).alias("n_missing"))


def season_coverage(finals: DataFrame) -> DataFrame:
    """Per source file: first and last year, seasons present, missing years, lines held.

    ``finals`` holds the valid parsed lines (``src_file``, ``year``).  A file
    whose missing years are more than ``MOST_LISTED_YEARS`` in one stretch, as
    after a mistyped year, fails the job; ``season_gaps`` shows such files.
    """
    def listed(gap):
        size = gap["last"].cast("bigint") - gap["first"]
        return F.when(size < MOST_LISTED_YEARS, F.sequence(gap["first"], gap["last"])).otherwise(
            F.raise_error(F.concat_ws(" ", F.lit("too many missing years in"), "src_file", F.lit("between"),
                                      gap["first"] - 1, F.lit("and"), gap["last"] + 1)))

    return _with_gaps(finals).select(
        "src_file", F.array_min("_years").alias("first_year"), F.array_max("_years").alias("last_year"),
        F.size("_years").alias("n_seasons"),
        F.flatten(F.transform("_gaps", listed)).alias("missing_years"), "n_lines",
    )


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Raw lines (blank ones included) found two or more times at the same place."""
    return (
        lines.groupBy("src_file", "line_no", "line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .where(F.col("copies") >= 2)
    )


def _delivery_order():
    return F.struct(F.col("arrived_at").alias("arrived_at"), F.col("line_id").alias("line_id"))


def conflicting_seasons(finals: DataFrame) -> DataFrame:
    """Seasons of one file recorded in two or more versions, with the last delivered line."""
    per_version = finals.groupBy("src_file", "year", *VERSION_COLUMNS).agg(
        F.max(_delivery_order()).alias("_last")
    )
    return (
        per_version.groupBy("src_file", "year")
        .agg(F.count(F.lit(1)).cast("int").alias("n_versions"), F.max("_last").alias("_last"))
        .where(F.col("n_versions") >= 2)
        .select("src_file", "year", "n_versions", F.col("_last.line_id").alias("latest_line_id"))
    )


def latest_finals(finals: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (file, season): the parsed line delivered last (ties: larger line_id)."""
    carried = ("date_range", "champion", "score", "runner_up", "mvp", *extra)
    pick = F.max(F.struct(
        F.col("arrived_at").alias("arrived_at"), F.col("line_id").alias("line_id"),
        *[F.col(c).alias(c) for c in carried],
    ))
    return finals.groupBy("src_file", "year").agg(pick.alias("_p")).select(
        "src_file", "year", "_p.line_id", "_p.arrived_at", *[f"_p.{c}" for c in carried]
    )


def season_history(finals: DataFrame) -> DataFrame:
    """Every version of each (file, season) with the period in which it was the valid one.

    Lines are taken in order of delivery.  Delivering the valid version again
    changes nothing; an older version delivered after a correction is a new one.
    Lines are compared within ranges of deliveries, so a season delivered very
    often is spread over many tasks.  Only the first and the last season of a range
    can go on in another one: what these carry over is a table as small as the
    number of ranges, however many seasons there are.
    """
    order = ("arrived_at", "line_id")
    season = ("src_file", "year")
    piece = [*season, "_range"]
    values = F.struct(*VERSION_COLUMNS)
    within, by_range = Window.partitionBy(*piece).orderBy(*order), Window.partitionBy(*season).orderBy("_range")
    ranged = stored(finals.select(*season, *order, *VERSION_COLUMNS).repartitionByRange(*season, *order)
                    .withColumn("_range", F.spark_partition_id()), "season-deliveries")
    ends = ranged.groupBy("_range").agg(F.min(F.struct(*season)).alias("low"), F.max(F.struct(*season)).alias("high"))
    split = stored(ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("s")).groupBy("s").count()
                   .where("count > 1").select("s.*"), "split-seasons")
    of_split = ranged.join(F.broadcast(split), [*season])
    # what was valid when a range begins
    carried = stored(of_split.groupBy(*piece).agg(F.max(F.struct(*order, values.alias("values"))).alias("_last"))
                     .select(*piece, F.lag("_last.values").over(by_range).alias("_carried")), "carried-versions")

    def changes(lines: DataFrame) -> DataFrame:
        before = F.coalesce(F.lag(values).over(within), "_carried")
        return lines.join(F.broadcast(carried), piece, "left").withColumn("_before", before) \
            .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))

    # versions of the season in earlier ranges, and the start of the first one in a later range
    around = stored(changes(of_split).groupBy(*piece).agg(F.count("*").alias("_n"), F.min("arrived_at").alias("_start"))
                    .select(*piece, (F.sum("_n").over(by_range) - F.col("_n")).alias("_earlier"),
                            F.lead("_start").over(by_range).alias("_until")), "versions-around")
    return changes(ranged).join(F.broadcast(around), piece, "left").select(
        *season, (F.coalesce("_earlier", F.lit(0)) + F.row_number().over(within)).cast("int").alias("version"),
        F.col("arrived_at").alias("valid_from"),
        F.coalesce(F.lead("arrived_at").over(within), "_until").alias("valid_to"), *VERSION_COLUMNS)


def field_count_profile(cleaned_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cleaned lines per field count (after trailing commas), with how many carry E or W."""
    raw = F.col(line_col)
    fields = split_fields(drop_trailing_commas(raw))
    n_fields = F.when(is_blank(raw), F.lit(0)).otherwise(F.size(fields))
    tagged = (n_fields == 7) & field(fields, 6).isin("E", "W")
    return (
        cleaned_lines.select(n_fields.cast("int").alias("n_fields"), tagged.alias("_t"))
        .groupBy("n_fields")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("_t").cast("bigint")).alias("tagged"))
    )


# Checking SQL (DuckDB) for the profiles above, over the raw tables.

SEASON_COVERAGE_SQL = with_parts(FINALS_CTE) + r"""
, per_year AS (SELECT src_file, year, count(*) AS n FROM valid GROUP BY src_file, year),
per_file AS (
    SELECT src_file, min(year) AS first_year, max(year) AS last_year,
           CAST(count(*) AS INTEGER) AS n_seasons, list(year) AS years,
           CAST(sum(n) AS BIGINT) AS n_lines
    FROM per_year GROUP BY src_file)
SELECT src_file, first_year, last_year, n_seasons,
       list_sort(list_filter(CAST(range(first_year, last_year + 1) AS INTEGER[]),
                             lambda y: NOT list_contains(years, y))) AS missing_years,
       n_lines
FROM per_file
"""

REPEATED_DELIVERIES_SQL = r"""
SELECT src_file, line_no, line, CAST(count(*) AS BIGINT) AS copies,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM final_lines GROUP BY src_file, line_no, line HAVING count(*) >= 2
"""

CONFLICTING_SEASONS_SQL = with_parts(FINALS_CTE) + r"""
, versions AS (
    SELECT DISTINCT src_file, year, date_range, champion, score, runner_up, mvp FROM valid),
nv AS (
    SELECT src_file, year, CAST(count(*) AS INTEGER) AS n_versions
    FROM versions GROUP BY src_file, year HAVING count(*) >= 2),
latest AS (
    SELECT src_file, year, line_id FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, year
                                     ORDER BY arrived_at DESC, line_id DESC) AS rn
        FROM valid) WHERE rn = 1)
SELECT nv.src_file, nv.year, nv.n_versions, latest.line_id AS latest_line_id
FROM nv JOIN latest ON nv.src_file = latest.src_file AND nv.year = latest.year
"""

LATEST_FINALS_SQL = with_parts(FINALS_CTE) + r"""
SELECT src_file, year, line_id, arrived_at, date_range, champion, score, runner_up, mvp
FROM (SELECT *, row_number() OVER (PARTITION BY src_file, year
                                   ORDER BY arrived_at DESC, line_id DESC) AS rn
      FROM valid) WHERE rn = 1
"""

FIELD_COUNT_PROFILE_SQL = r"""
WITH x AS (
    SELECT CASE WHEN regexp_full_match(line, '\s*') THEN 0
                ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n_fields,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM cleaned_lines)
SELECT CAST(n_fields AS INTEGER) AS n_fields, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE n_fields = 7 AND f[7] IN ('E', 'W')) AS BIGINT) AS tagged
FROM x GROUP BY n_fields
"""
