"""Counting titles per team and area and writing them per route.

Two shapes of output exist for the same counts:

* numbered outputs, one folder per non-empty route (``route=0`` East,
  ``route=1`` West, ``route=2`` everything else), lines ``key<TAB>titles``;
* three named files, ``areaEast.txt``, ``areaWest.txt`` and ``noArea.txt``,
  always all present, lines ``key``, two spaces, ``titles``.

Within an output the lines are in UTF-8 byte order of the key, never by count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.sql_parts import (
    ALIASES_CTE,
    AREAS_CTE,
    CLEANED_CTE,
    CLEAN_LINES_CTE,
    FINALS_CTE,
    RANKED_SELECT,
    with_parts,
)
from pennant.operators.franchises import franchise_titles
from pennant.operators.lookup import DEFAULT_SINCE, TeamLookup
from pennant.operators.profiles import latest_finals
from pennant.operators.titles import (
    count_titles,
    count_titles_renamed,
    route_by_area,
    route_file,
    sort_within_route,
)
from pennant.files import require_new_folder
from pennant.sinks.text import write_named, write_partitioned
from pennant.sources.cleaned import require_year
from pennant.sources.finals import valid_finals
from pennant.plans.cleaning import CLEAN, QUARANTINED, quarantine_status, quarantined_lines

RESULT_COLUMNS = ("route", "champion", "area", "titles", "key_text", "pos")
NAMED_COLUMNS = ("file", "champion", "area", "titles", "key_text", "pos")


def ranked_titles(counts: DataFrame) -> DataFrame:
    """Route and number ``(champion, area, titles)`` counts in output order."""
    return sort_within_route(route_by_area(counts)).select(*RESULT_COLUMNS)


def titles_from_cleaned(cleaned: DataFrame, since: int | None = None) -> DataFrame:
    """Counts per (champion, area) over rows of ``read_cleaned``.

    With ``since``, only lines whose year is at least ``since`` count, and a
    line whose year is not an integer fails the job.
    """
    rows = cleaned
    if since is not None:
        rows = require_year(rows).where(F.col("year") >= since)
    return count_titles(rows.select("champion", "area"))


def titles_by_area(cleaned: DataFrame, output: str, since: int | None = None) -> DataFrame:
    """Count cleaned lines per team and area and write one numbered output per route."""
    require_new_folder(cleaned.sparkSession, output)
    ranked = ranked_titles(titles_from_cleaned(cleaned, since))
    write_partitioned(ranked, output)
    return ranked


def titles_to_named_files(cleaned: DataFrame, output: str, since: int | None = None) -> DataFrame:
    """Count cleaned lines per team and area into the three named area files."""
    require_new_folder(cleaned.sparkSession, output)
    ranked = ranked_titles(titles_from_cleaned(cleaned, since))
    write_named(ranked, output)
    return named_rows(ranked)


def franchise_titles_by_area(lines: DataFrame, aliases: DataFrame, areas: DataFrame, output: str) -> DataFrame:
    """Count each franchise's seasons from the raw archive and write one numbered output per route.

    Of a season delivered several times the last version counts.
    """
    require_new_folder(lines.sparkSession, output)
    counts = franchise_titles(latest_finals(valid_finals(lines)), aliases, areas)
    ranked = sort_within_route(route_by_area(counts), champion_col="name")
    write_partitioned(ranked, output)
    return ranked.select("franchise", "area", "name", "titles", "route")


def named_rows(ranked: DataFrame) -> DataFrame:
    """Ranked counts with the route replaced by its named file."""
    return ranked.select(route_file(F.col("route")).alias("file"), *RESULT_COLUMNS[1:])


def clean_and_count(lines: DataFrame, aliases: DataFrame, areas: DataFrame, output: str,
                    since: int | None = None, named: bool = False,
                    write_cleaned: bool = True, tag_since: int = DEFAULT_SINCE) -> DataFrame:
    """From raw archive lines to title outputs in one job.

    Writes, under ``output``: ``quarantine`` (malformed lines with a reason),
    ``cleaned`` (cleaned text, when ``write_cleaned``) and ``titles`` (numbered
    route outputs, or the three named files when ``named``).  With ``since``
    only lines from that year on are counted.

    When cleaned text is written, every line's status is computed once,
    stored with its renamed champion, area and year, and both the text and the
    counts are taken from that table.  Otherwise the quarantine needs no
    lookups, and the counts are taken per raw champion name and side of the
    cut-off before renaming, so the lookup joins see per-name counts.
    """
    spark = lines.sparkSession
    root = output.rstrip("/")
    require_new_folder(spark, output)
    if write_cleaned:
        status_path = f"{root}/_status"
        lookup = TeamLookup.store(aliases, areas)
        quarantine_status(lines, aliases, areas, tag_since, lookup, keep_fields=True) \
            .write.mode("errorifexists").partitionBy("status").parquet(status_path)
        stored = spark.read.parquet(status_path)
        stored.where(F.col("status") == QUARANTINED).select("line_id", "line", "reason") \
            .write.mode("errorifexists").parquet(f"{root}/quarantine")
        clean = stored.where(F.col("status") == CLEAN)
        clean.select(F.col("line").alias("value")).write.mode("errorifexists") \
            .text(f"{root}/cleaned")
        if since is not None:
            clean = clean.where(F.col("year") >= since)
        counts = count_titles(clean.select("champion", "area"))
    else:
        quarantined_lines(lines).write.mode("errorifexists").parquet(f"{root}/quarantine")
        finals = valid_finals(lines)
        if since is not None:
            finals = finals.where(F.col("year") >= since)
        counts = count_titles_renamed(finals, aliases, areas, season_col="year", since=tag_since)
    ranked = ranked_titles(counts)
    target = f"{root}/titles"
    if named:
        write_named(ranked, target)
        return named_rows(ranked)
    write_partitioned(ranked, target)
    return ranked


def route_summary(counts: DataFrame) -> DataFrame:
    """Groups and titles per route; all three routes are present, empty ones with zeros."""
    spark = counts.sparkSession
    per_route = route_by_area(counts).groupBy("route").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("titles").alias("titles")
    )
    # the three output routes, a fixed three-row table
    routes = spark.createDataFrame([(0,), (1,), (2,)], "route int")
    return routes.join(F.broadcast(per_route), "route", "left").select(
        "route",
        F.coalesce("n_groups", F.lit(0)).cast("bigint").alias("n_groups"),
        F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
    )


# Checking SQL (DuckDB) for the counting jobs.

_CLEANED_COUNTS = r"""
counts AS (SELECT champion, area, CAST(count(*) AS BIGINT) AS titles
           FROM cleaned GROUP BY champion, area)"""

_CLEANED_SINCE_COUNTS = r"""
counts AS (SELECT champion, area, CAST(count(*) AS BIGINT) AS titles
           FROM cleaned WHERE year >= 1970 GROUP BY champion, area)"""

_ARCHIVE_COUNTS = r"""
counts AS (SELECT champion, area, CAST(count(*) AS BIGINT) AS titles
           FROM clean_lines GROUP BY champion, area)"""

_ARCHIVE_SINCE_COUNTS = r"""
counts AS (SELECT champion, area, CAST(count(*) AS BIGINT) AS titles
           FROM clean_lines WHERE year >= 1970 GROUP BY champion, area)"""


def _named(select: str) -> str:
    return (
        "SELECT CASE route WHEN 0 THEN 'areaEast.txt' WHEN 1 THEN 'areaWest.txt' "
        "ELSE 'noArea.txt' END AS file, champion, area, titles, key_text, pos FROM ("
        + select + ")\n"
    )


TITLES_BY_AREA_SQL = with_parts(CLEANED_CTE, _CLEANED_COUNTS) + RANKED_SELECT
TITLES_SINCE_SQL = with_parts(CLEANED_CTE, _CLEANED_SINCE_COUNTS) + RANKED_SELECT
TITLES_TO_NAMED_FILES_SQL = with_parts(CLEANED_CTE, _CLEANED_COUNTS) + _named(RANKED_SELECT)
TITLES_SINCE_TO_NAMED_FILES_SQL = with_parts(CLEANED_CTE, _CLEANED_SINCE_COUNTS) + \
    _named(RANKED_SELECT)

ROUTE_SUMMARY_SQL = with_parts(CLEANED_CTE, _CLEANED_COUNTS) + r"""
, per_route AS (
    SELECT CASE WHEN area = 'E' THEN 0 WHEN area = 'W' THEN 1 ELSE 2 END AS route,
           count(*) AS n_groups, sum(titles) AS titles
    FROM counts GROUP BY 1),
routes AS (SELECT * FROM (VALUES (0), (1), (2)) AS t(route))
SELECT CAST(r.route AS INTEGER) AS route, CAST(COALESCE(p.n_groups, 0) AS BIGINT) AS n_groups,
       CAST(COALESCE(p.titles, 0) AS BIGINT) AS titles
FROM routes r LEFT JOIN per_route p ON r.route = p.route
"""

_ARCHIVE = (FINALS_CTE, ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE)

CLEAN_AND_COUNT_TITLES_SQL = with_parts(*_ARCHIVE, _ARCHIVE_COUNTS) + RANKED_SELECT
CLEAN_AND_COUNT_SINCE_SQL = with_parts(*_ARCHIVE, _ARCHIVE_SINCE_COUNTS) + RANKED_SELECT
CLEAN_AND_COUNT_TO_NAMED_FILES_SQL = with_parts(*_ARCHIVE, _ARCHIVE_COUNTS) + \
    _named(RANKED_SELECT)

# Running counts of the arriving archive, as of the end of the stream.
STREAM_TITLES_BY_AREA_SQL = with_parts(*_ARCHIVE, _ARCHIVE_COUNTS) + \
    "SELECT route, champion, area, titles FROM (" + RANKED_SELECT + ")\n"
STREAM_TITLES_SINCE_SQL = with_parts(*_ARCHIVE, _ARCHIVE_SINCE_COUNTS) + \
    "SELECT route, champion, area, titles FROM (" + RANKED_SELECT + ")\n"
