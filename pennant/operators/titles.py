"""Counting titles per team and area, and routing the counts to their outputs.

The count is a grouped aggregation with a partial step before the shuffle, so
a team that wins a third of all finals adds one row per task to the shuffle,
not one row per final.  Where finals still need renaming and tagging, the
count runs first on the raw names and the (much smaller) per-name counts are
renamed and tagged afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, RANKED_SELECT, RECORDS_CTE, with_parts
from pennant.functions.text import key_text as render_key
from pennant.operators.lookup import DEFAULT_SINCE, champion_lookup
from pennant.operators.ranking import number_within_groups

ROUTE_EAST, ROUTE_WEST, ROUTE_OTHER = 0, 1, 2
# The named output file of each route.
ROUTE_FILES = {ROUTE_EAST: "areaEast.txt", ROUTE_WEST: "areaWest.txt", ROUTE_OTHER: "noArea.txt"}


def filter_since(df: DataFrame, since: int = DEFAULT_SINCE, season_col: str = "season") -> DataFrame:
    """Rows whose season is at least ``since``; null seasons drop out."""
    return df.where(F.col(season_col) >= since)


def count_titles(df: DataFrame, keys: Sequence[str] = ("champion", "area"),
                 out_col: str = "titles") -> DataFrame:
    """Rows per distinct key; nulls form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def count_titles_renamed(finals: DataFrame, aliases: DataFrame, areas: DataFrame,
                         season_col: str = "season", since: int = DEFAULT_SINCE,
                         champion_col: str = "champion") -> DataFrame:
    """Titles per (renamed champion, area), counting raw names before renaming.

    Equal to renaming and tagging every row and then counting, but the join to
    the dictionaries sees one row per raw name and season side of the cut-off.
    """
    tagged_season = F.coalesce(F.col(season_col) >= since, F.lit(False))
    per_name = finals.groupBy(
        F.col(champion_col).alias("_raw"), tagged_season.alias("_tagged")
    ).agg(F.count(F.lit(1)).alias("_n"))
    lookup = champion_lookup(aliases, areas)
    joined = per_name.join(lookup, per_name["_raw"] == lookup["name"], "left")
    return joined.groupBy(
        F.coalesce(F.col("renamed"), F.col("_raw")).alias("champion"),
        F.when(F.col("_tagged"), F.col("renamed_area")).alias("area"),
    ).agg(F.sum("_n").cast("bigint").alias("titles"))


# The route of each area value; every other value, null included, takes ROUTE_OTHER.
AREA_ROUTES = {"E": ROUTE_EAST, "W": ROUTE_WEST}


def route_of(area: Column, routes: dict[str, int] | None = None,
             default: int = ROUTE_OTHER) -> Column:
    """The route of an exact area value (case counts), ``default`` for anything else."""
    expr = None
    for value, route in (routes or AREA_ROUTES).items():
        expr = (F.when(area == value, F.lit(route)) if expr is None
                else expr.when(area == value, F.lit(route)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def route_by_area(df: DataFrame, area_col: str = "area", out_col: str = "route",
                  routes: dict[str, int] | None = None, default: int = ROUTE_OTHER) -> DataFrame:
    """Add the output route of each row: E 0, W 1, anything else 2 unless ``routes`` says otherwise."""
    return df.withColumn(out_col, route_of(F.col(area_col), routes, default))


def sort_within_route(df: DataFrame, champion_col: str = "champion", area_col: str = "area",
                      route_col: str = "route") -> DataFrame:
    """Add ``key_text`` and ``pos``, the 1-based rank of ``key_text`` (UTF-8 bytes) in its route.

    Spark compares strings by their UTF-8 bytes, so ordering on ``key_text``
    is byte order.
    """
    keyed = df.withColumn("key_text", render_key(F.col(champion_col), F.col(area_col)))
    return number_within_groups(keyed, route_col, ["key_text"], out_col="pos")


def route_file(route: Column) -> Column:
    """The named output file for a route number."""
    return (
        F.when(route == ROUTE_EAST, F.lit(ROUTE_FILES[ROUTE_EAST]))
        .when(route == ROUTE_WEST, F.lit(ROUTE_FILES[ROUTE_WEST]))
        .otherwise(F.lit(ROUTE_FILES[ROUTE_OTHER]))
    )


# Checking SQL (DuckDB) for the title operators, over the typed records.

FILTER_SINCE_SQL = "SELECT * FROM championships WHERE season >= 1970\n"

_COUNTS = r"""
counts AS (SELECT champion, area, CAST(count(*) AS BIGINT) AS titles
           FROM tagged_records GROUP BY champion, area)"""

COUNT_TITLES_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE, _COUNTS) + \
    "SELECT champion, area, titles FROM counts\n"

ROUTE_BY_AREA_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE, _COUNTS) + r"""
SELECT champion, area, titles,
       CAST(CASE WHEN area = 'E' THEN 0 WHEN area = 'W' THEN 1 ELSE 2 END AS INTEGER) AS route
FROM counts
"""

SORT_WITHIN_ROUTE_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE, _COUNTS) + \
    "SELECT champion, area, titles, route, key_text, pos FROM (" + RANKED_SELECT + ")\n"
