"""Franchises: all the names that one team has had, tied together by the alias history.

Renaming is one hop, so a team with several renames is counted under several
names.  Here the aliases in force are links of a graph, and a franchise is a
connected part of it: chains of any length, branches and loops included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.names import normal_form
from pennant.functions.sql_parts import ALIASES_CTE
from pennant.operators.components import connected_components
from pennant.operators.dictionaries import current_aliases
from pennant.operators.lookup import DEFAULT_SINCE
from pennant.operators.teams import distinct_records
from pennant.storage import stored


def franchises(aliases: DataFrame) -> DataFrame:
    """``name, franchise`` of every aliased name but the smallest of each franchise, which names it."""
    links = current_aliases(aliases).select(F.col("old_name").alias("a"), F.col("new_name").alias("b"))
    return connected_components(links).select(F.col("id").alias("name"), F.col("component_id").alias("franchise"))


def franchise_names(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every team name in the records with its seasons and titles, and the titles of its whole franchise.

    ``name`` is a champion or runner-up as recorded, each record counted once.
    ``franchise`` is the smallest name (in code-point order) that the aliases in
    force tie to it, be it in the records or not; a name without aliases is a
    franchise of its own.  The seasons are null when no record of the name has one.
    """
    recs = distinct_records(records.select("record_id", "season", "champion", "runner_up"))
    sides = F.explode(F.array(F.struct(F.col("champion").alias("name"), F.lit(1).alias("won")),
                              F.struct(F.col("runner_up").alias("name"), F.lit(0).alias("won")))).alias("side")
    per_name = recs.select("season", sides).where("side.name is not null").groupBy("side.name").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.sum("side.won").cast("bigint").alias("titles"))
    named = per_name.join(franchises(aliases), "name", "left") \
        .withColumn("franchise", F.coalesce("franchise", "name"))
    # joined back rather than summed in a window: a franchise may have very many names
    totals = named.groupBy("franchise").agg(F.sum("titles").alias("franchise_titles"))
    return named.join(totals, "franchise").select("name", "franchise", "first_season", "last_season", "titles",
                                                  "franchise_titles")


def _form(name: Column) -> Column:
    """What spellings of one name share: its normal form without any white space."""
    return F.replace(normal_form(name), F.lit(" "), F.lit(""))


def franchise_titles(finals: DataFrame, aliases: DataFrame, areas: DataFrame, since: int = DEFAULT_SINCE) -> DataFrame:
    """``franchise, area, name, titles``: the seasons that each franchise won, per area.

    ``finals`` holds one row per season with its ``year`` and ``champion``; blank
    champions are left out.  Names that differ only in case, width or white space
    are one name, and so are their entries in the alias history and the area
    lists.  ``franchise`` is the smallest form of its names, ``name`` the champion
    that most of the titles were recorded under.  From ``since`` on the area is E
    if any name of the franchise is listed there, else W if any is; it is null
    for earlier seasons.
    """
    per_name = finals.groupBy("champion", (F.col("year") >= since).alias("tagged")).agg(F.count(F.lit(1)).alias("n"))
    won = per_name.withColumn("form", _form(F.col("champion"))).where("form <> ''")
    formed = aliases.select(_form(F.col("old_name")).alias("old_name"), "new_name", "added_at")
    links = current_aliases(formed).select(F.col("old_name").alias("a"), _form(F.col("new_name")).alias("b"))
    tied = stored(connected_components(links).withColumnsRenamed({"id": "form", "component_id": "franchise"}),
                  "franchises")

    def of_franchise(names: DataFrame) -> DataFrame:
        return names.join(tied, "form", "left").withColumn("franchise", F.coalesce("franchise", "form"))

    listed = areas.where(F.col("area").isin("E", "W")).select(_form(F.col("team")).alias("form"), "area").distinct()
    franchise_areas = of_franchise(listed).groupBy("franchise").agg(F.min("area").alias("area"))    # E before W
    return of_franchise(won).join(franchise_areas, "franchise", "left") \
        .withColumn("area", F.when(F.col("tagged"), F.col("area"))) \
        .groupBy("franchise", "area", "champion").agg(F.sum("n").alias("n")) \
        .groupBy("franchise", "area").agg(F.max(F.struct("n", "champion"))["champion"].alias("name"),
                                          F.sum("n").cast("bigint").alias("titles"))


# Checking SQL (DuckDB): all names that each name reaches over the aliases in force.
FRANCHISE_NAMES_SQL = "WITH RECURSIVE " + ALIASES_CTE.strip() + r""",
links AS (SELECT old_name AS a, new_name AS b FROM cur UNION SELECT new_name, old_name FROM cur),
rec AS (SELECT DISTINCT record_id, season, champion, runner_up FROM championships),
sides AS (SELECT champion AS name, season, 1 AS won FROM rec WHERE champion IS NOT NULL
          UNION ALL SELECT runner_up, season, 0 FROM rec WHERE runner_up IS NOT NULL),
names AS (SELECT name, min(season) AS first_season, max(season) AS last_season, sum(won) AS titles
          FROM sides GROUP BY name),
reached AS (SELECT name, name AS other FROM names
            UNION SELECT r.name, l.b FROM reached r JOIN links l ON r.other = l.a),
grouped AS (SELECT name, min(other) AS franchise FROM reached GROUP BY name)
SELECT n.name, g.franchise, n.first_season, n.last_season, CAST(n.titles AS BIGINT) AS titles,
       CAST(sum(n.titles) OVER (PARTITION BY g.franchise) AS BIGINT) AS franchise_titles
FROM names n JOIN grouped g ON n.name = g.name
"""
