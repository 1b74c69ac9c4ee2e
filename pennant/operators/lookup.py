"""Renaming historical team names and tagging champions with their area.

Renaming is one hop: a name is replaced by its alias in force and the result
is not looked up again, so ``A -> B -> C`` gives ``B`` and a two-name cycle
swaps the names.  Matching is exact: case, white space and Unicode form all
count.  Only the renamed champion is tagged, and only from the cut-off season
on.

Both names are looked up in one table, :class:`TeamLookup`: raw name to
renamed name and the renamed team's area, built from the dictionaries alone.
The dictionaries grow with the archive, so no join hint is set: Spark compares
the size of the lookup in bytes with its broadcast threshold.
:meth:`TeamLookup.store` writes the reduced table once to the shared checkpoint
folder, which makes that size a measured one.  A larger lookup is joined with a
shuffle join, where adaptive execution splits the partitions of a hot team name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.files import committed_folder
from pennant.session import fresh_folder

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, RECORDS_CTE, with_parts
from pennant.operators.dictionaries import current_aliases, team_areas

DEFAULT_SINCE = 1970


def _rename_column(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    old, new = f"_old_{column}", f"_new_{column}"
    side = lookup.select(F.col("old_name").alias(old), F.col("new_name").alias(new))
    return (
        df.join(side, df[column] == side[old], "left")
        .withColumn(column, F.coalesce(F.col(new), F.col(column)))
        .drop(old, new)
    )


def canonicalize_names(df: DataFrame, aliases: DataFrame,
                       columns: Sequence[str] = ("champion", "runner_up"),
                       reduced: bool = False, lookup: "TeamLookup | None" = None) -> DataFrame:
    """Replace each listed column by its alias in force, one hop; keeps every row.

    ``aliases`` is the raw alias history (``old_name``, ``new_name``,
    ``added_at``); pass ``reduced=True`` when it already holds one row per
    ``old_name``, or a stored ``lookup`` to join against a sized table.  Null
    names stay null.
    """
    if lookup is not None:
        out = df
        for column in columns:
            side = lookup.side("_x").drop("_xarea")
            out = (
                out.join(side, out[column] == side["_xname"], "left")
                .withColumn(column, F.coalesce(F.col("_xrenamed"), F.col(column)))
                .drop("_xname", "_xrenamed")
            )
        return out
    reduced_aliases = aliases if reduced else current_aliases(aliases)
    reduced_aliases = reduced_aliases.select("old_name", "new_name")
    out = df
    for column in columns:
        out = _rename_column(out, reduced_aliases, column)
    return out


def tag_area(df: DataFrame, areas: DataFrame, name_col: str = "champion",
             season_col: str = "season", since: int = DEFAULT_SINCE,
             area_col: str = "area", reduced: bool = False) -> DataFrame:
    """Add ``area``: the team's E/W area when the season is at least ``since``.

    ``areas`` is the raw area list; a team listed in both areas is East.  The
    area is null for earlier or null seasons, null names and unlisted teams.
    """
    lookup = areas if reduced else team_areas(areas)
    side = lookup.select(F.col("team").alias("_team"), F.col("area").alias("_area"))
    return (
        df.join(side, df[name_col] == side["_team"], "left")
        .withColumn(area_col, F.when(F.col(season_col) >= since, F.col("_area")))
        .drop("_team", "_area")
    )


def champion_lookup(aliases: DataFrame, areas: DataFrame | None) -> DataFrame:
    """One row per raw name that renaming or tagging can change.

    ``name`` is the raw champion text, ``renamed`` its one-hop alias (or the
    name itself) and ``renamed_area`` the area of the renamed team.  Built from
    the dictionaries alone, so joining it to the finals costs one join on the
    champion instead of two.  Without ``areas`` it holds the aliases alone.
    """
    current = current_aliases(aliases).select("old_name", "new_name")
    if areas is None:
        return current.select(F.col("old_name").alias("name"), F.col("new_name").alias("renamed"),
                              F.lit(None).cast("string").alias("renamed_area"))
    listed = team_areas(areas)
    via_alias = current.join(listed, current["new_name"] == listed["team"], "left").select(
        F.col("old_name").alias("name"),
        F.col("new_name").alias("renamed"),
        F.col("area").alias("renamed_area"),
    )
    unaliased = listed.join(current, listed["team"] == current["old_name"], "left_anti").select(
        F.col("team").alias("name"),
        F.col("team").alias("renamed"),
        F.col("area").alias("renamed_area"),
    )
    return via_alias.unionByName(unaliased)


class TeamLookup:
    """Raw name -> ``renamed`` name and ``renamed_area``, ready to join to finals."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def of(cls, aliases: DataFrame, areas: DataFrame) -> "TeamLookup":
        """An unstored lookup; Spark's size estimate picks the join."""
        return cls(champion_lookup(aliases, areas))

    @classmethod
    def store(cls, aliases: DataFrame, areas: DataFrame | None, folder: str | None = None) -> "TeamLookup":
        """Write the lookup once, to a new folder within ``folder`` or the checkpoint folder.

        What an earlier run committed in ``folder`` is read as it is, so a
        restarted stream keeps the lookup it started with; what it left
        half-written is ignored.
        """
        spark = aliases.sparkSession
        path = committed_folder(spark, folder) if folder else None
        if path is None:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}" if folder else fresh_folder(spark, "team-lookup")
            champion_lookup(aliases, areas).write.mode("errorifexists").parquet(path)
        return cls(spark.read.parquet(path))

    def side(self, prefix: str) -> DataFrame:
        """The lookup with prefixed column names."""
        return self.table.select(
            F.col("name").alias(f"{prefix}name"),
            F.col("renamed").alias(f"{prefix}renamed"),
            F.col("renamed_area").alias(f"{prefix}area"),
        )


def rename_and_tag(df: DataFrame, aliases: DataFrame, areas: DataFrame,
                   season_col: str = "season", since: int = DEFAULT_SINCE,
                   champion_col: str = "champion", runner_up_col: str | None = "runner_up",
                   area_col: str = "area", lookup: TeamLookup | None = None) -> DataFrame:
    """Rename champion (and runner-up) one hop and tag the champion, keeping every row.

    Pass a stored ``lookup`` to reuse one sized table across joins and jobs.
    """
    lookup = lookup or TeamLookup.of(aliases, areas)
    champ = lookup.side("_c")
    out = (
        df.join(champ, df[champion_col] == champ["_cname"], "left")
        .withColumn(champion_col, F.coalesce(F.col("_crenamed"), F.col(champion_col)))
        .withColumn(area_col, F.when(F.col(season_col) >= since, F.col("_carea")))
        .drop("_cname", "_crenamed", "_carea")
    )
    if runner_up_col is not None:
        # most of the lookup only lists areas, which a runner-up does not need
        runner = lookup.side("_r").drop("_rarea").where("_rrenamed <> _rname")
        out = (
            out.join(runner, out[runner_up_col] == runner["_rname"], "left")
            .withColumn(runner_up_col, F.coalesce(F.col("_rrenamed"), F.col(runner_up_col)))
            .drop("_rname", "_rrenamed")
        )
    return out


# Checking SQL (DuckDB) for renaming and tagging the typed records.

CANONICALIZE_NAMES_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE) + r"""
SELECT record_id, competition, season, date_range, champion, score, runner_up, mvp
FROM renamed_records
"""

TAG_AREA_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE) + r"""
SELECT record_id, competition, season, date_range, champion, score, runner_up, mvp, area
FROM tagged_records
"""
