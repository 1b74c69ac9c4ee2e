"""Title reports that compare dates, dictionaries or sources.

Finals are first counted per raw champion and side of the cut-off season, with
a partial step before the shuffle.  Renaming and tagging then see one row per
name, however many titles a team has.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.names import normal_form
from pennant.operators.dictionaries import current_aliases, team_areas
from pennant.operators.lookup import DEFAULT_SINCE, champion_lookup
from pennant.operators.teams import distinct_records
from pennant.operators.titles import route_by_area, route_of

EARLIER = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def _from(season: Column, since: int) -> Column:
    return F.coalesce(season >= since, F.lit(False))


def _per_name(finals: DataFrame, season: str, since: int, *keys: str) -> DataFrame:
    """Titles per ``keys``, raw ``champion`` and ``recent``, whether the season has areas."""
    return finals.groupBy(*keys, "champion", _from(F.col(season), since).alias("recent")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _renamed(per_name: DataFrame, aliases: DataFrame, areas: DataFrame) -> DataFrame:
    """``champion, area, n`` of the counts after renaming one hop and tagging."""
    lookup = champion_lookup(aliases, areas)
    return per_name.join(lookup, per_name["champion"] == lookup["name"], "left").select(
        F.coalesce("renamed", "champion").alias("champion"), F.when(F.col("recent"), F.col("renamed_area")).alias("area"),
        "n")


def _last_delivered(known: Column | None = None) -> Column:
    """The newest row's champion, among all rows or the ``known`` ones; null without any."""
    row = F.struct("arrived_at", "line_id", "champion")
    return F.max(row if known is None else F.when(known, row))


def title_count_changes(finals: DataFrame, aliases: DataFrame, areas: DataFrame,
                        then: datetime.datetime = EARLIER, since: int = DEFAULT_SINCE) -> DataFrame:
    """``champion, area, titles_then, titles_now`` where a report of ``then`` and today's differ.

    The earlier report knows the lines delivered and the aliases entered up to
    ``then``.  Area lists carry no dates, so both reports use them whole.
    """
    seasons = finals.groupBy("src_file", "year").agg(
        _last_delivered(F.col("arrived_at") <= F.lit(then)).alias("then"), _last_delivered().alias("now"))
    reports = seasons.select("year", F.explode(F.array(
        F.struct(F.lit(True).alias("earlier"), F.col("then").alias("row")),
        F.struct(F.lit(False).alias("earlier"), F.col("now").alias("row")))).alias("r")) \
        .where("r.row is not null").select("year", "r.earlier", "r.row.champion")
    counts = _per_name(reports, "year", since, "earlier").checkpoint()
    old = _renamed(counts.where("earlier"), aliases.where(F.col("added_at") <= F.lit(then)), areas)
    new = _renamed(counts.where("not earlier"), aliases, areas)
    zero = F.lit(0).cast("long")
    return old.select("champion", "area", F.col("n").alias("a"), zero.alias("b")) \
        .unionAll(new.select("champion", "area", zero, "n")).groupBy("champion", "area") \
        .agg(F.sum("a").alias("titles_then"), F.sum("b").alias("titles_now")).where("titles_then <> titles_now")


def alias_effect_on_counts(records: DataFrame, aliases: DataFrame, areas: DataFrame,
                           since: int = DEFAULT_SINCE) -> DataFrame:
    """Titles per team and route before and after renaming.

    Returns ``team, route, new_name, titles_before, titles_after, rerouted``;
    ``rerouted`` titles leave the row's route because of the alias.
    """
    lookup = champion_lookup(aliases, areas)
    own = team_areas(areas).select("team", F.col("area").alias("own_area"))
    counts = _per_name(records.where("champion is not null"), "season", since)
    both = counts.join(lookup, counts["champion"] == lookup["name"], "left") \
        .join(own, counts["champion"] == own["team"], "left").select(
        "champion", F.coalesce("renamed", "champion").alias("renamed"), "n",
        route_of(F.when(F.col("recent"), F.col("own_area"))).alias("before"),
        route_of(F.when(F.col("recent"), F.col("renamed_area"))).alias("after"))
    zero = F.lit(0).cast("long")
    sides = F.explode(F.array(
        F.struct(F.col("champion").alias("team"), F.col("before").alias("route"), F.col("n").alias("b"), zero.alias("a"),
                 F.when(F.col("before") != F.col("after"), F.col("n")).otherwise(zero).alias("moved")),
        F.struct(F.col("renamed").alias("team"), F.col("after").alias("route"), zero.alias("b"), F.col("n").alias("a"),
                 zero.alias("moved")))).alias("s")
    teams = both.select(sides).select("s.*").groupBy("team", "route").agg(
        F.sum("b").alias("titles_before"), F.sum("a").alias("titles_after"), F.sum("moved").alias("rerouted"))
    current = current_aliases(aliases).select("old_name", "new_name")
    return teams.join(current, teams["team"] == current["old_name"], "left").select(
        "team", "route", "new_name", "titles_before", "titles_after", "rerouted")


def titles_all_sources(archives: list[DataFrame], cleaned: DataFrame, records: DataFrame, aliases: DataFrame,
                       areas: DataFrame, since: int = DEFAULT_SINCE) -> DataFrame:
    """``champion, area, titles, route`` over several sources, each final once.

    ``archives`` hold parsed raw lines, of which the last delivered counts per
    file and year.  ``cleaned`` holds earlier cleaned rows, already renamed and
    without repeats, and ``records`` typed records, once per ``record_id``.
    """
    parts = [a.groupBy("src_file", "year").agg(_last_delivered().alias("row")).select("year", "row.champion")
             for a in archives]
    parts.append(distinct_records(records.select("record_id", "season", "champion"))
                 .select(F.col("season").alias("year"), "champion"))
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.unionByName(part)
    counts = _renamed(_per_name(raw, "year", since), aliases, areas).unionAll(
        _renamed(_per_name(cleaned, "year", since), aliases.where(F.lit(False)), areas))
    return route_by_area(counts.groupBy("champion", "area").agg(F.sum("n").alias("titles")))


def area_list_fixes(unlisted: DataFrame, areas: DataFrame) -> DataFrame:
    """Listed teams that untagged champions match but for case, spacing or Unicode form.

    ``unlisted`` has ``champion`` and ``titles``.  Returns ``champion, team,
    area, titles``; the titles are those that the correction would tag.
    """
    form = lambda name: F.replace(normal_form(F.col(name)), F.lit(" "), F.lit("")).alias("form")
    return unlisted.select("champion", "titles", form("champion")) \
        .join(team_areas(areas).select("team", "area", form("team")), "form") \
        .select("champion", "team", "area", "titles")
