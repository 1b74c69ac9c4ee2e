"""Checking and extending the area lists against the finals themselves.

From the cut-off season on, a final pairs an East team with a West team.
A final whose two teams are listed in the same area points at a wrong list
entry, and a team missing from the lists can be placed opposite the teams it
met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE, FINALS_CTE, with_parts
from pennant.operators.dictionaries import EAST, WEST, team_areas
from pennant.operators.lookup import DEFAULT_SINCE, TeamLookup, canonicalize_names
from pennant.operators.teams import distinct_records


def same_area_finals(finals: DataFrame, aliases: DataFrame, areas: DataFrame,
                     since: int = DEFAULT_SINCE, lookup: TeamLookup | None = None) -> DataFrame:
    """Lines from ``since`` on whose renamed champion and runner-up share an area.

    One lookup serves both sides: it maps a raw name to the renamed team and
    that team's area, so each side costs one join.
    """
    lookup = lookup or TeamLookup.of(aliases, areas)
    recent = finals.where(F.col("year") >= since)
    champ, runner = lookup.side("_c"), lookup.side("_r")
    both = (
        recent.join(champ, recent["champion"] == champ["_cname"], "inner")
        .join(runner, recent["runner_up"] == runner["_rname"], "inner")
        .where(F.col("_carea") == F.col("_rarea"))
    )
    return both.select("line_id", "src_file", "year", F.col("_crenamed").alias("champion"),
                       F.col("_rrenamed").alias("runner_up"), F.col("_carea").alias("area"))


def propagate_areas(records: DataFrame, aliases: DataFrame, areas: DataFrame,
                    since: int = DEFAULT_SINCE) -> DataFrame:
    """Areas inferred round by round for teams the lists miss.

    In each round every undecided team that met teams of known area takes the
    area opposite the majority of those meetings (none on a tie), using only
    the areas known when the round starts.  Meetings are pre-aggregated to one
    row per (team, opponent) with a count, so a team meeting the same opponent
    a million times is one row.  Each round works only on the meetings of
    teams still undecided, is checkpointed, and the loop stops when a round
    decides nothing.
    """
    recs = distinct_records(records.select("record_id", "season", "champion", "runner_up")).where(
        (F.col("season") >= since) & F.col("champion").isNotNull() & F.col("runner_up").isNotNull()
    )
    pairs = recs.groupBy("champion", "runner_up").agg(F.count(F.lit(1)).alias("_n"))
    pairs = canonicalize_names(pairs, aliases)
    both_ways = F.explode(F.array(
        F.struct(F.col("champion").alias("team"), F.col("runner_up").alias("opp")),
        F.struct(F.col("runner_up").alias("team"), F.col("champion").alias("opp")),
    )).alias("_e")
    edges = pairs.select(both_ways, "_n").select("_e.*", "_n") \
        .groupBy("team", "opp").agg(F.sum("_n").alias("meetings")).checkpoint(eager=True)
    known = team_areas(areas).select("team", "area", F.lit(0).alias("round")).checkpoint(eager=True)
    # meetings of teams still without an area; a decided team never needs its meetings again
    pending = edges.join(known.select("team"), "team", "left_anti").checkpoint(eager=True)
    assigned = []
    round_no = 0
    while True:
        round_no += 1
        votes = pending.join(
            known.select(F.col("team").alias("opp"), F.col("area").alias("opp_area")), "opp", "inner"
        ).groupBy("team").agg(
            F.sum(F.when(F.col("opp_area") == EAST, F.col("meetings")).otherwise(0)).alias("_e"),
            F.sum(F.when(F.col("opp_area") == WEST, F.col("meetings")).otherwise(0)).alias("_w"),
        )
        decided = votes.where(F.col("_e") != F.col("_w")).select(
            "team",
            F.when(F.col("_e") > F.col("_w"), F.lit(WEST)).otherwise(F.lit(EAST)).alias("area"),
            F.lit(round_no).alias("round"),
        ).checkpoint(eager=True)
        if decided.isEmpty():
            break
        assigned.append(decided)
        known = known.unionByName(decided).checkpoint(eager=True)
        pending = pending.join(decided.select("team"), "team", "left_anti").checkpoint(eager=True)
    if not assigned:
        return known.limit(0).select("team", "area", F.col("round").cast("int"))
    result = assigned[0]
    for part in assigned[1:]:
        result = result.unionByName(part)
    return result.select("team", "area", F.col("round").cast("int").alias("round"))


# Checking SQL (DuckDB): finals from 1970 on with both teams in one area.

SAME_AREA_FINALS_SQL = with_parts(FINALS_CTE, ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE) + r"""
SELECT c.line_id, c.src_file, c.year, c.champion, c.runner_up, c.area
FROM clean_lines c JOIN ta r ON c.runner_up = r.team
WHERE c.year >= 1970 AND c.area = r.area
"""
