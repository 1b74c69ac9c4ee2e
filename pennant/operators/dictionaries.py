"""The alias history and the area lists, reduced to lookups that are in force.

Both dictionaries are data, not constants: they are entered over time, hold
duplicates and corrections, and grow with the archive.  Each reduction is a
single grouped aggregation whose partial step runs before the shuffle, so a
name entered thousands of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, FINALS_CTE, with_parts

EAST = "E"
WEST = "W"


def _newest_target(added_at: str = "added_at", new_name: str = "new_name"):
    """Aggregate picking the latest ``added_at``, ties to the smallest ``new_name``.

    Negating the timestamp turns "latest" into "smallest", so one ``min`` over a
    struct picks both in a single pass; string order is UTF-8 byte order, which
    is code-point order.
    """
    return F.min(
        F.struct(
            (-F.unix_micros(F.col(added_at))).alias("neg_added"),
            F.col(new_name).alias("new_name"),
            F.col(added_at).alias("added_at"),
        )
    )


def current_aliases(aliases: DataFrame) -> DataFrame:
    """One row per exact ``old_name``: the ``new_name`` and ``added_at`` in force."""
    return (
        aliases.groupBy("old_name")
        .agg(_newest_target().alias("_pick"))
        .select("old_name", F.col("_pick.new_name").alias("new_name"),
                F.col("_pick.added_at").alias("added_at"))
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Old names mapped to two or more distinct targets, with the target in force."""
    return (
        aliases.groupBy("old_name")
        .agg(
            F.array_sort(F.collect_set("new_name")).alias("new_names"),
            _newest_target().alias("_pick"),
        )
        .where(F.size("new_names") >= 2)
        .select("old_name", "new_names", F.col("_pick.new_name").alias("effective"))
    )


def dedupe_areas(areas: DataFrame) -> DataFrame:
    """One row per exact team: E if any row says E, else W if any says W, else null."""
    return (
        areas.groupBy("team")
        .agg(
            F.max((F.col("area") == EAST).cast("int")).alias("_e"),
            F.max((F.col("area") == WEST).cast("int")).alias("_w"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            "team",
            F.when(F.col("_e") == 1, F.lit(EAST)).when(F.col("_w") == 1, F.lit(WEST)).alias("area"),
            ((F.col("_e") == 1) & (F.col("_w") == 1)).alias("in_both"),
            "n_rows",
        )
    )


def team_areas(areas: DataFrame) -> DataFrame:
    """``(team, area)`` for every team with an E or W entry, one row per team."""
    return dedupe_areas(areas).where(F.col("area").isNotNull()).select("team", "area")


def alias_chains(aliases: DataFrame) -> DataFrame:
    """Aliases whose target is itself an old name with an alias in force."""
    current = current_aliases(aliases).select("old_name", "new_name")
    second = current.select(F.col("old_name").alias("_via"), F.col("new_name").alias("next_name"))
    return current.join(second, current["new_name"] == second["_via"], "inner") \
        .select("old_name", "new_name", "next_name")


def alias_usage(finals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per alias in force: how many lines it renames as champion and as runner-up.

    Counts are taken per raw name first, so the join to the aliases sees one
    row per name; aliases that never match get zeros.
    """
    current = current_aliases(aliases).select("old_name", "new_name")
    sides = F.explode(F.array(
        F.struct(F.col("champion").alias("_name"), F.lit(1).alias("c"), F.lit(0).alias("r")),
        F.struct(F.col("runner_up").alias("_name"), F.lit(0).alias("c"), F.lit(1).alias("r")),
    )).alias("_s")
    per_name = finals.select(sides).select("_s.*").groupBy("_name").agg(
        F.sum("c").alias("as_champion"), F.sum("r").alias("as_runner_up"))
    out = current.join(per_name, current["old_name"] == per_name["_name"], "left").drop("_name")
    return out.select(
        "old_name", "new_name",
        F.coalesce("as_champion", F.lit(0)).cast("bigint").alias("as_champion"),
        F.coalesce("as_runner_up", F.lit(0)).cast("bigint").alias("as_runner_up"),
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Follow every alias chain to its end; mark walks that return to a visited name.

    All walks advance together, one hop per round: a round joins the open
    walks to the aliases on their current name.  Each round's walks are
    checkpointed, so lineage stays one round deep.  The loop ends when no
    walk is open; a walk never revisits a name, so every walk ends.
    """
    current = current_aliases(aliases).select("old_name", "new_name").checkpoint(eager=True)
    step = current.select(F.col("old_name").alias("_at"), F.col("new_name").alias("_next"))
    # a name aliased to itself is a loop before the first hop
    finished = [current.where(F.col("old_name") == F.col("new_name")).select(
        "old_name", F.col("old_name").alias("final_name"), F.lit(0).alias("hops"),
        F.lit(True).alias("in_cycle"))]
    walks = current.where(F.col("old_name") != F.col("new_name")).select(
        "old_name",
        F.col("new_name").alias("name"),
        F.lit(1).alias("hops"),
        F.array("old_name", "new_name").alias("_seen"),
    ).checkpoint(eager=True)
    while True:
        moved = walks.join(step, walks["name"] == step["_at"], "left")
        done_plain = moved.where(F.col("_next").isNull()).select(
            "old_name", F.col("name").alias("final_name"), "hops", F.lit(False).alias("in_cycle"))
        looped = moved.where(F.col("_next").isNotNull() & F.array_contains("_seen", F.col("_next")))
        done_cycle = looped.select(
            "old_name", F.col("name").alias("final_name"), "hops", F.lit(True).alias("in_cycle"))
        finished.append(done_plain.unionByName(done_cycle).checkpoint(eager=True))
        walks = moved.where(
            F.col("_next").isNotNull() & ~F.array_contains("_seen", F.col("_next"))
        ).select(
            "old_name", F.col("_next").alias("name"), (F.col("hops") + 1).alias("hops"),
            F.array_append("_seen", F.col("_next")).alias("_seen"),
        ).checkpoint(eager=True)
        if walks.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("old_name", "final_name", F.col("hops").cast("int").alias("hops"),
                         "in_cycle")


# Checking SQL (DuckDB) for the dictionary reductions above.

CURRENT_ALIASES_SQL = with_parts(ALIASES_CTE) + "SELECT old_name, new_name, added_at FROM cur\n"

ALIAS_CONFLICTS_SQL = with_parts(ALIASES_CTE) + r"""
, targets AS (
    SELECT old_name, list_sort(list(DISTINCT new_name)) AS new_names
    FROM aliases GROUP BY old_name HAVING count(DISTINCT new_name) >= 2)
SELECT t.old_name, t.new_names, c.new_name AS effective
FROM targets t JOIN cur c ON t.old_name = c.old_name
"""

DEDUPE_AREAS_SQL = with_parts(AREAS_CTE) + "SELECT team, area, in_both, n_rows FROM dedup\n"

ALIAS_CHAINS_SQL = with_parts(ALIASES_CTE) + r"""
SELECT a.old_name, a.new_name, b.new_name AS next_name
FROM cur a JOIN cur b ON a.new_name = b.old_name
"""

ALIAS_USAGE_SQL = with_parts(FINALS_CTE, ALIASES_CTE) + r"""
SELECT c.old_name, c.new_name,
       CAST((SELECT count(*) FROM valid v WHERE v.champion = c.old_name) AS BIGINT) AS as_champion,
       CAST((SELECT count(*) FROM valid v WHERE v.runner_up = c.old_name) AS BIGINT)
           AS as_runner_up
FROM cur c
"""

RESOLVE_ALIAS_CHAINS_SQL = "WITH RECURSIVE " + ALIASES_CTE.strip() + r""",
walk AS (
    SELECT old_name, new_name AS name, 1 AS hops, [old_name, new_name] AS seen
    FROM cur WHERE old_name <> new_name
    UNION ALL
    SELECT w.old_name, c.new_name AS name, w.hops + 1 AS hops,
           list_append(w.seen, c.new_name) AS seen
    FROM walk w JOIN cur c ON w.name = c.old_name
    WHERE NOT list_contains(w.seen, c.new_name)),
last_step AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY old_name ORDER BY hops DESC) AS rn
                   FROM walk) WHERE rn = 1)
SELECT l.old_name, l.name AS final_name, CAST(l.hops AS INTEGER) AS hops,
       (c.old_name IS NOT NULL) AS in_cycle
FROM last_step l LEFT JOIN cur c ON l.name = c.old_name
UNION ALL
SELECT old_name, old_name AS final_name, 0 AS hops, true AS in_cycle
FROM cur WHERE old_name = new_name
"""
