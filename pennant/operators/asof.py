"""Names as of a moment: which alias was known when an archive line arrived.

Each old name has a history of targets.  The history is cut into pieces of at
most ``PIECE`` entries, each valid from its first entry until the next piece
begins.  A line meets the one piece of its name that covers its arrival and picks
the entry there.  So neither a name with a very long history nor one that a third
of all lines carry makes every line look through every entry, and no name has to
be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.sql_parts import FINALS_CTE, with_parts
from pennant.operators.ranking import number_within_groups
from pennant.storage import stored

PIECE = 64


def alias_pieces(aliases: DataFrame, piece: int = PIECE) -> DataFrame:
    """``old_name, known_from, known_to, entries``: the alias history in pieces, in order of time.

    Of entries made at the same moment the smallest target holds.
    """
    entries = aliases.groupBy("old_name", "added_at").agg(F.min("new_name").alias("new_name"))
    pieces = number_within_groups(entries, "old_name", ["added_at"], many_groups=True) \
        .groupBy("old_name", F.floor((F.col("pos") - 1) / piece).alias("piece")).agg(
            F.min("added_at").alias("known_from"),
            F.array_sort(F.collect_list(F.struct("added_at", "new_name"))).alias("entries"))
    following = Window.partitionBy("old_name").orderBy("piece")
    return pieces.withColumn("known_to", F.lead("known_from").over(following)).drop("piece")


def names_as_delivered(finals: DataFrame, aliases: DataFrame, piece: int = PIECE) -> DataFrame:
    """``line_id, src_file, year, arrived_at, champion, runner_up`` of every line in ``finals``.

    Both names are renamed one hop by the newest alias that was known when the
    line arrived; entries made at that very moment are known.  A name without such
    an alias stays as recorded.
    """
    pieces = stored(alias_pieces(aliases, piece), "alias-history")
    out = finals.select("line_id", "src_file", "year", "arrived_at", "champion", "runner_up")
    for name in ("champion", "runner_up"):
        known = (F.col(name) == F.col("old_name")) & (F.col("arrived_at") >= F.col("known_from")) & \
            (F.col("known_to").isNull() | (F.col("arrived_at") < F.col("known_to")))
        so_far = F.filter("entries", lambda entry: entry["added_at"] <= F.col("arrived_at"))
        out = out.join(pieces, known, "left") \
            .withColumn(name, F.coalesce(F.element_at(so_far, -1)["new_name"], name)).drop(*pieces.columns)
    return out


# Checking SQL (DuckDB): the newest alias known at each line's arrival.
NAMES_AS_DELIVERED_SQL = with_parts(FINALS_CTE) + r"""
, named AS (
    SELECT v.line_id, v.src_file, v.year, v.arrived_at, v.champion, v.runner_up,
           (SELECT a.new_name FROM aliases a WHERE a.old_name = v.champion AND a.added_at <= v.arrived_at
            ORDER BY a.added_at DESC, a.new_name LIMIT 1) AS new_champion,
           (SELECT a.new_name FROM aliases a WHERE a.old_name = v.runner_up AND a.added_at <= v.arrived_at
            ORDER BY a.added_at DESC, a.new_name LIMIT 1) AS new_runner_up
    FROM valid v)
SELECT line_id, src_file, year, arrived_at, COALESCE(new_champion, champion) AS champion,
       COALESCE(new_runner_up, runner_up) AS runner_up
FROM named
"""
