"""Keyed tables to which every merge is appended, and of which the newest row per key wins.

A table is one Parquet dataset.  A merge appends its own batch, one row per key;
reading picks the row with the largest ordering struct per key.  Both are a
grouped ``max`` with a partial step, so a key delivered many times is reduced
inside each task.  Re-applying the same rows, in any batches or order, gives
the same table, which is what makes replays after a failure harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE, FINALS_CTE, with_parts
from pennant.files import path_exists
from pennant.operators.lookup import DEFAULT_SINCE, TeamLookup
from pennant.plans.cleaning import clean_valid_lines
from pennant.sources.finals import classify_final_lines


class KeyedTable:
    """The Parquet dataset at ``path``, read as one row per key.

    ``schema`` lists the columns with their types, ``order`` those that decide
    what is newest.  Superseded rows stay in the dataset; to drop them, write
    what ``read`` returns to a new path.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], schema: str):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema
        self.columns = [part.split()[0] for part in schema.split(",")]

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.columns if c not in self.keys]
        ordered = self.order + [c for c in others if c not in self.order]
        pick = F.max(F.struct(*ordered)).alias("_p")
        return rows.groupBy(*self.keys).agg(pick).select(
            *self.keys, *[F.col(f"_p.{c}").alias(c) for c in others]).select(*self.columns)

    def merge(self, rows: DataFrame) -> None:
        """Append the newest row per key of ``rows`` (same columns)."""
        self._newest(rows.select(*self.columns)).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """One row per key; an empty table when nothing was merged yet."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self._newest(self.spark.read.schema(self.schema).parquet(self.path))


CLEANED_SCHEMA = "src_file string, year int, line_id bigint, arrived_at timestamp, line string"
QUARANTINE_SCHEMA = "line_id bigint, src_file string, line_no int, arrived_at timestamp, line string, reason string"


class CleanedTable:
    """The cleaned archive keyed by (src_file, year), with its quarantine.

    The line delivered last (latest ``arrived_at``, then larger ``line_id``)
    holds each key; an older delivery never replaces a newer stored row.
    Malformed lines are kept in the quarantine, once per ``line_id``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root.rstrip('/')}/table", ["src_file", "year"],
                                    ["arrived_at", "line_id"], CLEANED_SCHEMA)
        self.quarantine = KeyedTable(spark, f"{root.rstrip('/')}/quarantine", ["line_id"],
                                         ["arrived_at"], QUARANTINE_SCHEMA)

    def merge(self, lines: DataFrame, aliases: DataFrame, areas: DataFrame,
              since: int = DEFAULT_SINCE, lookup: TeamLookup | None = None) -> None:
        """Clean a batch of archive lines and merge it into the table and quarantine.

        Without a ``lookup`` the dictionaries are reduced and stored for this
        merge alone.
        """
        # the batch is read for each of the two merges: a parsed copy would be twice its size
        classified = classify_final_lines(lines)
        self.quarantine.merge(classified.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")))
        lookup = lookup or TeamLookup.store(aliases, areas)
        self.table.merge(clean_valid_lines(classified, aliases, areas, since, lookup).select(
            "src_file", "year", "line_id", "arrived_at", F.col("clean_line").alias("line")))

    def read(self) -> DataFrame:
        """The cleaned table: one row per (src_file, year)."""
        return self.table.read()

    def read_quarantine(self) -> DataFrame:
        """The malformed lines seen so far, once per line_id, with their reason."""
        return self.quarantine.read()


# Checking SQL (DuckDB): the final cleaned table keyed by file and season.

UPSERT_CLEANED_FINALS_SQL = with_parts(FINALS_CTE, ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE) + r"""
SELECT src_file, year, line_id, arrived_at, clean_line AS line
FROM (SELECT *, row_number() OVER (PARTITION BY src_file, year
                                   ORDER BY arrived_at DESC, line_id DESC) AS rn
      FROM clean_lines) WHERE rn = 1
"""
