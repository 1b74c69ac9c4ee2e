"""Numbering rows 1, 2, ... within groups without gathering a group in one task.

A window partitioned by the group key would send each group, here each of the
three output routes, to a single task.  Instead the rows are range-partitioned
on ``(group, order)`` and sorted inside each partition; every partition then
counts its rows per group, a running sum over those counts (one row per
partition and group) gives each partition's offset, and a row's number is
its offset plus its index inside the partition.  The sorted rows are written
to the shared checkpoint folder once so that partition contents cannot
change between the counting pass and the numbering pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.session import checkpoint_root

_ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def number_within_groups(df: DataFrame, group_col: str, order_cols: Sequence[str],
                         out_col: str = "pos", num_partitions: int | None = None, many_groups: bool = False) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its group, by ``order_cols``.

    The order columns must be unique within a group.  The result keeps the
    range partitioning and the in-partition order, so a writer that follows
    can emit each group's rows in position order without sorting again.
    Without ``num_partitions`` adaptive execution may merge neighbouring
    ranges of a small input; merged ranges stay contiguous and in order.

    The offsets are sent to every task.  With ``many_groups`` they are joined like
    any other table instead, and the order of the result is not kept.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    mask = (1 << _ROW_INDEX_BITS) - 1
    ranged = (df.repartitionByRange(num_partitions, group_col, *order_cols) if num_partitions
              else df.repartitionByRange(group_col, *order_cols))
    ordered = (
        ranged.sortWithinPartitions(group_col, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(mask)))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part", group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    running = Window.partitionBy(group_col).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_part", group_col, "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
    )
    # one row per (partition, group): with few groups a size fixed by the partition count
    numbered = ordered.join(offsets if many_groups else F.broadcast(offsets), ["_part", group_col], "inner")
    return numbered.withColumn(
        out_col, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_idx", "_first", "_offset")
