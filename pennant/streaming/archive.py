"""Cleaning, counting and merging archive lines continuously as they arrive.

Arriving lines are Parquet files dropped into a landing folder with the
columns of ``final_lines``.  Every job keeps its progress in a checkpoint
folder; stopped and started again with the same folders it resumes where it
stopped, with no line lost or handled twice:

* ``clean_stream`` appends each line's status to a Parquet file sink
  partitioned by status (``status=clean`` holds the cleaned text,
  ``status=quarantined`` the raw malformed lines with their reason).  The
  file sink commits each micro-batch exactly once.
* ``titles_stream`` keeps running counts per (champion, area) in the state
  store and appends every micro-batch's changed counts to a keyed table; re-publishing a batch after a failure writes the same values.
* ``upsert_stream`` merges each micro-batch into the keyed cleaned table,
  where the line delivered last wins whatever order batches come in.

The dictionaries are reduced once when a job starts and stored beside its
checkpoint (and sized there, to decide whether micro-batches broadcast it),
so micro-batches join against the compact lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pennant.operators.lookup import DEFAULT_SINCE, TeamLookup, rename_and_tag
from pennant.operators.titles import route_by_area
from pennant.plans.cleaning import quarantine_status
from pennant.plans.upsert import CleanedTable, KeyedTable
from pennant.sources.finals import valid_finals

# Most files that one micro-batch takes in.
FILES_PER_BATCH = 1000

FINAL_LINES_SCHEMA = "line_id bigint, src_file string, line_no int, arrived_at timestamp, line string"


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of archive lines, oldest files first."""
    return (
        spark.readStream.schema(FINAL_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def stored_lookup(aliases: DataFrame, areas: DataFrame, checkpoint: str) -> TeamLookup:
    """The job's lookup, stored beside its checkpoint and reused after a restart."""
    return TeamLookup.store(aliases, areas, folder=f"{checkpoint.rstrip('/')}_lookup")


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def start_writing(rows: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start appending streamed rows to the Parquet dataset ``output``, each exactly once."""
    writer = rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(writer, available_now).start()


def clean_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                 aliases: DataFrame, areas: DataFrame, since: int = DEFAULT_SINCE,
                 available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start cleaning arriving lines into ``output`` (status-partitioned Parquet)."""
    lookup = stored_lookup(aliases, areas, checkpoint)
    status = quarantine_status(read_arrivals(spark, landing, files_per_batch), aliases, areas,
                               since, lookup)
    writer = (
        status.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def read_clean_stream(spark: SparkSession, output: str) -> DataFrame:
    """What ``clean_stream`` committed: ``line_id, status, line, reason``."""
    return spark.read.parquet(output).select("line_id", "status", "line", "reason")


def counts_table(spark: SparkSession, root: str) -> KeyedTable:
    """The published running counts, newest micro-batch winning per key."""
    return KeyedTable(spark, root, ["champion", "area"], ["epoch"],
                          "champion string, area string, titles bigint, epoch bigint")


def titles_stream(spark: SparkSession, landing: str, counts_root: str, checkpoint: str,
                  aliases: DataFrame, areas: DataFrame, since: int | None = None,
                  tag_since: int = DEFAULT_SINCE, available_now: bool = True,
                  files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start keeping running title counts of valid arriving lines (from ``since`` on)."""
    lookup = stored_lookup(aliases, areas, checkpoint)
    finals = valid_finals(read_arrivals(spark, landing, files_per_batch))
    if since is not None:
        finals = finals.where(F.col("year") >= since)
    tagged = rename_and_tag(finals, aliases, areas, season_col="year", since=tag_since,
                            runner_up_col=None, lookup=lookup)
    counts = tagged.groupBy("champion", "area").agg(F.count(F.lit(1)).alias("titles"))
    table = counts_table(spark, counts_root)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.merge(batch.withColumn("epoch", F.lit(epoch).cast("bigint")))

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


def read_titles_stream(spark: SparkSession, counts_root: str) -> DataFrame:
    """The published counts with their route: ``route, champion, area, titles``."""
    counts = counts_table(spark, counts_root).read()
    return route_by_area(counts).select("route", "champion", "area",
                                        F.col("titles").cast("bigint").alias("titles"))


def upsert_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                  aliases: DataFrame, areas: DataFrame, since: int = DEFAULT_SINCE,
                  available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start merging arriving lines into the keyed cleaned table at ``table_root``."""
    lookup = stored_lookup(aliases, areas, checkpoint)
    table = CleanedTable(spark, table_root)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, aliases, areas, since, lookup)

    writer = read_arrivals(spark, landing, files_per_batch).writeStream \
        .option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now).start()
