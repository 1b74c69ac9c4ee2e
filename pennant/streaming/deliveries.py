"""Passing on archive lines as they arrive, without those that were delivered shortly before.

The state holds when each line was last delivered, and forgets it once the
archive's clock, the latest arrival seen, is past the limit.  It therefore grows
with the lines of the last weeks, not with the archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from pennant.streaming.archive import FILES_PER_BATCH, read_arrivals, start_writing

LIMIT = dt.timedelta(days=30)
LATENESS = "1 day"      # lines that arrive out of order by more than this are taken for lost
# The lines are dealt over this many state entries: calls of the state function for
# each line or file would take most of the time.  A checkpoint keeps the number it began with.
STATE_ENTRIES = 1024


def _first_deliveries(limit: int):
    """State function: the deliveries that come more than ``limit`` microseconds after the same line's last one."""
    # defined in here so that it is sent to the executors whole: they need pandas only
    def run(key, frames, state):
        import pandas as pd

        last = {(file, line_no, line): arrived for file, line_no, line, arrived in zip(*state.get)} if state.exists else {}
        passed = []
        if not state.hasTimedOut:
            for arrived, line_id, *line in sorted(row for frame in frames for row in zip(
                    *(frame[c].tolist() for c in ["arrived", "line_id", "src_file", "line_no", "line"]))):
                line = tuple(line)
                before = last.get(line)
                if before is None or arrived - before > limit:
                    passed.append((line_id, *line[:2], arrived, line[2]))
                last[line] = arrived if before is None else max(before, arrived)
        clock = state.getCurrentWatermarkMs()
        last = {line: arrived for line, arrived in last.items() if (arrived + limit) // 1000 >= clock}
        if last:
            state.update(tuple(zip(*[(*line, arrived) for line, arrived in last.items()])))
            state.setTimeoutTimestamp((min(last.values()) + limit) // 1000 + 1)
        elif state.exists:
            state.remove()
        if passed:
            yield pd.DataFrame(passed, columns=["line_id", "src_file", "line_no", "arrived", "line"])

    return run


def new_lines_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, limit: dt.timedelta = LIMIT,
                     available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start appending arriving lines to ``output``, all columns unchanged, without repeats.

    A line is a repeat when the same text at the same place of the same file was
    delivered at most ``limit`` before, whether that delivery was passed on or not.
    """
    arrivals = read_arrivals(spark, landing, files_per_batch).withWatermark("arrived_at", LATENESS)
    passed = arrivals.withColumn("arrived", F.unix_micros("arrived_at")) \
        .withColumn("entry", F.pmod(F.xxhash64("src_file", "line_no"), F.lit(STATE_ENTRIES))).groupBy("entry") \
        .applyInPandasWithState(
            _first_deliveries(limit // dt.timedelta(microseconds=1)),
            "line_id long, src_file string, line_no int, arrived long, line string",
            "src_file array<string>, line_no array<int>, line array<string>, last array<long>", "append",
            GroupStateTimeout.EventTimeTimeout)
    return start_writing(passed.select("line_id", "src_file", "line_no", F.timestamp_micros("arrived").alias("arrived_at"),
                                       "line"), output, checkpoint, available_now)
