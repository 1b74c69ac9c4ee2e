"""Running title counts in which every season counts once, whoever it was last given to.

The state holds, for each file and season, the champion of the line delivered
last.  When a later line names another one, the title moves: one change takes it
from the old champion and one gives it to the new.  Changes are appended by
Spark's file sink, which writes every micro-batch exactly once, so their sums are
the running counts at any moment, also after a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from pennant.operators.lookup import DEFAULT_SINCE, rename_and_tag
from pennant.operators.titles import route_by_area
from pennant.sources.finals import valid_finals
from pennant.streaming.archive import FILES_PER_BATCH, read_arrivals, start_writing, stored_lookup

CHANGES = "champion string, area string, change long"
# A state entry holds this many successive years of a file: one call of the state
# function for each single season would take most of the time.
YEARS_TOGETHER = 64
HELD = "year array<int>, arrived array<long>, line_id array<long>, champion array<string>, area array<string>"


def _title_changes():
    """State function: the changes that new lines make, given the lines that held the seasons so far."""
    # defined in here so that it is sent to the executors whole: they need pandas only
    def run(key, frames, state):
        import pandas as pd

        held = {year: line for year, *line in zip(*state.get)} if state.exists else {}
        before = dict(held)
        for frame in frames:
            for year, *line in frame[["year", "arrived", "line_id", "champion", "area"]].itertuples(index=False, name=None):
                if year not in held or line[:2] > held[year][:2]:
                    held[year] = line
        state.update(tuple(zip(*[(year, *line) for year, line in held.items()])))
        changes = []
        for year, line in held.items():
            taken = before.get(year)
            if taken is None or taken[2:] != line[2:]:
                changes += [(*line[2:], 1)] + ([(*taken[2:], -1)] if taken else [])
        if changes:
            yield pd.DataFrame(changes, columns=["champion", "area", "change"])

    return run


def latest_titles_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, aliases: DataFrame,
                         areas: DataFrame, since: int = DEFAULT_SINCE, available_now: bool = True,
                         files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start appending the title changes of arriving lines to ``output``.

    Blank and malformed lines are left out.  The line delivered last holds a
    season, whatever order lines arrive in; of lines delivered at the same moment
    it is the one with the larger ``line_id``.
    """
    tagged = rename_and_tag(valid_finals(read_arrivals(spark, landing, files_per_batch)), aliases, areas,
                            season_col="year", since=since, runner_up_col=None,
                            lookup=stored_lookup(aliases, areas, checkpoint))
    changes = tagged.select("src_file", "year", F.unix_micros("arrived_at").alias("arrived"), "line_id", "champion",
                            "area", F.floor(F.col("year") / YEARS_TOGETHER).alias("years")).groupBy("src_file", "years") \
        .applyInPandasWithState(_title_changes(), CHANGES, HELD, "append", GroupStateTimeout.NoTimeout)
    return start_writing(changes, output, checkpoint, available_now)


def read_latest_titles(spark: SparkSession, output: str) -> DataFrame:
    """``champion, area, titles, route`` of every team that holds a title now."""
    counts = spark.read.schema(CHANGES).parquet(output).groupBy("champion", "area").agg(F.sum("change").alias("titles"))
    return route_by_area(counts.where("titles > 0"))
