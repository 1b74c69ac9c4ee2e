"""Cleaned-format finals text: ``year,date_range,champion,score,runner_up[,mvp][,area]``.

Cleaned lines are ragged.  Trailing commas are dropped before splitting, so a
line has five fields (no mvp and no area), six, seven, or more.  The area is
read only from lines of exactly seven fields, which is how the cleaning step
writes it.  A non-blank line with fewer than three fields cannot name a
champion and fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions.sql_parts import CLEANED_CTE, with_parts
from pennant.functions.text import drop_trailing_commas, field, is_blank, split_fields, strict_int

AREA_FIELDS = 7
MIN_FIELDS = 3


def _guarded(value: Column, bad: Column, message: Column) -> Column:
    """``value``, or a job failure with ``message`` where ``bad`` holds."""
    return F.when(bad, F.raise_error(message)).otherwise(value)


def read_cleaned(lines: DataFrame | SparkSession, path: str | None = None,
                 line_col: str = "line") -> DataFrame:
    """Typed cleaned rows: one per non-blank line.

    ``lines`` is a DataFrame with a ``line`` column, or a session, in which
    case every part file at ``path`` is read.

    Columns: the metadata that is present (``line_id``, ``src_file``), then
    ``year`` (null if not an integer), ``champion``, ``area`` and ``n_fields``.
    The field-count check lives inside ``year``, ``champion`` and ``area``, so
    any use of any of them fails on a short line, whichever filter Spark
    evaluates first.
    """
    if isinstance(lines, SparkSession):
        return read_cleaned_text(lines, path)
    meta = [c for c in ("line_id", "src_file") if c in lines.columns]
    raw = F.col(line_col)
    fields = split_fields(drop_trailing_commas(raw))
    short = F.size(F.col("_fields")) < MIN_FIELDS
    message = F.concat(F.lit("cleaned line with fewer than 3 fields: "), F.col("_raw"))
    return (
        lines.where(~is_blank(raw))
        .select(*meta, raw.alias("_raw"), fields.alias("_fields"))
        .select(
            *meta,
            _guarded(strict_int(field(F.col("_fields"), 0)), short, message).alias("year"),
            _guarded(field(F.col("_fields"), 2), short, message).alias("champion"),
            _guarded(
                F.when(F.size(F.col("_fields")) == AREA_FIELDS, field(F.col("_fields"), 6)),
                short,
                message,
            ).alias("area"),
            F.size(F.col("_fields")).alias("n_fields"),
            F.col("_raw"),
        )
    )


def require_year(cleaned: DataFrame) -> DataFrame:
    """Replace ``year`` by a checked year that fails the job when it is not an integer."""
    message = F.concat(F.lit("cleaned line with a non-integer year: "), F.col("_raw"))
    return cleaned.withColumn(
        "year", _guarded(F.col("year"), F.col("year").isNull(), message)
    )


def read_cleaned_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a cleaned-text folder (or a glob) as typed rows."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("src_file")
    )
    return read_cleaned(lines)


# Checking SQL (DuckDB) for reading cleaned_lines.

READ_CLEANED_SQL = with_parts(CLEANED_CTE) + \
    "SELECT line_id, src_file, year, champion, area, n_fields FROM cleaned\n"
