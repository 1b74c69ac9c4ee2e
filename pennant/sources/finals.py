"""Raw finals archive lines: parsing and validation.

A raw line is ``year,date_range,champion,score,runner_up,mvp`` with no header,
quotes or escapes.  Parsing keeps every field exactly as written except the
year, which is trimmed of spaces and read as an int.  Validation names the
first reason a line cannot be cleaned:

* ``blank``: empty or white space only;
* ``too_few_fields``: fewer than five comma-separated fields;
* ``bad_year``: the first field is not a sign and digits that fit an int.

Everything is a narrow projection over the scan, so it runs in the scan stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions.sql_parts import FINALS_CTE, with_parts
from pennant.functions.text import field, is_blank, split_fields, strict_int, strip_final_cr

# The typed columns of one finals row, in text order.
FINALS_COLUMNS = ("year", "date_range", "champion", "score", "runner_up", "mvp")

# Columns copied from the archive table when present.
LINE_METADATA = ("line_id", "src_file", "line_no", "arrived_at")

MIN_FIELDS = 5


def classify_final_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line and attach ``reason`` (null for a valid line).

    Keeps the metadata columns, the raw ``line``, the parsed fields and
    ``n_fields``.  Blank lines are kept here with reason ``blank`` so that
    callers can choose to report or skip them.

    The reason is computed from cheap pieces (the text before the first
    comma and the number of commas) rather than from the split fields:
    Spark pushes a filter on ``reason`` below the projection, and there the
    split would be repeated for every test.
    """
    raw = F.col(line_col)
    text = strip_final_cr(raw)
    meta = [c for c in LINE_METADATA if c in lines.columns]
    n_fields = (F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) + 1)
    year = strict_int(F.substring_index(text, ",", 1))
    reason = (
        F.when(is_blank(text), F.lit("blank"))
        .when(n_fields < MIN_FIELDS, F.lit("too_few_fields"))
        .when(year.isNull(), F.lit("bad_year"))
    )
    fields = F.col("_fields")
    return lines.select(
        *meta,
        raw.alias("line"),
        split_fields(text).alias("_fields"),
        year.alias("year"),
        n_fields.cast("int").alias("n_fields"),
        reason.alias("reason"),
    ).select(
        *meta,
        "line",
        "year",
        field(fields, 1).alias("date_range"),
        field(fields, 2).alias("champion"),
        field(fields, 3).alias("score"),
        field(fields, 4).alias("runner_up"),
        F.nullif(field(fields, 5), F.lit("")).alias("mvp"),
        "n_fields",
        "reason",
    )


def read_finals(lines: DataFrame | SparkSession, path: str | None = None,
                line_col: str = "line") -> DataFrame:
    """Typed finals rows, one per non-blank line, malformed lines included.

    ``lines`` is a DataFrame with a ``line`` column (and, when present, the
    archive metadata), or a session, in which case the text files at ``path``
    are read.  ``year`` is null where the first field is not an integer;
    fields beyond the line's length are null; an empty mvp is null.
    """
    if isinstance(lines, SparkSession):
        return read_finals_text(lines, path)
    meta = [c for c in LINE_METADATA if c in lines.columns]
    return (
        classify_final_lines(lines, line_col)
        .where(F.col("reason").isNull() | (F.col("reason") != "blank"))
        .select(*meta, *FINALS_COLUMNS, "n_fields")
    )


def valid_finals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows of the lines that can be cleaned (no blank or malformed ones)."""
    meta = [c for c in LINE_METADATA if c in lines.columns]
    return (
        classify_final_lines(lines, line_col)
        .where(F.col("reason").isNull())
        .select(*meta, *FINALS_COLUMNS, "n_fields")
    )


def validate_final_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every blank or malformed line with the first reason it cannot be cleaned."""
    meta = [c for c in ("line_id", "src_file", "line_no") if c in lines.columns]
    return (
        classify_final_lines(lines, line_col)
        .where(F.col("reason").isNotNull())
        .select(*meta, "reason")
    )


def read_finals_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless finals text files (a file, folder or glob) as typed rows.

    ``src_file`` is the file each line came from.  Text lines carry no id, so
    the result has no ``line_id``.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("src_file")
    )
    return read_finals(lines)


# Checking SQL (DuckDB) for parsing and validating final_lines.

READ_FINALS_SQL = with_parts(FINALS_CTE) + r"""
SELECT line_id, src_file, line_no, arrived_at, year, date_range, champion, score, runner_up,
       mvp, n_fields
FROM reasons WHERE NOT blank
"""

VALIDATE_FINAL_LINES_SQL = with_parts(FINALS_CTE) + r"""
SELECT line_id, src_file, line_no, reason FROM reasons WHERE reason IS NOT NULL
"""
