"""Cleaning the raw archive into cleaned-format text.

A cleaned line is ``year,date_range,champion,score,runner_up,mvp,area`` with
champion and runner-up renamed one hop, the champion tagged from the cut-off
season on, nulls written as empty text and trailing commas removed; fields
after the sixth are dropped.  An empty mvp before a tag keeps its slot
(``...,runner_up,,E``) so the tag stays in the seventh field.

The cleaning is narrow per line apart from the two lookup joins (champion
and runner-up), so the input is never shuffled as a whole for anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.text import drop_trailing_commas, field, is_blank, join_fields, split_fields, strict_int
from pennant.operators.lookup import DEFAULT_SINCE, TeamLookup, rename_and_tag, tag_area
from pennant.files import require_new_folder
from pennant.sinks.text import cleaned_line, write_lines
from pennant.sources.finals import classify_final_lines
from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE, FINALS_CTE, with_parts

CLEAN, QUARANTINED = "clean", "quarantined"


def cleaned_text() -> F.Column:
    """The cleaned line of a renamed and tagged finals row; a comma or line break in a value fails."""
    return cleaned_line([(F.col(c), c) for c in
                         ("year", "date_range", "champion", "score", "runner_up", "mvp", "area")])


def clean_valid_lines(classified: DataFrame, aliases: DataFrame, areas: DataFrame,
                      since: int = DEFAULT_SINCE,
                      lookup: TeamLookup | None = None) -> DataFrame:
    """Valid classified lines renamed, tagged and rendered; keeps metadata and fields."""
    valid = classified.where(F.col("reason").isNull())
    tagged = rename_and_tag(valid, aliases, areas, season_col="year", since=since,
                            lookup=lookup)
    return tagged.withColumn("clean_line", cleaned_text())


def quarantine_status(lines: DataFrame, aliases: DataFrame, areas: DataFrame,
                      since: int = DEFAULT_SINCE,
                      lookup: TeamLookup | None = None,
                      keep_fields: bool = False, id_col: str = "line_id") -> DataFrame:
    """One row per non-blank line: ``line_id, status, line, reason``.

    ``id_col`` names the column that says which line it is; text files have no
    line ids, so there it is ``src_file``.
    Clean lines carry their cleaned text; malformed lines keep the raw text
    with reason ``too_few_fields`` or ``bad_year``.  One pass: every line goes
    through the same lookup joins (a malformed line simply finds nothing or is
    not rendered), so the input is scanned once.  With ``keep_fields`` the
    renamed ``champion``, its ``area`` and the ``year`` are kept as well.
    """
    classified = classify_final_lines(lines).where(
        F.col("reason").isNull() | (F.col("reason") != "blank")
    )
    tagged = rename_and_tag(classified, aliases, areas, season_col="year", since=since,
                            lookup=lookup)
    clean = F.col("reason").isNull()
    extra = ["champion", "area", "year"] if keep_fields else []
    return tagged.select(
        id_col,
        F.when(clean, F.lit(CLEAN)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.when(clean, cleaned_text()).otherwise(F.col("line")).alias("line"),
        "reason",
        *extra,
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed non-blank lines with their reason: ``line_id, line, reason``.

    Needs no lookups: malformed lines are kept as delivered.
    """
    return classify_final_lines(lines).where(
        F.col("reason").isNotNull() & (F.col("reason") != "blank")
    ).select("line_id", "line", "reason")


def clean_finals(lines: DataFrame, aliases: DataFrame, areas: DataFrame, output: str,
                 since: int = DEFAULT_SINCE) -> DataFrame:
    """Clean every non-blank line and write the cleaned text to ``output``.

    Any malformed line fails the job before anything is written.  Returns
    ``(line_id, line)`` (``(src_file, line)`` for text input, which has no
    ids) read back from a Parquet copy kept beside the text (``output`` +
    ``.rows``), so the result is not computed twice.
    """
    spark = lines.sparkSession
    require_new_folder(spark, output)
    classified = classify_final_lines(lines)
    bad = classified.where(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
    first_bad = bad.limit(1).collect()
    if first_bad:
        row = first_bad[0].asDict()
        where = row.get("line_id", row.get("src_file"))
        raise ValueError(f"malformed line {where} ({row['reason']}): {row['line']!r}")
    lookup = TeamLookup.store(aliases, areas)
    meta = ["line_id"] if "line_id" in lines.columns else \
        [c for c in ("src_file",) if c in lines.columns]
    cleaned = clean_valid_lines(classified, aliases, areas, since, lookup).select(
        *meta, F.col("clean_line").alias("line")
    )
    rows_path = output.rstrip("/") + ".rows"
    require_new_folder(spark, rows_path)
    cleaned.write.mode("errorifexists").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    write_lines(stored, output)
    return stored


def clean_finals_quarantined(lines: DataFrame, aliases: DataFrame, areas: DataFrame,
                             output: str, quarantine: str,
                             since: int = DEFAULT_SINCE, id_col: str = "line_id") -> DataFrame:
    """Clean what can be cleaned and set malformed lines aside with a reason.

    Cleaned lines go to ``output`` as text; quarantined lines go to
    ``quarantine`` as Parquet rows ``(line_id, line, reason)``.  Returns
    ``(line_id, status, line, reason)`` for every non-blank line, computed
    once and stored beside the outputs.  ``id_col`` is as in ``quarantine_status``.
    """
    spark = lines.sparkSession
    for path in (output, quarantine):
        require_new_folder(spark, path)
    rows_path = output.rstrip("/") + ".rows"
    require_new_folder(spark, rows_path)
    quarantine_status(lines, aliases, areas, since, TeamLookup.store(aliases, areas), id_col=id_col) \
        .write.mode("errorifexists").partitionBy("status").parquet(rows_path)
    stored = spark.read.parquet(rows_path).select(id_col, "status", "line", "reason")
    write_lines(stored.where(F.col("status") == CLEAN), output)
    stored.where(F.col("status") == QUARANTINED).select(id_col, "line", "reason") \
        .write.mode("errorifexists").parquet(quarantine)
    return stored


def retag_cleaned_lines(lines: DataFrame, areas: DataFrame, output: str, since: int = DEFAULT_SINCE) -> DataFrame:
    """Bring the area tags of cleaned lines up to date and write the text to ``output``.

    Names stay as written.  From ``since`` on an ``E`` or ``W`` in the mvp's
    place is a misplaced tag; old tags and later fields are dropped.  Returns
    ``(line_id, line, changed)`` of every non-blank line, stored beside the text
    (``output`` + ``.rows``).  Applied to its own output it changes nothing.
    """
    spark = lines.sparkSession
    rows_path = output.rstrip("/") + ".rows"
    for path in (output, rows_path):
        require_new_folder(spark, path)
    fields = F.col("fields")
    split = lines.where(~is_blank(F.col("line"))).select(
        "line_id", F.col("line").alias("before"), split_fields(drop_trailing_commas(F.col("line"))).alias("fields")) \
        .withColumns({"year": strict_int(field(fields, 0)), "champion": field(fields, 2)})
    misplaced = (F.col("year") >= since) & field(fields, 5).isin("E", "W")
    line = join_fields(*[field(fields, i) for i in range(5)], F.when(misplaced, None).otherwise(field(fields, 5)),
                       F.col("area"))
    tag_area(split, areas, season_col="year", since=since).select("line_id", line.alias("line"), "before") \
        .select("line_id", "line", (F.col("line") != F.col("before")).alias("changed")) \
        .write.mode("errorifexists").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    write_lines(stored, output)
    return stored


# Checking SQL (DuckDB): the status of every non-blank archive line.

CLEAN_FINALS_QUARANTINED_SQL = with_parts(FINALS_CTE, ALIASES_CTE, AREAS_CTE, CLEAN_LINES_CTE) + r"""
SELECT line_id, 'clean' AS status, clean_line AS line, CAST(NULL AS VARCHAR) AS reason
FROM clean_lines
UNION ALL
SELECT line_id, 'quarantined' AS status, line, reason
FROM reasons WHERE reason IS NOT NULL AND reason <> 'blank'
"""
