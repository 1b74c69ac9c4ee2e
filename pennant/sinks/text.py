"""Text outputs: cleaned lines, numbered route outputs and named area files.

The cleaned format has no quoting, so a value holding a comma or a line
break would corrupt its row; such a value fails the job instead.  Every
writer refuses an output folder that already exists.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, AREAS_CTE, RANKED_SELECT, RECORDS_CTE, with_parts
from pennant.files import hadoop_path, require_new_folder
from pennant.functions.text import join_fields
from pennant.operators.titles import ROUTE_FILES

UNSAFE_VALUE = r"[,\r\n]"


def checked_value(value: Column, label: str) -> Column:
    """``value`` as text, failing the job when it holds a comma or a line break."""
    text = value.cast("string")
    return F.when(
        F.regexp_like(text, F.lit(UNSAFE_VALUE)),
        F.raise_error(F.concat(F.lit(f"{label} holds a comma or line break: "), text)),
    ).otherwise(text)


def cleaned_line(columns: Iterable[tuple[Column, str]]) -> Column:
    """Join checked values with commas, nulls empty, trailing commas removed."""
    return join_fields(*[checked_value(c, label) for c, label in columns])


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row as headerless UTF-8 text into a new folder."""
    require_new_folder(df.sparkSession, path)
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_cleaned(df: DataFrame, path: str,
                  columns=("season", "date_range", "champion", "score", "runner_up", "mvp", "area"),
                  id_col: str | None = "record_id") -> DataFrame:
    """Write renamed and tagged rows as cleaned text lines into a new folder.

    The columns are joined with commas, nulls as empty text, trailing commas
    removed; a value holding a comma or a line break fails the job.  The
    lines are stored once as Parquet beside the text (``path`` + ``.rows``),
    the text is written from that copy, and the copy is returned as
    ``(id_col, line)``.
    """
    spark = df.sparkSession
    require_new_folder(spark, path)
    rows_path = path.rstrip("/") + ".rows"
    require_new_folder(spark, rows_path)
    keep = [id_col] if id_col else []
    line = cleaned_line([(F.col(c), c) for c in columns])
    df.select(*keep, line.alias("line")).write.mode("errorifexists").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    write_lines(stored, path)
    return stored


def write_partitioned(numbered: DataFrame, path: str, route_col: str = "route",
                      separator: str = "\t") -> DataFrame:
    """Write ``key_text<separator>titles`` lines, one output folder per non-empty route.

    ``numbered`` is the result of ``sort_within_route``: range-partitioned and
    sorted by (route, key_text), so every route's part files, read in name
    order, list its lines in position order.  Returns the written lines as
    ``(route, pos, line)``.
    """
    require_new_folder(numbered.sparkSession, path)
    lines = numbered.select(
        F.col(route_col).alias("route"),
        "pos",
        "key_text",
        F.concat(F.col("key_text"), F.lit(separator), F.col("titles").cast("string")).alias("line"),
    ).sortWithinPartitions("route", "key_text")
    lines.select("route", F.col("line").alias("value")).write.mode("errorifexists") \
        .partitionBy("route").text(path)
    return lines.select("route", "pos", "line")


def write_named(numbered: DataFrame, path: str, route_col: str = "route",
                separator: str = "  ", names: dict[int, str] | None = None,
                line_sep: str = "\n") -> DataFrame:
    """Write each route into one named file; every file exists, empty ones included.

    A route without a name fails the job before any file is published, and so
    does a file that cannot be moved into place; what was written then stays in
    the folder's ``_parts``.

    ``line_sep`` ends every line (a newline by default; ``"\n "`` indents every
    line after the first, for readers that expect that layout).

    A single named file per route means a single writer per route: the rows
    of a route are gathered into one task, sorted there (spilling as needed)
    and committed, then the committed part file is renamed into place.
    Returns the written lines as ``(file, pos, line)``.
    """
    spark = numbered.sparkSession
    names = names or ROUTE_FILES
    require_new_folder(spark, path)
    staging = path.rstrip("/") + "/_parts"
    route = F.col(route_col)
    named = F.when(route.isin(list(names)), route).otherwise(F.raise_error(F.concat(
        F.lit("no file name for route "), F.coalesce(route.cast("string"), F.lit("null")))))
    lines = numbered.select(
        named.cast("int").alias("route"),
        "pos",
        "key_text",
        F.concat(F.col("key_text"), F.lit(separator), F.col("titles").cast("string")).alias("line"),
    )
    (
        lines.repartition(len(names), "route")
        .sortWithinPartitions("route", "key_text")
        .select("route", F.col("line").alias("value"))
        .write.mode("errorifexists").option("lineSep", line_sep).partitionBy("route")
        .text(staging)
    )
    jvm = spark.sparkContext._jvm
    _, fs = hadoop_path(spark, path)
    for route, name in names.items():
        target = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
        folder = jvm.org.apache.hadoop.fs.Path(f"{staging}/route={route}")
        parts = []
        if fs.exists(folder):
            parts = sorted(
                (s.getPath() for s in fs.listStatus(folder)
                 if s.getPath().getName().startswith("part-")),
                key=lambda p: p.getName(),
            )
        if len(parts) == 1:
            if not fs.rename(parts[0], target):
                raise OSError(f"could not move {parts[0]} to {target}")
        elif not parts:
            fs.create(target, False).close()
        else:
            raise RuntimeError(f"route {route} was written as {len(parts)} parts")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    file_of = F.create_map(*[x for r, n in names.items() for x in (F.lit(r), F.lit(n))])
    return lines.select(file_of[F.col("route")].alias("file"), "pos", "line")


# Checking SQL (DuckDB) for the lines each writer emits.

WRITE_CLEANED_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE) + r"""
SELECT record_id,
       regexp_replace(concat_ws(',', COALESCE(CAST(season AS VARCHAR), ''),
                                COALESCE(date_range, ''), COALESCE(champion, ''),
                                COALESCE(score, ''), COALESCE(runner_up, ''),
                                COALESCE(mvp, ''), COALESCE(area, '')), ',+$', '') AS line
FROM tagged_records
"""

_RECORD_COUNTS = r"""
counts AS (SELECT champion, area, CAST(count(*) AS BIGINT) AS titles
           FROM tagged_records GROUP BY champion, area)"""

WRITE_PARTITIONED_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE, _RECORD_COUNTS) + \
    "SELECT route, pos, key_text || chr(9) || CAST(titles AS VARCHAR) AS line FROM (" + \
    RANKED_SELECT + ")\n"

WRITE_NAMED_SQL = with_parts(ALIASES_CTE, AREAS_CTE, RECORDS_CTE, _RECORD_COUNTS) + \
    "SELECT CASE route WHEN 0 THEN 'areaEast.txt' WHEN 1 THEN 'areaWest.txt' " \
    "ELSE 'noArea.txt' END AS file, pos, key_text || '  ' || CAST(titles AS VARCHAR) AS line " \
    "FROM (" + RANKED_SELECT + ")\n"
