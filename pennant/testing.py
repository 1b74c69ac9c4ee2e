"""Comparing a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets after normalising values that the two
engines represent differently (timestamps with or without a zone, lists and
arrays, integer widths).
"""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

from pyspark.sql import DataFrame


def duckdb_connection(tables_dir: str):
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    """The rows of a Spark result, normalised for comparison."""
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalised rows of a DuckDB statement."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def compare(df: DataFrame, con, sql: str) -> str | None:
    """None when ``df`` equals the SQL result as a multiset, else a short report."""
    cols, expected = sql_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = rows_of(df)
    a, b = collections.Counter(got), collections.Counter(expected)
    if a == b:
        return None
    missing = list((b - a).elements())[:3]
    extra = list((a - b).elements())[:3]
    return f"rows differ: spark {len(got)} sql {len(expected)}; missing {missing}; extra {extra}"
