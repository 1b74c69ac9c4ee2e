"""Small tables built inside the tests."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def lines_df(spark, texts, src_file="finals/a.csv"):
    """final_lines rows for the given texts, one second apart."""
    rows = [(i + 1, src_file, i + 1, T0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id bigint, src_file string, line_no int, arrived_at timestamp, line string")


def aliases_df(spark, pairs, at=T0):
    rows = [(o, n, at if len(p) == 2 else p[2]) for p in pairs for (o, n) in [p[:2]]]
    return spark.createDataFrame(rows, "old_name string, new_name string, added_at timestamp")


def areas_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "team string, area string")


def cleaned_df(spark, texts, src_file="cleaned/x/part-m-00000"):
    rows = [(i + 1, src_file, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, src_file string, line string")


def records_df(spark, rows):
    """championships rows: (record_id, competition, season, champion, runner_up, mvp)."""
    full = [(r, c, s, "4.1-4.9", ch, "4-0", ru, m) for (r, c, s, ch, ru, m) in rows]
    return spark.createDataFrame(
        full, "record_id bigint, competition string, season int, date_range string, "
              "champion string, score string, runner_up string, mvp string")


# The dictionaries of the quirk tests: a one-hop chain, and a team in both areas.
QUIRK_ALIASES = [("A", "B"), ("B", "C")]
QUIRK_AREAS = [("C", "E"), ("Both", "E"), ("D", "W"), ("Both", "W")]
