"""Streaming jobs: results after a stop and restart equal the batch jobs'."""

from __future__ import annotations

import datetime as dt
import os

from pennant.operators.lookup import TeamLookup
from pennant.plans.cleaning import quarantine_status
from pennant.plans.upsert import CleanedTable
from pennant.session import checkpoint_root
from pennant.streaming import archive, deliveries, seasons

from helpers import T0, QUIRK_ALIASES, QUIRK_AREAS, aliases_df, areas_df, lines_df

# Made-up archive lines: valid, blank, too short, a bad year, a CRLF ending and a later
# correction of the 1970 season delivered twice.
TEXTS = ["1969,d,A,4-0,D,m", "1970,d,B,4-0,D,", "", "1971,d,Z,4-0,C,m", "1980,d",
         "x,d,C,4-0,D,m", "1972,d,D,4-0,C,m\r", "1970,d,B,4-1,D,late", "1970,d,B,4-0,D,"]


def _land(spark, landing, lines):
    lines.coalesce(1).write.mode("append").parquet(landing)


def _two_runs(spark, out_dir, start):
    """Land the first rows, run, stop; land the rest, run again from the checkpoint."""
    lines = lines_df(spark, TEXTS)
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, lines.where("line_id <= 4"))
    start(landing).awaitTermination()
    _land(spark, landing, lines.where("line_id > 4 and line_id <= 7"))
    _land(spark, landing, lines.where("line_id > 7"))
    start(landing).awaitTermination()
    return lines


def test_clean_stream_survives_restart(spark, out_dir):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    out, ckpt = os.path.join(out_dir, "out"), os.path.join(out_dir, "ckpt")
    lines = _two_runs(spark, out_dir, lambda landing: archive.clean_stream(
        spark, landing, out, ckpt, aliases, areas))
    got = archive.read_clean_stream(spark, out)
    expected = quarantine_status(lines, aliases, areas)
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
    assert got.count() == len([t for t in TEXTS if t.strip()])


def test_titles_stream_survives_restart(spark, out_dir):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    root = os.path.join(out_dir, "counts")
    _two_runs(spark, out_dir, lambda landing: archive.titles_stream(
        spark, landing, root, os.path.join(out_dir, "ckpt"), aliases, areas))
    got = {(r.route, r.champion, r.area, r.titles)
           for r in archive.read_titles_stream(spark, root).collect()}
    assert got == {(2, "B", None, 1), (0, "C", "E", 3), (2, "Z", None, 1), (1, "D", "W", 1)}


def test_upsert_stream_keeps_the_last_delivery(spark, out_dir):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    root = os.path.join(out_dir, "table")
    _two_runs(spark, out_dir, lambda landing: archive.upsert_stream(
        spark, landing, root, os.path.join(out_dir, "ckpt"), aliases, areas))
    got = {(r.year, r.line_id, r.line) for r in CleanedTable(spark, root).read().collect()}
    assert got == {(1969, 1, "1969,d,B,4-0,D,m"), (1970, 9, "1970,d,C,4-0,D,,E"),
                   (1971, 4, "1971,d,Z,4-0,C,m"), (1972, 7, "1972,d,D,4-0,C,m,W")}
    quarantined = {(r.line_id, r.reason) for r in CleanedTable(spark, root).read_quarantine().collect()}
    assert quarantined == {(5, "too_few_fields"), (6, "bad_year")}


def test_upsert_is_order_and_replay_independent(spark, out_dir):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    lines = lines_df(spark, TEXTS)
    forward = CleanedTable(spark, os.path.join(out_dir, "f"))
    forward.merge(lines, aliases, areas)
    backward = CleanedTable(spark, os.path.join(out_dir, "b"))
    backward.merge(lines.where("line_id > 5"), aliases, areas)
    backward.merge(lines.where("line_id <= 5"), aliases, areas)
    backward.merge(lines, aliases, areas)
    assert sorted(forward.read().collect()) == sorted(backward.read().collect())


def _arrive(spark, landing, rows):
    """Land made-up lines given as (line_id, day of arrival, line)."""
    spark.createDataFrame([(i, "f", 1, T0 + dt.timedelta(days=day), line) for i, day, line in rows],
                          archive.FINAL_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_a_revised_title_moves_and_moves_back(spark, out_dir):
    aliases, areas = aliases_df(spark, [("Old A", "A")]), areas_df(spark, [("A", "E"), ("B", "W")])
    landing, changes = f"{out_dir}/landing", f"{out_dir}/changes"

    def counts_after(*rows):
        _arrive(spark, landing, rows)
        seasons.latest_titles_stream(spark, landing, changes, f"{out_dir}/ckpt", aliases, areas).awaitTermination()
        return {tuple(r) for r in seasons.read_latest_titles(spark, changes).collect()}

    first, given = "1980,d,Old A,4-0,B,m", "1980,d,B,4-0,A,m"
    assert counts_after((1, 0, first), (2, 0, "1960,d,A,4-0,B"), (3, 0, "x,d"), (4, 0, " ")) == \
        {("A", "E", 1, 0), ("A", None, 1, 2)}
    assert counts_after((5, 9, given)) == {("B", "W", 1, 1), ("A", None, 1, 2)}
    assert counts_after((7, 5, first), (6, 9, given)) == {("B", "W", 1, 1), ("A", None, 1, 2)}      # late, and a repeat
    assert counts_after((8, 9, first)) == {("A", "E", 1, 0), ("A", None, 1, 2)}     # of level ones the larger id


def test_repeats_are_dropped_until_the_limit_has_passed(spark, out_dir):
    landing, output = f"{out_dir}/landing", f"{out_dir}/lines"
    for rows in ([(1, 0, "a"), (2, 0, "b"), (3, 20, "a"), (4, 0, "a")], [(5, 40, "a"), (6, 45, " ")],
                 [(7, 70, "a"), (8, 70, "b")], [(9, 101, "a"), (10, 101, " ")], [(11, 102, " ")]):
        _arrive(spark, landing, rows)
        deliveries.new_lines_stream(spark, landing, output, f"{out_dir}/ckpt").awaitTermination()
    passed = spark.read.parquet(output)
    # 5 comes 20 days after the dropped 3, and 7 exactly 30 days after 5
    assert sorted(r.line_id for r in passed.collect()) == [1, 2, 6, 8, 9, 10]
    assert passed.join(spark.read.parquet(landing), passed.columns, "left_semi").count() == 6


def test_state_entries_are_no_more_for_many_files(spark, out_dir):
    lines = spark.range(1500).selectExpr("id AS line_id", "concat('f', id) AS src_file", "1 AS line_no",
                                         "timestamp'2024-01-01' AS arrived_at", "'a' AS line")
    _land(spark, f"{out_dir}/landing", lines)
    query = deliveries.new_lines_stream(spark, f"{out_dir}/landing", f"{out_dir}/lines", f"{out_dir}/ckpt")
    query.awaitTermination()
    assert spark.read.parquet(f"{out_dir}/lines").count() == 1500
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= deliveries.STATE_ENTRIES


def test_a_merge_keeps_no_copy_of_its_batch(spark, out_dir):
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    lookup = TeamLookup.store(aliases, areas)
    work = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(work))
    CleanedTable(spark, f"{out_dir}/table").merge(lines_df(spark, TEXTS), aliases, areas, lookup=lookup)
    assert set(os.listdir(work)) == before
