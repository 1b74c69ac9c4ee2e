"""Outputs and tables that must not lose or corrupt anything, on rows made up for the test."""

from __future__ import annotations

import datetime
import os

import pytest

from pennant.operators import profiles
from pennant.operators.lookup import TeamLookup
from pennant.operators.teams import title_leaders
from pennant.operators.titles import route_by_area, sort_within_route
from pennant.plans import cleaning
from pennant.plans.upsert import KeyedTable
from pennant.sinks.text import write_named

ALIASES = "old_name string, new_name string, added_at timestamp"
LINES = "line_id long, src_file string, line_no int, arrived_at timestamp, line string"
DAY = datetime.datetime(2020, 1, 1)


def _ranked(spark):
    counts = spark.createDataFrame([("A", "E", 2), ("B", "N", 1)], "champion string, area string, titles long")
    return sort_within_route(route_by_area(counts, routes={"E": 0, "N": 5}, default=9))


def test_a_route_without_a_file_name_fails(spark, out_dir):
    with pytest.raises(Exception, match="no file name for route 5"):
        write_named(_ranked(spark), f"{out_dir}/named")
    assert not os.path.exists(f"{out_dir}/named/areaEast.txt")


def test_every_named_route_is_written(spark, out_dir):
    write_named(_ranked(spark), f"{out_dir}/named", names={0: "east.txt", 5: "north.txt"})
    assert open(f"{out_dir}/named/north.txt").read() == "B,N  1\n"


@pytest.mark.parametrize("new_name, mvp", [("B,C", "m"), ("B\nC", "m"), ("B", "m\rn")])
def test_unsafe_values_fail_the_cleaning(spark, out_dir, new_name, mvp):
    lines = spark.createDataFrame([(1, "f", 1, DAY, f"1980,1.1-1.2,A,4-1,R,{mvp}")], LINES)
    aliases = spark.createDataFrame([("A", new_name, DAY)], ALIASES)
    areas = spark.createDataFrame([], "team string, area string")
    with pytest.raises(Exception, match="comma or line break"):
        cleaning.clean_finals(lines, aliases, areas, f"{out_dir}/cleaned").collect()


def test_merges_write_their_batch_and_the_newest_row_wins(spark, out_dir):
    table = KeyedTable(spark, f"{out_dir}/t", ["k"], ["at"], "k int, at int, v string")
    rows = lambda *r: spark.createDataFrame(list(r), "k int, at int, v string")
    state = lambda t: sorted(map(tuple, t.read().collect()))
    assert state(table) == []
    table.merge(rows((1, 1, "a"), (1, 2, "b"), (2, 1, "c")))
    table.merge(rows((1, 0, "late"), (3, 1, "d")))
    assert spark.read.parquet(f"{out_dir}/t").count() == 4          # one row per key of each batch
    want = [(1, 2, "b"), (2, 1, "c"), (3, 1, "d")]
    assert state(table) == want
    table.merge(rows((1, 1, "a"), (1, 2, "b")))     # a replay
    assert state(table) == want
    table.merge(rows((2, 5, "new")))
    assert state(KeyedTable(spark, f"{out_dir}/t", ["k"], ["at"], table.schema)) == \
        [(1, 2, "b"), (2, 5, "new"), (3, 1, "d")]


def test_a_half_written_lookup_does_not_stop_a_restart(spark, out_dir):
    aliases = spark.createDataFrame([("A", "B", DAY)], ALIASES)
    os.makedirs(f"{out_dir}/lookup/0000")
    for _ in range(2):
        assert TeamLookup.store(aliases, None, folder=f"{out_dir}/lookup").table.count() == 1
    assert len(os.listdir(f"{out_dir}/lookup")) == 2


def test_gaps_and_a_mistyped_year(spark):
    years = [("f", 2000), ("f", 2000), ("f", 2001), ("f", 2004), ("g", 2000), ("g", 2_000_000_000), ("h", 1999)]
    finals = spark.createDataFrame(years, "src_file string, year int")
    assert {tuple(r) for r in profiles.season_gaps(finals).collect()} == \
        {("f", 2002, 2003, 2), ("g", 2001, 1_999_999_999, 1_999_999_999 - 2000)}
    covered = profiles.season_coverage(finals.where("src_file <> 'g'")).collect()
    assert {tuple(r[:4]) + (tuple(r[4]), r[5]) for r in covered} == \
        {("f", 2000, 2004, 3, (2002, 2003), 4), ("h", 1999, 1999, 1, (), 1)}
    with pytest.raises(Exception, match="too many missing years in g between 2000 and 2000000000"):
        profiles.season_coverage(finals).collect()


def test_level_teams_share_a_place(spark):
    counts = spark.createDataFrame([("A", "E", 3), ("B", "E", 2), ("C", "E", 2), ("D", "E", 1), ("A", None, 1)],
                                   "champion string, area string, titles long")
    assert {tuple(r) for r in title_leaders(counts, k=2).collect()} == \
        {("E", 1, "A", 3), ("E", 2, "B", 2), ("E", 2, "C", 2), (None, 1, "A", 1)}
