"""Reports over dates, dictionaries and sources, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pennant.operators import profiles, reports
from pennant.plans.cleaning import retag_cleaned_lines
from helpers import aliases_df, areas_df, cleaned_df, records_df

FINALS = "src_file string, year int, line_id long, arrived_at timestamp, date_range string, champion string, " \
         "score string, runner_up string, mvp string"
UTC = dt.timezone.utc


def _finals(spark, rows):
    """Rows of (file, year, day of arrival, champion, mvp); ids follow the order."""
    return spark.createDataFrame(
        [(f, y, i, dt.datetime(2024, 1, day, tzinfo=UTC), "1.1-1.2", champion, "4-1", "R", mvp)
         for i, (f, y, day, champion, mvp) in enumerate(rows)], FINALS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_season_history_restarts_an_old_version(spark):
    finals = _finals(spark, [("f", 2000, 5, "A", None), ("f", 2000, 1, "A", None), ("f", 2000, 2, "A", None),
                             ("f", 2000, 3, "B", "m"), ("f", 2001, 1, "B", None)])
    found = {(r.year, r.version): (r.champion, r.mvp, r.valid_from.day, r.valid_to and r.valid_to.day)
             for r in profiles.season_history(finals).collect()}
    assert found == {(2000, 1): ("A", None, 1, 3), (2000, 2): ("B", "m", 3, 5), (2000, 3): ("A", None, 5, None),
                     (2001, 1): ("B", None, 1, None)}


def test_title_count_changes(spark):
    finals = _finals(spark, [("f", 2000, 1, "A", None), ("f", 2000, 9, "B", None), ("f", 1960, 1, "A", None),
                             ("g", 2000, 9, None, None), ("g", 2001, 1, "W", None)])
    aliases = aliases_df(spark, [("A", "C", dt.datetime(2024, 1, 8, tzinfo=UTC))])
    areas = areas_df(spark, [("A", "E"), ("B", "E"), ("W", "W")])
    changes = lambda day: _rows(reports.title_count_changes(finals, aliases, areas, dt.datetime(2024, 1, day, tzinfo=UTC)))
    assert changes(5) == sorted([("A", "E", 1, 0), ("B", "E", 0, 1), ("A", None, 1, 0), ("C", None, 0, 1),
                                 (None, None, 0, 1)], key=repr)
    assert changes(20) == []


def test_alias_effect_on_counts(spark):
    records = records_df(spark, [(1, "l", 2000, "Old", "R", None), (2, "l", 1960, "Old", "R", None),
                                 (3, "l", 2001, "New", "R", None), (4, "l", 2002, None, "R", None)])
    found = reports.alias_effect_on_counts(records, aliases_df(spark, [("Old", "New")]), areas_df(spark, [("New", "E")]))
    assert _rows(found) == [("New", 0, None, 1, 2, 0), ("New", 2, None, 0, 1, 0), ("Old", 2, "New", 2, 0, 1)]


def test_titles_of_all_sources_count_each_final_once(spark):
    archive = _finals(spark, [("f", 2000, 1, "X", None), ("f", 2000, 2, "Old", None)])
    checked = _finals(spark, [("c", 2000, 1, "New", None)])
    cleaned = spark.createDataFrame([(2000, "Old"), (1960, "New")], "year int, champion string")
    records = records_df(spark, [(1, "l", None, "Old", "R", None)] * 2)
    found = reports.titles_all_sources([archive, checked], cleaned, records, aliases_df(spark, [("Old", "New")]),
                                       areas_df(spark, [("New", "W")]))
    assert _rows(found) == [("New", "W", 2, 1), ("New", None, 2, 2), ("Old", None, 1, 2)]


def test_area_list_fixes(spark):
    unlisted = spark.createDataFrame([("réd  Foxes", 3), ("Blue", 1)], "champion string, titles long")
    areas = areas_df(spark, [("Réd Foxes", "E"), ("RÉDFOXES", "W"), ("Blues", "E")])
    assert {r[1:] for r in _rows(reports.area_list_fixes(unlisted, areas))} == \
        {("Réd Foxes", "E", 3), ("RÉDFOXES", "W", 3)}


def test_retagging_is_stable(spark, out_dir):
    lines = cleaned_df(spark, ["2000,d,A,4-1,R,m,W", "2000,d,A,4-1,R,E", "1960,d,A,4-1,R,E,,", " ", "2000,d,B,4-1,R,m,E,x",
                               "198x,d,A,4-1,R"])
    areas = areas_df(spark, [("A", "E")])
    first = retag_cleaned_lines(lines, areas, f"{out_dir}/a")
    assert _rows(first) == [(1, "2000,d,A,4-1,R,m,E", True), (2, "2000,d,A,4-1,R,,E", True), (3, "1960,d,A,4-1,R,E", True),
                            (5, "2000,d,B,4-1,R,m", True), (6, "198x,d,A,4-1,R", False)]
    assert not retag_cleaned_lines(first.drop("changed"), areas, f"{out_dir}/b").where("changed").count()
    text = [line for f in os.listdir(f"{out_dir}/a") if f.startswith("part-") for line in open(f"{out_dir}/a/{f}")]
    assert len(text) == 5
    with pytest.raises(Exception, match="exist"):
        retag_cleaned_lines(lines, areas, f"{out_dir}/a")
