"""Edge cases of cleaning and counting, one small test each."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pennant.operators.lookup import canonicalize_names, rename_and_tag
from pennant.operators.titles import count_titles_renamed
from pennant.plans import cleaning, counting
from pennant.sources.cleaned import read_cleaned, read_cleaned_text
from pennant.sources.finals import read_finals, validate_final_lines

from helpers import QUIRK_ALIASES, QUIRK_AREAS, aliases_df, areas_df, cleaned_df, lines_df


# The finals lines in these tests are made up; each shows one edge case.


def _clean(spark, texts, out_dir):
    lines = lines_df(spark, texts)
    out = cleaning.clean_finals(lines, aliases_df(spark, QUIRK_ALIASES),
                                areas_df(spark, QUIRK_AREAS), os.path.join(out_dir, "clean"))
    return [r.line for r in out.orderBy("line_id").collect()]


def test_one_hop_rename_and_no_trailing_comma(spark, out_dir):
    assert _clean(spark, ["1960,d,A,4-0,B,"], out_dir) == ["1960,d,B,4-0,C"]


def test_exact_matching_only(spark, out_dir):
    assert _clean(spark, ["1960,d,a,4-0,A ,m"], out_dir) == ["1960,d,a,4-0,A ,m"]


def test_cut_off_year_is_inclusive(spark, out_dir):
    got = _clean(spark, ["1969,d,B,4-0,D,m", "1970,d,B,4-0,D,m"], out_dir)
    assert got == ["1969,d,C,4-0,D,m", "1970,d,C,4-0,D,m,E"]


def test_team_in_both_lists_is_east_and_not_duplicated(spark, out_dir):
    assert _clean(spark, ["1980,d,Both,4-0,D,m"], out_dir) == ["1980,d,Both,4-0,D,m,E"]


def test_unlisted_champion_has_no_dangling_comma(spark, out_dir):
    assert _clean(spark, ["1980,d,Z,4-0,D,m"], out_dir) == ["1980,d,Z,4-0,D,m"]


def test_empty_mvp_keeps_its_slot_before_the_tag(spark, out_dir):
    assert _clean(spark, ["1980,d,D,4-0,C,"], out_dir) == ["1980,d,D,4-0,C,,W"]


def test_extra_fields_are_dropped_and_crlf_removed(spark, out_dir):
    assert _clean(spark, ["1980,d,D,4-0,C,m,note\r"], out_dir) == ["1980,d,D,4-0,C,m,W"]


def test_year_with_leading_space_is_accepted(spark, out_dir):
    assert _clean(spark, [" 1980,d,D,4-0,C,m"], out_dir) == ["1980,d,D,4-0,C,m,W"]


def test_blank_lines_are_skipped(spark, out_dir):
    got = _clean(spark, ["1980,d,D,4-0,C,m", "", "   ", "1981,d,D,4-0,C,m"], out_dir)
    assert got == ["1980,d,D,4-0,C,m,W", "1981,d,D,4-0,C,m,W"]


@pytest.mark.parametrize("bad", ["year,d,C,4-0,D,m", "1980,d,C", "1980x,d,C,4-0,D,m",
                                 "99999999999,d,C,4-0,D,m"])
def test_malformed_line_fails_before_writing(spark, out_dir, bad):
    target = os.path.join(out_dir, "clean")
    with pytest.raises(ValueError):
        _clean(spark, ["1980,d,C,4-0,D,m", bad], out_dir)
    assert not os.path.exists(target)


def test_existing_output_folder_fails(spark, out_dir):
    os.makedirs(os.path.join(out_dir, "clean"))
    with pytest.raises(FileExistsError):
        _clean(spark, ["1980,d,C,4-0,D,m"], out_dir)


def test_validation_reasons_take_the_first_match(spark):
    texts = ["", "  ", "\r", "1980,d,C", "x,d,C,4-0,D", "+1980,d,C,4-0,D", "1980,d,C,4-0,D,,e,f"]
    got = {r.line_id: r.reason for r in validate_final_lines(lines_df(spark, texts)).collect()}
    assert got == {1: "blank", 2: "blank", 3: "blank", 4: "too_few_fields", 5: "bad_year"}


def test_read_finals_fields(spark):
    rows = read_finals(lines_df(spark, ["1980,d,C,4-0,D,\r", "1981,d,C", " 1982 ,d,C,4-0,D,m,x"])) \
        .orderBy("line_id").collect()
    assert [(r.year, r.champion, r.runner_up, r.mvp, r.n_fields) for r in rows] == [
        (1980, "C", "D", None, 6), (1981, "C", None, None, 3), (1982, "C", "D", "m", 7)]


def test_untagged_and_tagged_titles_are_two_groups(spark, out_dir):
    lines = cleaned_df(spark, ["1969,d,C,4-0,D,m", "1970,d,C,4-0,D,m,E"])
    rows = counting.titles_by_area(read_cleaned(lines), os.path.join(out_dir, "t")).collect()
    assert sorted(((r.champion, r.area, r.titles, r.route) for r in rows), key=str) == [
        ("C", "E", 1, 0), ("C", None, 1, 2)]


def test_area_only_from_seven_fields(spark, out_dir):
    lines = cleaned_df(spark, ["1980,d,C,4-0,D,m,E,x", "1980,d,C,4-0,D,,E", "1980,d,C,4-0,D,E,,"])
    rows = read_cleaned(lines).orderBy("line_id").collect()
    assert [(r.area, r.n_fields) for r in rows] == [(None, 8), ("E", 7), (None, 6)]


def test_other_area_values_route_to_the_third_output(spark, out_dir):
    lines = cleaned_df(spark, ["1980,d,C,4-0,D,m,X", "1980,d,C,4-0,D,m,e", "1980,d,C,4-0,D,m,W"])
    rows = counting.titles_to_named_files(read_cleaned(lines), os.path.join(out_dir, "n")).collect()
    assert sorted((r.file, r.key_text) for r in rows) == [
        ("areaWest.txt", "C,W"), ("noArea.txt", "C,X"), ("noArea.txt", "C,e")]


def test_short_cleaned_line_fails(spark, out_dir):
    lines = cleaned_df(spark, ["1980,d,C,4-0,D,m,E", "1980,d"])
    with pytest.raises(Exception, match="fewer than 3 fields"):
        counting.titles_by_area(read_cleaned(lines), os.path.join(out_dir, "t"))


def test_since_fails_on_non_integer_year(spark, out_dir):
    lines = cleaned_df(spark, ["1980,d,C,4-0,D,m,E", "19x0,d,C,4-0,D,m,E"])
    with pytest.raises(Exception, match="non-integer year"):
        counting.titles_by_area(read_cleaned(lines), os.path.join(out_dir, "t"), since=1970)


def test_since_does_not_depend_on_splitting(spark, out_dir):
    texts = [f"{1960 + i % 20},d,T{i % 7},4-0,D,m" + (",E" if 1960 + i % 20 >= 1970 else "")
             for i in range(200)]
    one = counting.titles_by_area(read_cleaned(cleaned_df(spark, texts).coalesce(1)),
                                  os.path.join(out_dir, "a"), since=1970)
    many = counting.titles_by_area(read_cleaned(cleaned_df(spark, texts).repartition(13)),
                                   os.path.join(out_dir, "b"), since=1970)
    assert sorted(one.collect()) == sorted(many.collect())
    assert sum(r.titles for r in one.collect()) == sum(1 for t in texts if int(t[:4]) >= 1970)


def test_every_part_file_is_read(spark, out_dir):
    folder = os.path.join(out_dir, "cleaned")
    os.makedirs(folder)
    for i, text in enumerate(["1980,d,C,4-0,D,m,E\n", "1981,d,C,4-0,D,m,E\n\n1982,d,D,4-0,C,m,W\n"]):
        with open(os.path.join(folder, f"part-m-0000{i}"), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = read_cleaned_text(spark, folder).collect()
    assert sorted(r.year for r in rows) == [1980, 1981, 1982]


def test_two_name_cycle_swaps_names(spark):
    recs = spark.createDataFrame([("A", "B"), ("B", "A"), (None, "C")], "champion string, runner_up string")
    got = canonicalize_names(recs, aliases_df(spark, [("A", "B"), ("B", "A")])).collect()
    assert sorted((r.champion or "", r.runner_up) for r in got) == [("", "C"), ("A", "B"), ("B", "A")]


def test_newest_alias_wins_and_ties_take_smallest_target(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    aliases = aliases_df(spark, [("A", "X", t1), ("A", "Y", t2), ("B", "Q", t2), ("B", "P", t2),
                                 ("B", "P", t2)])
    recs = spark.createDataFrame([("A",), ("B",)], "champion string")
    got = {r.champion for r in canonicalize_names(recs, aliases, columns=("champion",)).collect()}
    assert got == {"Y", "P"}


def test_pre_aggregated_count_equals_row_level_count(spark):
    import random

    rnd = random.Random(7)
    names = ["A", "B", "C", "D", "Both", "Z", None]
    rows = [(rnd.choice([None, 1965, 1969, 1970, 1985]), rnd.choice(names)) for _ in range(500)]
    finals = spark.createDataFrame(rows, "season int, champion string")
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    direct = rename_and_tag(finals, aliases, areas, runner_up_col=None) \
        .groupBy("champion", "area").agg(F.count(F.lit(1)).alias("titles"))
    fast = count_titles_renamed(finals, aliases, areas)
    assert sorted(direct.collect(), key=str) == sorted(fast.collect(), key=str)
    assert sum(r.titles for r in fast.collect()) == 500


def test_since_fails_on_a_short_line_before_the_cut_off(spark, out_dir):
    lines = cleaned_df(spark, ["1980,d,C,4-0,D,m,E", "1960,d"])
    with pytest.raises(Exception, match="fewer than 3 fields"):
        counting.titles_by_area(read_cleaned(lines), os.path.join(out_dir, "t"), since=1970)


def test_readers_take_a_path(spark, out_dir):
    folder = os.path.join(out_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w", encoding="utf-8") as fh:
        fh.write("1980,d,C,4-0,D,m\r\n\n1981,d,C,4-0,D,,E\n")
    assert sorted(r.year for r in read_finals(spark, folder).collect()) == [1980, 1981]
    assert sorted(r.area or "" for r in read_cleaned(spark, folder).collect()) == ["", "E"]


def test_clean_finals_returns_ids_and_lines(spark, out_dir):
    lines = lines_df(spark, ["1980,d,C,4-0,D,m", "", "1960,d,A,4-0,B,"])
    out = cleaning.clean_finals(lines, aliases_df(spark, QUIRK_ALIASES),
                                areas_df(spark, QUIRK_AREAS), os.path.join(out_dir, "clean"))
    assert out.columns == ["line_id", "line"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "1980,d,C,4-0,D,m,E"), (3, "1960,d,B,4-0,C")]
    written = sorted(r.value for r in spark.read.text(os.path.join(out_dir, "clean")).collect())
    assert written == ["1960,d,B,4-0,C", "1980,d,C,4-0,D,m,E"]


def test_year_with_a_trailing_carriage_return_is_not_an_integer(spark):
    # made up: a line ending in two carriage returns keeps one in its only field
    rows = read_finals(lines_df(spark, ["1970\r\r", "1971\r"])).orderBy("line_id").collect()
    assert [r.year for r in rows] == [None, 1971]
