"""File layouts written by the sinks: names, separators, order and empty files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from pennant.operators.titles import route_by_area, sort_within_route
from pennant.sinks.text import cleaned_line, write_lines, write_named, write_partitioned


def _counts(spark, rows):
    df = spark.createDataFrame(rows, "champion string, area string, titles bigint")
    return sort_within_route(route_by_area(df))


def _listdir(folder):
    """Folder entries without the checksum files of the local file system."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def _read(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def _route_lines(folder):
    text = "".join(_read(p) for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
    return text.splitlines()


# Made-up title counts, with a name that is a prefix of another, an empty name and an X area.
ROWS = [("B", "E", 2), ("A B", "E", 1), ("A", "E", 5), ("湖人", "W", 3), ("Z", None, 7),
        ("A", None, 4), ("Q", "X", 1), ("", None, 1)]


def test_partitioned_outputs_per_route_in_byte_order(spark, out_dir):
    target = os.path.join(out_dir, "p")
    written = write_partitioned(_counts(spark, ROWS), target).collect()
    assert _listdir(target) == ["_SUCCESS", "route=0", "route=1", "route=2"]
    assert _route_lines(os.path.join(target, "route=0")) == ["A B,E\t1", "A,E\t5", "B,E\t2"]
    assert _route_lines(os.path.join(target, "route=1")) == ["湖人,W\t3"]
    assert _route_lines(os.path.join(target, "route=2")) == ["\t1", "A\t4", "Q,X\t1", "Z\t7"]
    assert sorted((r.route, r.pos) for r in written) == [
        (0, 1), (0, 2), (0, 3), (1, 1), (2, 1), (2, 2), (2, 3), (2, 4)]


def test_empty_route_gets_no_partitioned_output(spark, out_dir):
    target = os.path.join(out_dir, "p")
    write_partitioned(_counts(spark, [("A", "E", 1)]), target)
    assert _listdir(target) == ["_SUCCESS", "route=0"]


def test_named_files_all_exist_with_two_space_lines(spark, out_dir):
    target = os.path.join(out_dir, "n")
    rows = write_named(_counts(spark, [("B", "E", 2), ("A", "E", 1)]), target).collect()
    assert _listdir(target) == ["areaEast.txt", "areaWest.txt", "noArea.txt"]
    assert _read(os.path.join(target, "areaEast.txt")) == "A,E  1\nB,E  2\n"
    assert _read(os.path.join(target, "areaWest.txt")) == ""
    assert _read(os.path.join(target, "noArea.txt")) == ""
    assert sorted((r.file, r.pos, r.line) for r in rows) == [
        ("areaEast.txt", 1, "A,E  1"), ("areaEast.txt", 2, "B,E  2")]


def test_named_files_fail_on_existing_folder(spark, out_dir):
    with pytest.raises(FileExistsError):
        write_named(_counts(spark, ROWS), out_dir)


def test_cleaned_line_rejects_commas_and_line_breaks(spark, out_dir):
    df = spark.createDataFrame([(1980, "a,b"), (1981, "ok")], "season int, mvp string")
    line = cleaned_line([(F.col("season"), "season"), (F.col("mvp"), "mvp")])
    with pytest.raises(Exception, match="comma or line break"):
        write_lines(df.select(line.alias("line")), os.path.join(out_dir, "c"))
    df2 = spark.createDataFrame([(1980, "a\nb")], "season int, mvp string")
    with pytest.raises(Exception, match="comma or line break"):
        df2.select(line.alias("line")).collect()


def test_cleaned_line_keeps_inner_empty_slots(spark):
    df = spark.createDataFrame([(1980, "d", None, "E"), (1960, "d", None, None)],
                               "season int, d string, mvp string, area string")
    line = cleaned_line([(F.col(c), c) for c in ("season", "d", "mvp", "area")])
    assert [r.l for r in df.select(line.alias("l")).collect()] == ["1980,d,,E", "1960,d"]


def test_write_lines_round_trip(spark, out_dir):
    texts = ["1980,d,C,4-0,D,m,E", "1960,d,湖人,4-1,D", "1970,d,  spaced  ,4-0,D,,W"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    target = os.path.join(out_dir, "w")
    write_lines(df, target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == sorted(texts)


def test_named_files_can_indent_continuation_lines(spark, out_dir):
    target = os.path.join(out_dir, "n")
    write_named(_counts(spark, [("B", "E", 2), ("A", "E", 1)]), target, line_sep="\n ")
    assert _read(os.path.join(target, "areaEast.txt")) == "A,E  1\n B,E  2\n "


def test_custom_routes_and_default(spark):
    df = spark.createDataFrame([("a", "E"), ("b", "N"), ("c", None)], "champion string, area string")
    got = {r.champion: r.route for r in route_by_area(df, routes={"N": 5}, default=9).collect()}
    assert got == {"a": 9, "b": 5, "c": 9}


def test_write_cleaned_round_trip(spark, out_dir):
    from pennant.sinks.text import write_cleaned

    df = spark.createDataFrame([(1, 1980, "d", "C", None, "E"), (2, 1960, "d", "C", None, None)],
                               "record_id long, season int, date_range string, champion string, "
                               "mvp string, area string")
    target = os.path.join(out_dir, "w")
    rows = write_cleaned(df, target, columns=("season", "date_range", "champion", "mvp", "area"))
    assert sorted((r.record_id, r.line) for r in rows.collect()) == [(1, "1980,d,C,,E"), (2, "1960,d,C")]
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["1960,d,C", "1980,d,C,,E"]
