"""Whole jobs over text folders, and invariants that hold for any input."""

from __future__ import annotations

import glob
import os

import pytest

from pennant.plans import counting, textfiles
from pennant.sources.cleaned import read_cleaned

from helpers import QUIRK_ALIASES, QUIRK_AREAS, aliases_df, areas_df, lines_df

# Made-up finals with the dirt the archive has: CRLF endings, a leading space before the
# year, a seventh field, an empty mvp, blank lines, and names in two scripts.
RAW = [
    "1947,4.16-4.22,A,4-1,D,",
    "1969,4.23-5.5,B,4-3,D,m1\r",
    " 1970,4.24-5.8,B,4-3,湖人,m2",
    "1971,4.24-5.8,A,4-3,湖人,,note",
    "",
    "1980,5.1-5.9,D,4-2,C,m3",
    "   ",
    "1981,5.1-5.9,湖人,4-0,C,m4",
    "1990,5.1-5.9,Both,4-0,C,",
]


def _write_text(folder, parts):
    os.makedirs(folder)
    for i, lines in enumerate(parts):
        with open(os.path.join(folder, f"part-{i:05d}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_text_jobs_chain_to_the_same_counts_as_one_job(spark, out_dir):
    src = os.path.join(out_dir, "raw")
    _write_text(src, [RAW[:4], RAW[4:]])
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    cleaned = textfiles.clean_finals(spark, src, os.path.join(out_dir, "clean"), aliases, areas)
    assert cleaned.count() == len([t for t in RAW if t.strip()])
    two_step = textfiles.titles_by_area(spark, os.path.join(out_dir, "clean"),
                                        os.path.join(out_dir, "titles"))
    one_job = counting.clean_and_count(lines_df(spark, RAW), aliases, areas,
                                       os.path.join(out_dir, "one"))
    assert sorted(two_step.collect(), key=str) == sorted(one_job.collect(), key=str)


def test_text_since_job_keeps_only_later_seasons(spark, out_dir):
    src = os.path.join(out_dir, "raw")
    _write_text(src, [RAW])
    aliases, areas = aliases_df(spark, QUIRK_ALIASES), areas_df(spark, QUIRK_AREAS)
    textfiles.clean_finals(spark, src, os.path.join(out_dir, "clean"), aliases, areas)
    since = textfiles.titles_since(spark, os.path.join(out_dir, "clean"),
                                   os.path.join(out_dir, "since"), 1970)
    assert sum(r.titles for r in since.collect()) == 5
    named = textfiles.titles_since(spark, os.path.join(out_dir, "clean"),
                                   os.path.join(out_dir, "named"), 1970, named=True)
    assert sorted(n for n in os.listdir(os.path.join(out_dir, "named")) if not n.startswith(".")) \
        == ["areaEast.txt", "areaWest.txt", "noArea.txt"]
    assert {r.file for r in named.collect()} <= {"areaEast.txt", "areaWest.txt", "noArea.txt"}


def _cleaned_rows(spark, sf):
    return read_cleaned(spark.read.parquet(os.path.join(sf, "cleaned_lines.parquet")))


def test_counts_are_complete_and_routes_disjoint(spark, sf_small, out_dir):
    cleaned = _cleaned_rows(spark, sf_small)
    ranked = counting.titles_by_area(cleaned, os.path.join(out_dir, "t")).collect()
    assert sum(r.titles for r in ranked) == cleaned.count()
    keys = [(r.champion, r.area) for r in ranked]
    assert len(keys) == len(set(keys))
    for route in (0, 1, 2):
        positions = sorted(r.pos for r in ranked if r.route == route)
        assert positions == list(range(1, len(positions) + 1))
    assert {r.route for r in ranked if r.area == "E"} <= {0}
    assert {r.route for r in ranked if r.area == "W"} <= {1}


def test_numbered_and_named_outputs_agree(spark, sf_small, out_dir):
    cleaned = _cleaned_rows(spark, sf_small)
    numbered = counting.titles_by_area(cleaned, os.path.join(out_dir, "a")).collect()
    named = counting.titles_to_named_files(cleaned, os.path.join(out_dir, "b")).collect()
    files = {0: "areaEast.txt", 1: "areaWest.txt", 2: "noArea.txt"}
    assert sorted((files[r.route], r.champion or "", r.area or "", r.titles, r.pos) for r in numbered) \
        == sorted((r.file, r.champion or "", r.area or "", r.titles, r.pos) for r in named)
    for name in files.values():
        path = os.path.join(out_dir, "b", name)
        lines = open(path, encoding="utf-8").read().splitlines()
        expected = sorted((r for r in named if r.file == name), key=lambda r: r.pos)
        assert lines == [f"{r.key_text}  {r.titles}" for r in expected]


@pytest.mark.parametrize("partitions", [1, 7])
def test_partitioning_changes_nothing(spark, sf_small, out_dir, partitions):
    lines = spark.read.parquet(os.path.join(sf_small, "final_lines.parquet"))
    aliases = spark.read.parquet(os.path.join(sf_small, "aliases.parquet"))
    areas = spark.read.parquet(os.path.join(sf_small, "areas.parquet"))
    base = counting.clean_and_count(lines, aliases, areas, os.path.join(out_dir, "base"))
    moved = counting.clean_and_count(lines.repartition(partitions), aliases, areas,
                                     os.path.join(out_dir, f"p{partitions}"))
    assert sorted(base.collect(), key=str) == sorted(moved.collect(), key=str)


def test_numbered_part_files_list_each_route_in_order(spark, sf_small, out_dir):
    cleaned = _cleaned_rows(spark, sf_small)
    target = os.path.join(out_dir, "t")
    ranked = counting.titles_by_area(cleaned, target).collect()
    for route in (0, 1, 2):
        files = sorted(glob.glob(os.path.join(target, f"route={route}", "part-*")))
        text = "".join(open(p, encoding="utf-8").read() for p in files)
        expected = sorted((r for r in ranked if r.route == route), key=lambda r: r.pos)
        assert text.splitlines() == [f"{r.key_text}\t{r.titles}" for r in expected]
        assert [r.key_text.encode() for r in expected] == sorted(r.key_text.encode() for r in expected)


def test_command_line_runs_a_job(spark, sf_small, out_dir):
    from pennant.__main__ import job_names, main

    assert "clean_and_count_titles" in job_names()
    target = os.path.join(out_dir, "cli")
    assert main(["run", "count_titles", sf_small, "--output", target]) == 0
    rows = spark.read.parquet(target).collect()
    assert sum(r.titles for r in rows) == spark.read.parquet(
        os.path.join(sf_small, "championships.parquet")).count()
