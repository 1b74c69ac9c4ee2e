"""Franchises, ratings, sketches, rollups, clashes and names as delivered, on made-up rows worked by hand."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import T0, aliases_df, areas_df, lines_df, records_df
from pennant.operators import asof, clashes, profiles, summaries
from pennant.operators.components import connected_components
from pennant.operators.franchises import franchise_names
from pennant.operators.ratings import team_ratings
from pennant.operators.teams import title_leaders
from pennant.plans import runs, textfiles
from pennant.sources.finals import valid_finals


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_components_of_a_long_chain_and_a_loop(spark):
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(20)] + [("x", "y"), ("y", "z"), ("z", "x"), ("s", "s")]
    found = dict(connected_components(spark.createDataFrame(links, "a string, b string")).collect())
    assert found == {**{f"n{i:02}": "n00" for i in range(1, 21)}, "y": "x", "z": "x"}


def test_a_franchise_spans_chains_branches_and_loops(spark):
    later = T0 + dt.timedelta(days=1)
    aliases = aliases_df(spark, [("D", "C"), ("C", "B"), ("E", "B"), ("X", "Y"), ("Y", "X"), ("Q", "wrong"),
                                 ("Q", "R", later), ("B", "A")])
    records = records_df(spark, [
        (1, "c", 1950, "D", "E", None), (1, "c", 1950, "D", "E", None), (2, "c", 1960, "C", "X", None),
        (3, "c", None, "Y", "D", None), (4, "c", None, "wrong", "Q", None), (5, "c", 2000, None, "B", None)])
    assert _rows(franchise_names(records, aliases)) == sorted([
        ("D", "A", 1950, 1950, 1, 2), ("E", "A", 1950, 1950, 0, 2), ("C", "A", 1960, 1960, 1, 2),
        ("B", "A", 2000, 2000, 0, 2), ("X", "X", 1960, 1960, 0, 1), ("Y", "X", None, None, 1, 1),
        ("wrong", "wrong", None, None, 1, 1), ("Q", "Q", None, None, 0, 0)], key=repr)


def test_ratings_of_three_teams(spark):
    # A beats B twice and C once, B beats C once; D only shares a final with itself under an old name
    records = records_df(spark, [(1, "c", 1, "A", "B", None), (2, "c", 2, "A", "Old B", None), (2, "c", 2, "A", "Old B", None),
                                 (3, "c", 3, "A", "C", None), (4, "c", 4, "B", "C", None), (5, "c", 5, "D", "D", None),
                                 (6, "c", 6, "A", None, None)])
    found = {r.team: (r.wins, r.losses, r.rating) for r in team_ratings(records, aliases_df(spark, [("Old B", "B")])).collect()}
    b = 0.15 + 0.85 * 0.15 / 2
    assert {t: f[:2] for t, f in found.items()} == {"A": (3, 0), "B": (1, 2), "C": (0, 2)}
    assert [found[t][2] for t in "ABC"] == pytest.approx([0.15 + 0.85 * (b + 0.15 / 2), b, 0.15], rel=1e-3)


def test_ratings_solve_the_equations_for_any_partitioning(spark):
    rng = random.Random(3)
    finals = [(i, "c", i, f"t{int(30 * rng.random() ** 3)}", f"t{rng.randrange(30)}", None) for i in range(400)]
    teams = sorted({t for f in finals if f[3] != f[4] for t in f[3:5]})
    lost = {t: sum(f[4] == t != f[3] for f in finals) for t in teams}
    system = np.eye(len(teams))
    for _, _, _, winner, loser, _ in finals:
        if winner != loser:
            system[teams.index(winner), teams.index(loser)] -= 0.85 / lost[loser]
    exact = np.linalg.solve(system, np.full(len(teams), 0.15))
    for parts in (1, 7):
        found = team_ratings(records_df(spark, finals).repartition(parts), aliases_df(spark, [("none", "other")]))
        assert [r.rating for r in found.orderBy("team").collect()] == pytest.approx(exact, rel=1e-3)


def test_rollup_tells_null_from_subtotal(spark):
    records = records_df(spark, [(1, "c", 1971, "A", "x", None), (1, "c", 1971, "A", "x", None), (2, "c", 1985, "A", "x", None),
                                 (3, "c", None, "B", "x", None), (4, "d", 1969, "A", "x", None), (5, "d", 1969, None, "x", None)])
    found = _rows(summaries.titles_rollup(records, aliases_df(spark, [("o", "n")]), areas_df(spark, [("A", "E"), ("B", "W")])))
    assert found == sorted([
        (3, "E", "c", 1970, 1, 1), (3, "E", "c", 1980, 1, 1), (3, None, "c", None, 1, 1), (3, None, "d", 1960, 1, 1),
        (2, "E", "c", None, 2, 1), (2, None, "c", None, 1, 1), (2, None, "d", None, 1, 1),
        (1, "E", None, None, 2, 1), (1, None, None, None, 2, 2), (0, None, None, None, 4, 2)], key=repr)


def test_sketches_stay_within_five_percent(spark):
    won = spark.range(60_000).select(F.col("id").alias("record_id"), (1900 + F.col("id") % 7).cast("int").alias("season"),
                                     F.concat(F.lit("t"), (F.col("id") * 7919 % 20_011).cast("string")).alias("champion"))
    records = won.unionAll(won.limit(100)).unionByName(won.limit(1).withColumn("season", F.lit(None).cast("int")))
    exact = [(r.season, r.n) for r in won.groupBy("season").agg(F.count_distinct("champion").alias("n")).collect()]
    found = {r.season: r for r in summaries.champions_since(
        summaries.champion_sketches(records, aliases_df(spark, [("t1", "t2")]))).collect()}
    assert set(found) == {s for s, _ in exact}
    for season, n in exact:
        since = won.where(F.col("season") >= season).select("champion").distinct().count()
        assert found[season].champions == pytest.approx(n, rel=0.05)
        assert found[season].champions_since == pytest.approx(since, rel=0.05)


def test_sketches_of_the_tables_stay_within_five_percent(spark, sf_mid):
    records = runs.run_canonicalize_names(spark, sf_mid).where("champion is not null and season is not null") \
        .select("season", "champion").distinct().collect()
    for row in runs.run_champion_sketches(spark, sf_mid).collect():
        assert row.champions == pytest.approx(len({r.champion for r in records if r.season == row.season}), rel=0.05)
        assert row.champions_since == pytest.approx(len({r.champion for r in records if r.season >= row.season}), rel=0.05)


def test_names_as_delivered_with_a_long_history(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    history = [("Hot", f"v{n:03}", day(n)) for n in range(0, 400, 2)] + [("Hot", "a tie", day(10)), ("v010", "never", day(0))]
    texts = [f"{1900 + n},1.1-1.2,Hot,4-0,Other,m" for n in range(50)]
    lines = lines_df(spark, texts).withColumn("arrived_at", F.lit(T0) + F.make_dt_interval(F.col("line_id").cast("int") * 9 - 10))
    found = {r.line_id: r for r in asof.names_as_delivered(valid_finals(lines), aliases_df(spark, history), piece=8).collect()}
    assert len(found) == 50 and found[1].champion == "Hot"          # arrived the day before the first alias
    for i in range(2, 51):
        n = min((i * 9 - 10) // 2 * 2, 398)
        assert (found[i].champion, found[i].runner_up) == ("a tie" if n == 10 else f"v{n:03}", "Other")


def test_clashes_count_finals_with_a_common_day(spark):
    dates = {"a": "1.5-1.9", "b": "1.9-1.12", "c": "1.10-1.11", "d": "1.13-1.13", "e": "2.30-3.1", "f": "1.9-1.5",
             "g": "1.1-1.31x"}
    lines = None
    for file, dates_ in dates.items():
        part = lines_df(spark, [f"1990,{dates_},T,4-0,{'T' if file == 'b' else 'U' + file},m", f"1991,{dates_},T,4-0,,m"
                                if file == "a" else " "], src_file=file)
        lines = part if lines is None else lines.unionAll(part)
    found = clashes.clashing_finals(profiles.latest_finals(valid_finals(lines)), aliases_df(spark, [("U", "T")]))
    january = lambda n: dt.date(1990, 1, n)
    assert _rows(found) == [("a", 1990, "T", january(5), january(9), 1), ("b", 1990, "T", january(9), january(12), 2),
                            ("c", 1990, "T", january(10), january(11), 1)]


def test_title_leaders_count_a_repeated_record_once(spark, out_dir):
    records = records_df(spark, [(1, "c", 1980, "A", "x", None)] * 3 + [(i, "c", 1980, "B", "x", None) for i in (2, 3)])
    for name, table in (("championships", records), ("aliases", aliases_df(spark, [("o", "n")])),
                        ("areas", areas_df(spark, [("A", "E"), ("B", "E")]))):
        table.write.parquet(f"{out_dir}/{name}.parquet")
    assert _rows(runs.run_title_leaders(spark, out_dir)) == [("E", 1, "B", 2), ("E", 2, "A", 1)]
    assert _rows(title_leaders(spark.createDataFrame([("A", "E", 3), ("B", "E", 3), ("C", "E", 1)],
                                                     "champion string, area string, titles long"), k=1)) \
        == [("E", 1, "A", 3), ("E", 1, "B", 3)]


def test_checked_files_are_cleaned_whole(spark, sf_small):
    checked = spark.read.parquet(os.path.join(data_root(), "sf0.001", "checked_lines.parquet"))
    assert runs.run_clean_finals(spark, sf_small).count() == valid_finals(checked).count() > 0


def test_a_text_folder_is_cleaned_with_bad_lines_set_aside(spark, out_dir):
    os.makedirs(f"{out_dir}/raw")
    files = {"one.csv": "year,date,champion,score,runner_up,mvp\n1980,1.1-1.2,Old,4-0,B,m\r\n \n1960,1.1-1.2,New,4-0,B,\n",
             "two.csv": "1980,1.1-1.2,New,4-0,B\r1981,short\n\n1980,1.1-1.2,Old,4-0,B,m"}
    for name, text in files.items():
        with open(f"{out_dir}/raw/{name}", "w", newline="") as file:
            file.write(text)
    job = lambda: textfiles.clean_text_folder(spark, f"{out_dir}/raw", f"{out_dir}/clean", f"{out_dir}/bad",
                                              aliases_df(spark, [("Old", "New")]), areas_df(spark, [("New", "W")]))
    found = sorted((os.path.basename(r.src_file), r.status, r.line, r.reason) for r in job().collect())
    header, clean = files["one.csv"].split("\n")[0], "1980,1.1-1.2,New,4-0,B,m,W"
    assert found == sorted([
        ("one.csv", "quarantined", header, "bad_year"), ("one.csv", "clean", clean, None),
        ("one.csv", "clean", "1960,1.1-1.2,New,4-0,B", None), ("two.csv", "clean", "1980,1.1-1.2,New,4-0,B,,W", None),
        ("two.csv", "quarantined", "1981,short", "too_few_fields"), ("two.csv", "clean", clean, None)])
    assert sorted(r.value for r in spark.read.text(f"{out_dir}/clean").collect()) == sorted(f[2] for f in found if f[1] == "clean")
    aside = spark.read.parquet(f"{out_dir}/bad").collect()
    assert sorted((os.path.basename(r.src_file), r.line, r.reason) for r in aside) == \
        [("one.csv", header, "bad_year"), ("two.csv", "1981,short", "too_few_fields")]
    with pytest.raises(FileExistsError):
        job()
