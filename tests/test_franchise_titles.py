"""Titles of whole franchises and reigns of record holders, worked by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import unicodedata
from collections import Counter

import pytest

from conftest import data_root
from helpers import T0, aliases_df, areas_df, lines_df, records_df
from pennant.operators.reigns import title_record_holders
from pennant.plans import counting, runs
from pennant.plans.runs import run_latest_finals


def _lines(spark, champions):
    return lines_df(spark, [f"{year},4.1-4.9,{name},4-0,Other" for year, name in champions])


def test_spellings_and_old_names_count_for_one_franchise(spark, out_dir):
    lines = _lines(spark, [(1960, "New Town"), (1980, "newtown"), (1981, "NEW  TOWN"), (1982, "Old Town"), (1983, "  "),
                           (1984, "Lone"), (1985, "wrong"), (1985, "Old Town"), (1986, "West")])
    aliases = aliases_df(spark, [("OLD TOWN", "Mid"), ("mid", "New Town"), ("West", "Lone"),
                                 ("we st", "Far", T0 + dt.timedelta(days=1))])
    areas = areas_df(spark, [("MID", "W"), ("n ewtown", "E"), ("Far", "W"), ("Lone", "x")])
    output = f"{out_dir}/titles"
    rows = counting.franchise_titles_by_area(lines, aliases, areas, output).collect()
    assert {(r.franchise, r.area, r.name, r.titles, r.route) for r in rows} == {
        ("mid", None, "New Town", 1, 2), ("mid", "E", "Old Town", 4, 0), ("lone", None, "Lone", 1, 2), ("far", "W", "West", 1, 1)}
    written = {os.path.basename(os.path.dirname(f)): open(f).read() for f in glob.glob(f"{output}/route=*/part-*")}
    assert written == {"route=0": "Old Town,E\t4\n", "route=1": "West,W\t1\n", "route=2": "Lone\t1\nNew Town\t1\n"}
    with pytest.raises(Exception, match="exists"):
        counting.franchise_titles_by_area(lines, aliases, areas, output)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_franchise_titles_match_a_plain_search(spark, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    form = lambda name: "".join(unicodedata.normalize("NFKC", name).casefold().split())
    current = {}
    for a in sorted(spark.read.parquet(f"{tables}/aliases.parquet").collect(), key=lambda a: a.new_name, reverse=True):
        if form(a.old_name) not in current or a.added_at >= current[form(a.old_name)][0]:
            current[form(a.old_name)] = (a.added_at, form(a.new_name))
    near = {}
    for old, (_, new) in current.items():
        near.setdefault(old, set()).add(new)
        near.setdefault(new, set()).add(old)

    def names_of(name):
        seen, waiting = {name}, [name]
        while waiting:
            more = near.get(waiting.pop(), set()) - seen
            seen |= more
            waiting += more
        return seen

    listed = {(form(a.team), a.area) for a in spark.read.parquet(f"{tables}/areas.parquet").collect()}
    want = Counter()
    for final in run_latest_finals(spark, tables).collect():
        if form(final.champion or ""):
            names = names_of(form(final.champion))
            area = next((a for a in "EW" if any((n, a) in listed for n in names)), None)
            want[min(names), area if final.year >= 1970 else None] += 1
    rows = runs.run_franchise_titles(spark, tables).collect()
    assert {(r.franchise, r.area): r.titles for r in rows} == want and len(rows) == len(want)
    assert all(r.franchise in names_of(form(r.name)) for r in rows)


def test_reigns_end_and_start_again(spark):
    finals = [(1950, "A"), (1951, "B"), (1955, "B"), (1956, "A"), (1957, "A"), (1958, "C"), (1959, "Old B"), (1960, "B")]
    records = records_df(spark, [(y, "c", y, t, "x", None) for y, t in finals + finals[:2]] + [
        (1, "c", None, "C", "x", None), (2, "c", 1961, None, "x", None), (3, "d", 1999, "C", "x", None)])
    found = title_record_holders(records, aliases_df(spark, [("Old B", "B")]))
    assert {tuple(r) for r in found.collect()} == {
        ("c", "A", 1950, 1951, 1), ("c", "B", 1951, 1956, 2), ("c", "A", 1956, 1959, 3), ("c", "B", 1959, 1960, 4),
        ("d", "C", 1999, 1999, 1)}


def test_reigns_match_counting_after_every_season(spark):
    rng = random.Random(5)
    finals = [(i, f"c{i % 3}", rng.randrange(1900, 1960), f"t{rng.randrange(5)}", "x", None) for i in range(300)]
    want = set()
    for competition in ("c0", "c1", "c2"):
        won, open_ = Counter(), {}
        for season in sorted({f[2] for f in finals if f[1] == competition}):
            won.update(f[3] for f in finals if f[1:3] == (competition, season))
            top = {t for t, n in won.items() if n == max(won.values())}
            want |= {(competition, t, *open_.pop(t)) for t in set(open_) - top}
            open_ |= {t: (open_.get(t, (season,))[0], season, won[t]) for t in top}
        want |= {(competition, t, *reign) for t, reign in open_.items()}
    found = title_record_holders(records_df(spark, finals), aliases_df(spark, [("none", "other")])).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
