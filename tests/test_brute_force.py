"""Jobs without checking SQL, checked against plain-Python versions."""

from __future__ import annotations

import collections
import itertools
import os

import pytest

from pennant.functions.names import normal_form_text
from pennant.operators import dictionaries, teams, variants
from pennant.operators.areas import propagate_areas
from pennant.plans import runs
from pennant.tables import load_table

from conftest import data_root
from helpers import aliases_df, areas_df, records_df


def _archive_folders():
    return [os.path.join(data_root(), n) for n in ("sf0.001", "odd")
            if os.path.isdir(os.path.join(data_root(), n))]


archive_folder = pytest.mark.parametrize("folder", _archive_folders(), ids=os.path.basename)


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _one_edit(a: str, b: str) -> bool:
    """Exactly one insertion, deletion or substitution apart (linear time)."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


# Invented team names with case, spacing and Unicode-form variants.
NAMES = ["Lake Owls", "lake owls", "Lake  Owls", "Lake　Owls", " Lake Owls", "Lake Owl",
         "Café Bears", "Café Bears", "CAFÉ BEARS", "Bay Cats", "Bay Rats", "Bay Cat",
         "Ba Cats", "湖人队", "湖人", "ﬁre Ants", "fire Ants", ""]


def test_normal_form_folds_case_space_and_unicode():
    assert normal_form_text("Lake　 Owls ") == "lake owls"
    assert normal_form_text("Café") == normal_form_text("CAFÉ")
    assert normal_form_text("ﬁre") == "fire"


def test_name_variants_small(spark):
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = {(r.name, r.normal, r.n_names) for r in variants.name_variants(names).collect()}
    groups = collections.defaultdict(set)
    for n in NAMES:
        groups[normal_form_text(n)].add(n)
    expected = {(n, f, len(g)) for f, g in groups.items() if len(g) >= 2 for n in g}
    assert got == expected


def test_one_edit_check_agrees_with_edit_distance():
    words = ["", "a", "b", "ab", "ba", "abc", "acb", "abd", "xabc", "湖人", "湖", "人湖", "aab", "abb"]
    for a in words:
        for b in words:
            assert _one_edit(a, b) == (_edit_distance(a, b) == 1), (a, b)


def test_near_name_variants_small(spark):
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = {(r.name_a, r.name_b) for r in variants.near_name_variants(names).collect()}
    forms = sorted({normal_form_text(n) for n in NAMES})
    expected = {(a, b) for a, b in itertools.combinations(forms, 2) if _edit_distance(a, b) == 1}
    assert got == expected


def _valid_names(spark, folder):
    rows = runs.run_read_finals(spark, folder).where("year is not null and n_fields >= 5") \
        .select("champion", "runner_up").collect()
    return {n for r in rows for n in (r.champion, r.runner_up) if n is not None}


@archive_folder
def test_near_name_variants_on_archive(spark, folder):
    got = {(r.name_a, r.name_b) for r in runs.run_near_name_variants(spark, folder).collect()}
    forms = sorted({normal_form_text(n) for n in _valid_names(spark, folder)})
    by_len = collections.defaultdict(list)
    for f in forms:
        by_len[len(f)].append(f)
    expected = set()
    for f in forms:
        for g in by_len[len(f)] + by_len[len(f) + 1]:
            if _one_edit(f, g):
                expected.add((min(f, g), max(f, g)))
    assert got == expected


@archive_folder
def test_name_variants_on_archive(spark, folder):
    got = {(r.name, r.normal, r.n_names) for r in runs.run_name_variants(spark, folder).collect()}
    names = set(_valid_names(spark, folder))
    for r in load_table(spark, folder, "aliases").collect():
        names.update([r.old_name, r.new_name])
    names.update(r.team for r in load_table(spark, folder, "areas").collect())
    groups = collections.defaultdict(set)
    for n in names:
        groups[normal_form_text(n)].add(n)
    expected = {(n, f, len(g)) for f, g in groups.items() if len(g) >= 2 for n in g}
    assert got == expected


def _propagate_python(meetings, known):
    """Round-based inference over (team, opponent, count) meetings."""
    known = dict(known)
    out, rnd = {}, 0
    while True:
        rnd += 1
        votes = collections.defaultdict(lambda: [0, 0])
        for team, opp, n in meetings:
            if team not in known and opp in known:
                votes[team][0 if known[opp] == "E" else 1] += n
        decided = {t: ("W" if e > w else "E") for t, (e, w) in votes.items() if e != w}
        if not decided:
            return out
        for t, a in decided.items():
            out[t] = (a, rnd)
        known.update(decided)


def test_propagate_areas_small(spark):
    # E1 is East; X meets E1 twice and W1 once -> West in round 1; Y meets X -> East in round 2;
    # T ties between E1 and W1 -> undecided.
    recs = records_df(spark, [
        (1, "c", 1980, "E1", "X", None), (2, "c", 1981, "X", "E1", None),
        (3, "c", 1982, "W1", "X", None), (4, "c", 1983, "Y", "X", None),
        (4, "c", 1983, "Y", "X", None), (5, "c", 1960, "Z", "E1", None),
        (6, "c", 1984, "T", "E1", None), (7, "c", 1985, "T", "W1", None),
        (8, "c", 1986, "OLD", "E1", None)])
    got = {(r.team, r.area, r.round) for r in propagate_areas(
        recs, aliases_df(spark, [("OLD", "NEW")]), areas_df(spark, [("E1", "E"), ("W1", "W")])
    ).collect()}
    assert got == {("X", "W", 1), ("NEW", "W", 1), ("Y", "E", 2)}


@archive_folder
def test_propagate_areas_on_archive(spark, folder):
    got = {(r.team, r.area, r.round) for r in runs.run_propagate_areas(spark, folder).collect()}
    renamed = runs.run_canonicalize_names(spark, folder).dropDuplicates(["record_id"]) \
        .where("season >= 1970 and champion is not null and runner_up is not null").collect()
    meetings = collections.Counter()
    for r in renamed:
        meetings[(r.champion, r.runner_up)] += 1
        meetings[(r.runner_up, r.champion)] += 1
    known = {r.team: r.area for r in runs.run_dedupe_areas(spark, folder).collect() if r.area}
    expected = _propagate_python([(t, o, n) for (t, o), n in meetings.items()], known)
    assert got == {(t, a, rnd) for t, (a, rnd) in expected.items()}


@archive_folder
def test_distinct_estimate_within_five_percent(spark, folder):
    approx = {r.area: (r.distinct_champions, r.titles)
              for r in runs.run_approx_distinct_champions_by_area(spark, folder).collect()}
    exact = collections.defaultdict(lambda: [set(), 0])
    for r in runs.run_tag_area(spark, folder).collect():
        exact[r.area][1] += 1
        if r.champion is not None:
            exact[r.area][0].add(r.champion)
    assert set(approx) == set(exact)
    for area, (names, titles) in exact.items():
        est, got_titles = approx[area]
        assert got_titles == titles
        assert abs(est - len(names)) <= 0.05 * len(names)


def test_alias_walks_with_cycles_and_self_loops(spark):
    aliases = aliases_df(spark, [("A", "B"), ("B", "C"), ("C", "D"), ("P", "Q"), ("Q", "P"),
                                 ("S", "S"), ("X", "Y"), ("Y", "Z"), ("Z", "Y")])
    got = {(r.old_name, r.final_name, r.hops, r.in_cycle)
           for r in dictionaries.resolve_alias_chains(aliases).collect()}
    assert got == {("A", "D", 3, False), ("B", "D", 2, False), ("C", "D", 1, False),
                   ("P", "Q", 1, True), ("Q", "P", 1, True), ("S", "S", 0, True),
                   ("X", "Z", 2, True), ("Y", "Z", 1, True), ("Z", "Y", 1, True)}


def test_repeated_records_count_once(spark):
    recs = records_df(spark, [(1, "c1", 1980, "A", "B", "m"), (1, "c1", 1980, "A", "B", "m"),
                              (2, "c2", 1981, "A", "B", "m"), (3, "c2", 1990, "B", "A", None)])
    aliases = aliases_df(spark, [("B", "A2")])
    app = {r.team: (r.titles, r.runner_ups, r.appearances)
           for r in teams.finals_appearances(recs, aliases).collect()}
    assert app == {"A": (2, 1, 3), "A2": (1, 2, 3)}
    mvp = [(r.mvp, r.awards, r.competitions) for r in teams.mvp_awards(recs).collect()]
    assert mvp == [("m", 2, 2)]
    pairs = {(r.champion, r.runner_up): (r.finals, r.first_season, r.last_season)
             for r in teams.matchup_counts(recs, aliases).collect()}
    assert pairs == {("A", "A2"): (2, 1980, 1981), ("A2", "A"): (1, 1990, 1990)}


def test_data_folder_has_the_archive_tables(sf_small):
    for name in ("final_lines", "cleaned_lines", "championships", "aliases", "areas"):
        assert os.path.exists(os.path.join(sf_small, f"{name}.parquet"))


def test_title_streaks_merge_renamed_runs_and_break_on_gaps(spark):
    recs = records_df(spark, [
        (1, "c", 1970, "A", "X", None), (2, "c", 1971, "A", "X", None),
        (3, "c", 1972, "OLD", "X", None), (3, "c", 1972, "OLD", "X", None),
        (4, "c", 1974, "A", "X", None), (5, "c", 1975, "A", "X", None),
        (6, "c", 1980, "B", "X", None), (7, "c", 1982, "B", "X", None),
        (8, "d", 1971, "A", "X", None), (9, "c", None, "A", "X", None)])
    got = {(r.competition, r.champion, r.longest, r.first_season, r.last_season)
           for r in teams.title_streaks(recs, aliases_df(spark, [("OLD", "A")])).collect()}
    assert got == {("c", "A", 3, 1970, 1972), ("c", "B", 1, 1980, 1980), ("d", "A", 1, 1971, 1971)}
    decades = {(r.decade, r.champion, r.titles)
               for r in teams.titles_per_decade(recs, aliases_df(spark, [("OLD", "A")])).collect()}
    assert decades == {(1970, "A", 6), (1980, "B", 2), (None, "A", 1)}
