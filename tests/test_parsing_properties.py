"""Line parsing and validation agree with a plain-Python reading of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pennant.sources.cleaned import read_cleaned
from pennant.sources.finals import classify_final_lines

from helpers import cleaned_df, lines_df

_INT = re.compile(r"[+-]?[0-9]+")


def _year(text):
    text = text.strip(" ")
    if _INT.fullmatch(text) and -2**31 <= int(text) < 2**31:
        return int(text)
    return None


def _classify(line):
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return "blank", None, None
    year = _year(fields[0])
    if len(fields) < 5:
        return "too_few_fields", year, len(fields)
    if year is None:
        return "bad_year", year, len(fields)
    return None, year, len(fields)


# Generated lines, made up for the test: fields of digits, signs, spaces, odd white space
# and names, joined by commas, some ending in carriage returns.
pieces = st.sampled_from(["", " ", "1970", " 1969 ", "+12", "-0", "x", "2147483648", "A", "湖人",
                          "　", " ", "E", "W", "a b"])
lines = st.lists(pieces, min_size=1, max_size=9).map(",".join).flatmap(
    lambda s: st.sampled_from([s, s + "\r", s + "\r\r", " " + s]))


@settings(max_examples=10, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_classification_matches_rules(spark, texts):
    got = {r.line_id: (r.reason, r.year, r.n_fields)
           for r in classify_final_lines(lines_df(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        reason, year, n = _classify(text)
        assert got[i][0] == reason, text
        if reason != "blank":
            assert got[i][1] == year and got[i][2] == n, text


@settings(max_examples=10, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_cleaned_area_only_from_seven_fields(spark, texts):
    usable = [t for t in texts if t.strip() and len(t.rstrip(",").split(",")) >= 3]
    if not usable:
        return
    rows = {r.line_id: r for r in read_cleaned(cleaned_df(spark, usable)).collect()}
    for i, text in enumerate(usable, 1):
        fields = re.sub(r",+\Z", "", text).split(",")
        assert rows[i].n_fields == len(fields)
        assert rows[i].champion == fields[2]
        assert rows[i].area == (fields[6] if len(fields) == 7 else None)
