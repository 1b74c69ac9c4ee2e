"""Personal data spans against plain regular expressions, on odd and on very long texts."""

from __future__ import annotations

import random
import re
import time

from pennant.llm.personal_data import find_personal_data, mask_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = [int(d) for d in re.findall("[0-9]", match)]
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or max(map(int, match.split("."))) < 256, "phone": 9 <= len(digits) <= 15}[kind]


def _spans(text):
    found = [(m.start(), number, m.end(), kind) for number, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]
    return sorted(found)


def _masked(text):
    parts, at = [], 0
    for start, _, end, kind in _spans(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def test_spans_and_masks_match_plain_patterns(spark):
    rng = random.Random(21)
    # made up for the test: random characters, and numbers with and without valid check digits
    texts = ["".join(rng.choices("0123456789+-. ()@aé😀", weights=[4] * 10 + [2, 2, 4, 3, 1, 1, 2, 3, 1, 1], k=200))
             for _ in range(150)]
    texts += ["".join(rng.choices("0123456789", k=16)) + " x" for _ in range(50)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    base = {i: [s for s in spans.split(",") if s and not s.startswith("id:")] for i, spans in found.items()}
    assert base == {i: [f"{k}:{a}:{b}" for a, _, b, k in _spans(t)] for i, t in enumerate(texts)}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    plain = [i for i, spans in found.items() if "id:" not in spans and texts[i] is not None]
    assert len(plain) > 50 and all(masked[i] == _masked(texts[i]) for i in plain)


def test_a_text_with_very_many_identifiers(spark):
    # made-up addresses between 200,000 numbers
    text = " ".join(f"é {i}" if i % 4 else f"user{i}@mail.example" for i in range(266_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    row = find_personal_data(docs).first()
    assert row.n_email == 66_500
    masked = mask_personal_data(docs).first().text
    assert masked.count("<email>") == 66_500 and "@" not in masked
    assert time.monotonic() - begun < 120


def test_an_identifier_right_after_another_has_a_context(spark):
    # made-up addresses and member numbers in pairs
    texts = [f"user{i}@mail.example other{i}@mail.example" for i in range(60)] + ["user@mail.example m77x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.spans for r in find_personal_data(docs).collect()}[60] == "email:0:17,id:18:22"
