"""Text operators on small made-up rows, against brute force or hand-worked results."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pennant.llm import decontamination, language, near_duplicates, packing, personal_data, quality, queries, \
    text_likelihood, toxicity, vector_search
from pennant.operators.components import connected_components
from pennant.llm.main_text import extract_main_text, main_text

DOCS = "doc_id long, text string, lang string, source string"


def _docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}") for i, t in enumerate(texts)], DOCS)


def _words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_comparing_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three"]
    for _ in range(6):
        base = _words(rng, 60)
        for edits in (0, 0, 1, 1, 2, 2, 3):        # near the limit on both sides
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(60)] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    passage = _words(rng, 40)                       # shared, but not enough to link
    texts += [" ".join(passage + _words(rng, 20)) for _ in range(15)]
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_groups(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == \
        {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    rng = random.Random(6)
    base = _words(rng, 150)
    texts = []
    for _ in range(400):                            # made-up copies, most of them less alike than each is to the base
        copy = list(base)
        for _ in range(rng.choice((0, 1, 2, 3, 4))):
            copy[rng.randrange(150)] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    compared, screened = [], near_duplicates._screened

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return screened(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_screened", counted)
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(_docs(spark, texts)).collect()} == {0}
    assert sum(compared) <= 5 * len(texts)


def test_components_of_a_long_chain_and_a_loop(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (40, 40)],
                                  "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 31: 30, 32: 30}


def test_text_likelihood_counts_and_is_a_probability(spark):
    rng = random.Random(2)
    texts = [None, "", "Unseen wörds here"] + [" ".join(_words(rng, 30, 50)) for _ in range(40)]
    texts.append("x" * 100 + " tail")
    rows = {r.doc_id: r for r in text_likelihood.score_texts(_docs(spark, texts), F.col("doc_id") % 4 != 2).collect()}
    tokens = [[*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), b""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 2 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert rows[i].base_score == pytest.approx(base)
        assert -1000 < rows[i].score < 0
    fitted = text_likelihood.fit_bytes(_docs(spark, texts).withColumn("learn", F.col("doc_id") % 4 != 2))
    after = fitted.groupBy(F.shiftright("sequence", 8)).agg(F.sum(F.pow(F.lit(10.0), "log")).alias("chance"))
    assert after.agg(F.max("chance")).first()[0] <= 1 + 1e-9


def test_text_likelihood_knows_the_order_of_words(spark, monkeypatch):
    rng = random.Random(12)
    fluent = "the old cat sat on a red mat and ate his big fish".split()
    texts = [" ".join(fluent)] * 30 + [" ".join(rng.sample(fluent, len(fluent))) for _ in range(5)]
    score = lambda: [r.score for r in text_likelihood.score_texts(
        _docs(spark, texts), F.col("doc_id").between(1, 29)).orderBy("doc_id").collect()]
    scores = score()
    assert scores[0] > max(scores[30:]) + 5
    monkeypatch.setattr(text_likelihood, "FREQUENT_SEQUENCES", 20)      # most sequences are joined
    assert score() == pytest.approx(scores)


def test_text_likelihood_of_texts_without_words(spark):
    rows = text_likelihood.score_texts(_docs(spark, [None, "", " \t"]).coalesce(1), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(1, 1, 3)] * 3
    assert [r.base_score for r in rows] == pytest.approx([math.log10(4 / 5)] * 3)


def test_text_likelihood_sums_are_whole_for_any_number_of_texts():
    rng = random.Random(13)
    texts = [" ".join(_words(rng, rng.randrange(4), 9)) for _ in range(40_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array([True] * len(texts)), pa.array(texts)],
                                       names=["doc_id", "learn", "text"])
    words = pa.table({"word": pa.array([b"w1", b"w2"]), "known": [1.0, 1.0], "base": [-1.0, -2.0]})
    sequences = pa.table({"sequence": [0x0A0A0A0A0A77], "log": [-3.0]})       # a text's first letter is w
    rows = pa.Table.from_batches(text_likelihood._text_sums(words, sequences)(iter([batch]))).to_pylist()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for text, r in zip(texts, rows):
        counts = Counter(text.encode().split())
        assert r["base"] == -counts.pop(b"w1", 0) - 2 * counts.pop(b"w2", 0)
        assert {o["word"]: o["n"] for o in r["other"]} == counts
        assert r["log"] == (-3 if text else 0)
        line = b"\n" * 5 + (text + " " if text else "").encode() + b"\n"
        want = Counter(int.from_bytes(line[i - 5:i + 1]) for i in range(5, len(line)))
        del want[0x0A0A0A0A0A77]
        assert {o["sequence"]: o["n"] for o in r["sequences"]} == want


def test_packing_keeps_every_word_once_and_separates_conflicts(spark):
    rng = random.Random(3)
    texts = [None, "", *[" ".join(_words(rng, rng.randrange(1, 260))) for _ in range(120)]]
    rows = packing.pack_documents(_docs(spark, texts), capacity=100).collect()
    covered, bins = Counter(), {}
    for r in rows:
        covered[r.doc_id] += r.size
        if r.bin_id:
            bins.setdefault(r.bin_id, []).append((r.start, r.start + r.size, r.doc_id % 3))
    assert dict(covered) == {i: len((t or "").split()) for i, t in enumerate(texts)}
    for spans in bins.values():
        spans.sort()
        assert spans[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert len({s for *_, s in spans}) == len(spans)


def test_packing_keeps_near_copies_apart(spark, out_dir):
    words = _words(random.Random(11), 60)
    texts = [" ".join(words), " ".join([*words[:-1], "changed"]), "  ".join(words)]
    _docs(spark, texts).write.parquet(f"{out_dir}/documents.parquet")
    assert queries.pack_sequences(spark, out_dir).select("bin_id").distinct().count() == 3


def test_tightest_compatible_bin():
    bins = packing.Bins(10)
    assert bins.place(6, 1, 1) == (0, 0)
    assert bins.place(7, 2, 2) == (1, 0)
    assert bins.place(3, 2, 4) == (0, 6)        # bin 1 is tighter but has that source
    assert bins.place(3, 4, 8) == (1, 7)


def test_vector_search_matches_all_products(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(9)] + [(800, None), (801, [1.0, None]), (802, [float("nan")] * 8),
                                                        (803, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0).collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.where("vec_id < 800").collect()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want


def test_personal_data_spans(spark):
    # made up for the test: none of these belongs to anybody
    texts = [None, "", "a.b@c.de%x@y.org 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111 1111 1111, not 4111111111111112",
             "é +1 (706) 555-3138 +12", "x" * 5000 + "@" + "1" * 5000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rows = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert rows[0].spans == rows[1].spans == rows[5].spans == ""
    spans = [(m.start(), k, m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[2])
             if k != "ip" or max(map(int, m[0].split("."))) < 256]
    joined = ",".join(f"{k}:{a}:{b}" for a, k, b in sorted(spans))
    assert rows[2].spans == joined and rows[2].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert (rows[2].n_email, rows[2].n_ip) == (2, 2)
    assert rows[3].spans == "card:5:24" and rows[4].spans == "phone:2:19"
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(_docs(spark, texts)).collect()}
    assert masked[3] == "card <card>, not 4111111111111112" and masked[0] is None and masked[4] == "é <phone> +12"


def test_contexts_of_known_identifiers_reveal_others(spark):
    # made-up addresses after the same two words
    texts = [f"please reach me at user{i}@mail.example now" for i in range(40)] + ["please reach me at user_77x now"]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert rows[40] == "id:19:27" and rows[0] == "email:19:37"


def test_found_identifiers_reveal_new_contexts(spark):
    # made-up addresses and member numbers; no address stands after "member number"
    texts = [f"please reach me at user{i}@mail.example now" for i in range(60)]
    texts += [f"please reach me at m{i}x now" for i in range(6)] + [f"her member number m{i}x now" for i in range(6)]
    texts.append("her member number z77 now")
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert rows[72] == "id:18:21" and rows[66] == "id:18:21"


def test_benchmark_passages(spark):
    rng = random.Random(5)
    item = _words(rng, 40)
    near = list(item)
    near[20] = "changed"
    texts = [None, "", " ".join(_words(rng, 30) + item + _words(rng, 30)), " ".join(_words(rng, 9) + near),
             " ".join(item[:15] + _words(rng, 40)), " ".join(_words(rng, 200))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(_docs(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(2, 7, 30), (3, 7, 9)}
    assert decontamination.drop_contaminated(_docs(spark, texts), items).count() == 4


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="ad">Buy</div>
      <article><h1>Head &amp; more</h1><p><b>First   line<br>goes on<p>Second &eacute;</p><script>no()</script></article>
      <div id=comments><p>A reader's long comment that goes on and on and on.</p></div><footer>foot</footer></body>"""
    assert main_text(page) == "Head & more First line goes on Second é"
    plain = "<body><div><a href=a>one</a> <a href=b>two</a></div><div><p>" + "word " * 50 + "</p><p>" + "more " * 50 + "</p></div>"
    assert main_text(plain).split() == ["word"] * 50 + ["more"] * 50
    assert main_text(None) == main_text("") == ""


def test_main_text_in_several_parts():
    part = lambda word, n: "<section>" + f"<p>{(word + ' ') * n}</p>" * 5 + "</section>"
    parts = "<h1><a href=t>Title</a></h1>" + part("long", 80) + part("short", 35)
    menu = "<ul><li><a href=a>one</a><li><a href=b>two</a></ul>"
    want = ["Title", *["long"] * 400, *["short"] * 175]
    for page in (parts, f"<div>{parts}</div>", f"{menu}<div>{parts}</div>", f"<div>{menu}<div>{parts}</div></div>"):
        assert main_text(f"<body>{page}</body>").split() == want


def test_main_text_of_a_null_page(spark):
    pages = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, None, "", 0)]


def test_language(spark):
    rng = random.Random(6)
    speech = {"aa": "lorem ipsum dolor sit amet".split(), "bb": "quick brown foxes jumped over".split()}
    rows = [(i, " ".join(rng.choices(speech[k], k=30)), k, "s") for i, k in enumerate(["aa", "bb"] * 20)]
    model = language.fit_language(spark.createDataFrame(rows, DOCS))
    got = language.identify_language(_docs(spark, ["dolor sit", "brown FOXES", None, "", "12 :"]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "aa", 1: "bb", 2: "und", 3: "und", 4: "und"}


def test_more_languages_than_bits_in_a_mask(spark):
    rng = random.Random(9)
    speech = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(6)] for i in range(150)}
    rows = [(i, " ".join(words), lang, "s") for i, (lang, words) in enumerate(speech.items())]
    model = language.fit_language(spark.createDataFrame(rows, DOCS))
    got = language.identify_language(_docs(spark, [" ".join(words[1:4]) for words in speech.values()]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == dict(enumerate(speech))


def test_toxicity_reads_clauses(spark):
    # made-up sentences
    model = toxicity.fit_toxicity(_docs(spark, []).withColumn("toxic", F.lit(0)))
    texts = ["you are a pathetic worthless idiot", "you are not stupid", "a fine day", None, ""]
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, texts), model).collect()}
    assert score[0] > 0.7 > score[1] >= score[2] == score[3] == score[4]


def test_rare_insults_are_learned(spark):
    # a made-up insult in 5 of 1300 made-up toxic texts
    rng = random.Random(10)
    texts = [" ".join(_words(rng, 12)) + (" you glorpfik" if i < 5 else "") for i in range(2600)]
    labelled = _docs(spark, texts).withColumn("toxic", (F.col("doc_id") < 1300).cast("int"))
    model = toxicity.fit_toxicity(labelled, min_bits=5)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, ["you glorpfik", "a fine day"]), model).collect()}
    assert score[0] > 0.9 > score[1]


def test_quality_learns_from_labels(spark):
    rng = random.Random(8)
    texts = [" ".join(_words(rng, 40)) if i % 2 else " | ".join(_words(rng, 40)) for i in range(80)] + [None, ""]
    docs = _docs(spark, texts)
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality(docs, labels)
    rows = docs.select("doc_id", quality.quality_score(docs.text, model).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in rows if r.doc_id < 80)
    assert all(0 <= r.score <= 1 for r in rows)


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert text_likelihood.score_texts(none, F.lit(True)).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert language.identify_language(none, language.fit_language(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_inner_products(vectors, F.lit(True)).count() == 0
