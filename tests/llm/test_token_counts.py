"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from pennant.llm.token_counts import count_tokens, load_model, whole_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizers")


def test_counts_equal_the_library(spark):
    rng = random.Random(5)
    letters = " ▁ab\n\t\xa0　 <s>é①漢😀\x00the of"
    texts = [None, "", " ", "  ", "a ", " a", "<s> </s>", "▁▁a", "x" * 20_000, "word " * 50_000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(15))) for _ in range(3000)]
    rows = [(i, t, t) for i, t in enumerate(texts)] + [(0, "a repeated id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")     # a clashing column
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = sorted((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows)
    assert sorted(map(tuple, count_tokens(docs, MODEL).collect())) == expected


def test_whole_tokens_encode_as_one(spark):
    with open(MODEL, "rb") as file:
        model = load_model(file.read())
    whole = whole_tokens(model).to_pylist()
    assert b" " in whole and b" the" in whole and b" the of" not in whole
    assert all(len(model.encode(part[1:].decode())) == 1 for part in whole if part != b" ")


def test_an_empty_table_gives_an_empty_result(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []
