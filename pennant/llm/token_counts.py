"""Token counts of whole texts, mostly without running the tokenizer.

A sentencepiece BPE model never joins a word with the space that follows it, so
every space after a word starts a part that is merged on its own.  Most parts
are strings of the vocabulary that encode alone as exactly one token.  These are
found once, before any text is read; a text's parts are then looked up in that
list, and only the distinct parts that are not on it are merged by the library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.text_arrays import Texts, text_chunks

MARK = "▁"             # how the vocabulary writes a space
_PROBE = "Ａ  é  ﬁ\t① "    # text that any normalization would change


def load_model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if its parts can be merged one by one; another kind of model is refused."""
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    crossing = [p for p in pieces if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"the vocabulary joins words across a space: {crossing[0]!r}")
    if model.normalize(_PROBE) != MARK + _PROBE.replace(" ", MARK) or model.piece_to_id("<0x00>") == model.unk_id():
        raise ValueError("only models with byte fallback and without normalization are supported")
    return model


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The parts, each with its leading space, that the model encodes alone as one token."""
    parts = [p.replace(MARK, " ") for p in map(model.id_to_piece, range(len(model))) if p.startswith(MARK)]
    # the library puts one space before every text, so a part is encoded without its first one;
    # a single space holds nothing to merge
    return pa.array([p.encode() for p in parts if p == " " or len(model.encode(p[1:])) == 1], pa.large_binary())


def _parts(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Every part of some texts, and the place of each text's first one.

    A part is a run of spaces with all that follows up to the next space; the
    first part of a text begins with the space that the library puts there.
    """
    padded = texts.padded()
    data = padded.data[:-1]
    space = data == 0x20
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[padded.offsets[:-1] - 1] = True
    at = np.flatnonzero(starts)
    parts = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))),
                                                               pa.py_buffer(data)])
    return parts, np.searchsorted(at, padded.offsets[:-1] - 1)


def _counts(data: bytes, whole: pa.Array):
    """Arrow task: size in bytes and number of tokens of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        for batch in batches:
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            n_tokens = []
            for texts in text_chunks(pc.replace_substring(batch.column(1), MARK, " ")):
                parts, firsts = _parts(texts)
                coded = parts.dictionary_encode()
                single = pc.is_in(coded.dictionary, value_set=whole)
                tokens = np.ones(len(coded.dictionary), np.int64)
                rest = np.flatnonzero(~single.to_numpy(zero_copy_only=False))
                merged = model.encode([p[1:].decode() for p in coded.dictionary.take(pa.array(rest)).to_pylist()],
                                      num_threads=1)
                tokens[rest] = [len(m) for m in merged]
                sums = np.add.reduceat(tokens[coded.indices.to_numpy()], firsts)
                n_tokens.append(np.where(np.diff(texts.offsets) > 0, sums, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, pa.array(np.concatenate([np.zeros(0, np.int64), *n_tokens]))],
                names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``, whole texts, without begin and end tokens.

    ``model_file`` is a sentencepiece BPE model with byte fallback, read once
    and sent to the tasks.  A null or empty text has no bytes and no tokens;
    rows that repeat a ``doc_id`` each get a row of their own.  Texts that spell
    a special token are counted as ordinary text, as the library does.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_counts(data, whole_tokens(load_model(data))),
                            "doc_id long, n_bytes long, n_tokens long")
