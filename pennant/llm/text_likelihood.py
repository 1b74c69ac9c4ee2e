"""How likely a text is, by prediction by partial matching over its bytes.

A byte's context is the bytes before it, across spaces and words.  A context
predicts the next byte from the bytes that followed it in the learned texts.  A
byte that never did costs an escape and falls back to the context without its
first byte, with the known bytes excluded.  On top of this pretrained model an
adaptive one lets words that a document has already used come back cheaply.

The probability of a byte depends only on the bytes of its context, so it is
computed once for every distinct sequence of a context and a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.storage import stored
from pennant.llm.text_arrays import IS_SPACE, Words, mix, per_text, span_hashes, text_chunks

CONTEXT = 5                     # bytes of the longest context
SEQUENCE_BITS = 8 * (CONTEXT + 1)   # with a flag and the text's number in its chunk: 63 bits
SHARED = 2                      # contexts up to this length are worked out once, for all tasks
FREQUENT_WORDS = 250_000        # so many of the commonest words are sent to every task
FREQUENT_SEQUENCES = 1_000_000  # and so many byte sequences
FLUSH_WORDS = 400_000
FLUSH_SEQUENCES = 4_000_000
_END = 0x0A                     # ends a text and stands before it; white space inside is one space


# --- words -------------------------------------------------------------------

def _distinct(words: Words) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """Each word as its place among the distinct words, and these."""
    letters = words.texts.data[~IS_SPACE[words.texts.data]]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each word."""
    _, offsets, letters = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(letters, np.uint8) if letters else np.zeros(0, np.uint8)
    return mix(span_hashes(letters, offsets[:-1], offsets[1:])).view(np.int64)


def _added_up(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each value of the first column, with the sum of the second; empties ``held``."""
    key, n = held[0].schema.names
    sums = pa.Table.from_batches(held).group_by(key, use_threads=False).aggregate([(n, "sum")])
    held.clear()
    return pa.RecordBatch.from_arrays([sums[c].combine_chunks() for c in (key, f"{n}_sum")], names=[key, n])


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over ``text, learn``: words with their counts in the texts to learn from."""
    held: list[pa.RecordBatch] = []

    def hold(words: pa.Array, n: np.ndarray) -> None:
        held.append(pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(n.astype(np.int64))], names=["word", "n"]))

    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for texts in text_chunks(batch.column(0)):
            words = texts.lowered().words()
            codes, distinct = _distinct(words)
            learned = learn[texts.first:texts.first + len(texts)]
            hold(distinct, np.bincount(codes, np.repeat(learned, words.counts()), len(distinct)))
            hold(pa.array([b""]), learned.sum(keepdims=True))       # the empty word is the end of the text
            if sum(b.num_rows for b in held) > FLUSH_WORDS:
                yield _added_up(held)
    if held:
        yield _added_up(held)


# --- byte sequences ----------------------------------------------------------

def _sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its context as one number, and where each text's begin.

    A word is followed by one space, and after its last word a text has its end.
    """
    sizes, n = words.ends - words.starts + 1, len(words.texts)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bounds = ends[words.bounds]
    # eight ends stand before every text and after the last one
    begins = bounds + 8 * np.arange(1, n + 2)
    between = (begins[:, None] - np.arange(8, 0, -1)).ravel()
    spaces = ends[1:] - 1 + 8 * np.repeat(np.arange(1, n + 1), words.counts())
    line = np.full(begins[-1], _END, np.uint8)
    letter = np.ones(len(line), bool)
    letter[between] = letter[spaces] = False
    line[letter] = words.texts.data[~IS_SPACE[words.texts.data]]
    line[spaces] = 0x20
    # the eight bytes up to each place, read as one number
    keys = np.ndarray(len(line) - 7, ">i8", line, strides=(1,)).astype(np.int64) & (1 << SEQUENCE_BITS) - 1
    own = np.ones(len(line), bool)
    own[between] = False
    own[begins[1:] - 8] = True
    return keys[own[7:]], bounds + np.arange(n + 1)


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over ``text, learn``: byte sequences with their counts in the texts to learn from."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for texts in text_chunks(batch.column(0)):
            keys, bounds = _sequences(texts.lowered().words())
            learned = np.repeat(learn[texts.first:texts.first + len(texts)], np.diff(bounds))
            keys, _, n = _runs(keys << 1 | learned)
            held.append(pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["sequence", "n"]))
            if sum(b.num_rows for b in held) > FLUSH_SEQUENCES:
                yield _added_up(held)
    if held:
        yield _added_up(held)


def _runs(flagged: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers, how often each is there and how often with its flag, the lowest bit of ``flagged``."""
    flagged = np.sort(flagged)
    keys = flagged >> 1
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    flags = np.concatenate([[0], np.cumsum(flagged & 1)])
    ends = np.append(first, len(keys))
    return keys[first], np.diff(ends), np.diff(flags[ends])


def _chances(keys: np.ndarray, n: np.ndarray, orders: range,
             lower: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted sequences of the last of ``orders`` and the probability of their last byte.

    ``lower`` is the same for the order before the first; without it, all bytes
    are equally likely.  Of every context all sequences must be there.
    """
    for order in orders:
        own, inverse = np.unique(keys & (1 << 8 * (order + 1)) - 1, return_inverse=True)
        count = np.bincount(inverse, n, len(own))
        shorter = lower[1][np.searchsorted(lower[0], own & (1 << 8 * order) - 1)] if lower else np.full(len(own), 1 / 256)
        _, context = np.unique(own >> 8, return_inverse=True)
        seen = count > 0
        total, known = np.bincount(context, count)[context], np.bincount(context, seen)[context]
        left = np.maximum(1 - np.bincount(context, shorter * seen)[context], 1e-9)
        # every known byte gives up half an occurrence to the unknown ones
        twice = np.maximum(2 * total, 1)
        chance = np.where(seen, (2 * count - 1) / twice, np.where(total > 0, known / twice, 1.0) * shorter / left)
        lower = own, chance
    return lower


def _logs(lower: tuple[np.ndarray, np.ndarray]):
    """Arrow task over all sequences of some contexts: the log10 probability of each one's last byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            keys, n = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(2))
            own, chance = _chances(keys, n, range(SHARED + 1, CONTEXT + 1), lower)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(n), pa.array(np.log10(chance[np.searchsorted(own, keys)]))],
                names=["sequence", "n", "log"])

    return run


def fit_bytes(texts: DataFrame) -> DataFrame:
    """``sequence, n, log`` for every context and byte of ``text``, learned from the rows where ``learn`` holds.

    ``sequence`` holds the byte in its lowest eight bits and the context above;
    ``n`` counts it in those rows, and ``log`` is the byte's log10 probability.
    """
    counts = stored(texts.select("text", "learn").mapInArrow(_sequence_counts, "sequence long, n long")
                    .groupBy("sequence").agg(F.sum("n").alias("n")), "byte-sequences")
    short = counts.groupBy(F.col("sequence").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("sequence")) \
        .agg(F.sum("n").alias("n")).toArrow()
    lower = _chances(short.column(0).to_numpy(), short.column(1).to_numpy(), range(SHARED + 1))
    # contexts with the same last bytes meet in one task, so each has all its sequences there
    ending = F.shiftright("sequence", 8).bitwiseAND((1 << 8 * (SHARED + 1)) - 1)
    return stored(counts.repartition(ending).mapInArrow(_logs(lower), "sequence long, n long, log double"),
                  "byte-likelihoods")


# --- documents ---------------------------------------------------------------

def _repeats(groups: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens their text has used before, and the log10 cost of saying so per text.

    Tokens with the same number in ``groups`` are one word of one text; these
    numbers and their counts come last.  Before every token the model says
    whether a used word comes back, as often as it did so far; a word that does
    is chosen by its count so far.
    """
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bits = len(groups).bit_length()
    ordered = np.sort(groups << bits | np.arange(len(groups)))
    order, ordered = ordered & (1 << bits) - 1, ordered >> bits
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    times = np.diff(np.append(first, len(ordered)))
    used = np.empty(len(groups), np.int64)
    used[order] = np.arange(len(groups)) - np.repeat(first, times)
    again = used > 0
    place = np.arange(len(groups)) - bounds[:-1][text_of]
    before = np.concatenate([[0], np.cumsum(again)])
    before = before[:-1] - before[bounds[:-1]][text_of]
    chance = (before + 0.5) / (place + 1)
    cost = np.log10(np.where(again, chance * used / np.maximum(place, 1), 1 - chance))
    return again, np.bincount(text_of, cost, len(bounds) - 1), ordered[first], times


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size``, a power of two, for every key; each level deals them anew."""
    factor = np.uint64(pow(0x9E3779B97F4A7C15, level + 1, 1 << 64))
    return (keys.view(np.uint64) * factor >> np.uint64(65 - size.bit_length())).view(np.int64)


def _hashed(keys: np.ndarray, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables that hold each key and its value at the key's place; where keys share one, the last stays.

    The others go to the next table.
    """
    tables = []
    while len(keys):
        size = 2 << len(keys).bit_length()
        at = _places(keys, len(tables), size)
        kept = np.full(size, -1)
        kept[at] = np.arange(len(keys))
        tables.append((np.where(kept < 0, -1, keys[kept]), values[kept]))
        left = kept[at] != np.arange(len(keys))
        keys, values = keys[left], values[left]
    return tables


def _look_up(tables: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray, level: int = 0) -> np.ndarray:
    """The value of each key, NaN where it has none."""
    if level == len(tables) or not len(keys):
        return np.full(len(keys), np.nan)
    held, values = tables[level]
    at = _places(keys, level, len(held))
    found = np.where(held[at] == keys, values[at], np.nan)
    missing = np.flatnonzero(np.isnan(found))
    found[missing] = _look_up(tables, keys[missing], level + 1)
    return found


def _lists(text_of: np.ndarray, n_texts: int, **fields: pa.Array | np.ndarray) -> pa.ListArray:
    """One list of structs for each text, from rows in the order of their texts."""
    ends = np.searchsorted(text_of, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        pa.array(ends), pa.StructArray.from_arrays([pa.array(f) if isinstance(f, np.ndarray) else f for f in fields.values()],
                                                   names=list(fields)))


def _text_sums(words: pa.Table, sequences: pa.Table):
    """Arrow task: sums over each text's frequent words and byte sequences, and its others with their counts.

    ``new`` sums, and ``fresh`` counts, only the first use of each word.
    """
    frequent = words.column(0).cast(pa.large_binary()).combine_chunks()
    values = np.stack([np.append(words.column(j).to_numpy(), 0.0) for j in (1, 2)], axis=1)
    end = values[pc.index(frequent, b"").as_py()]       # -1, the row of zeros, where there is none
    # the most frequent come last, so that they stay in the first table
    known, logs = (sequences.column(j).to_numpy()[::-1] for j in range(2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _hashed(known, logs)
        by_hash = _hashed(_hashes(frequent), np.arange(len(frequent), dtype=float))
        for batch in batches:
            for texts in text_chunks(batch.column(2)):
                found = texts.lowered().words()
                codes, distinct = _distinct(found)
                places = pa.array(_look_up(by_hash, _hashes(distinct)), from_pandas=True).cast(pa.int64())
                same = pc.equal(frequent.take(places), distinct)        # words may share a hash
                places = pc.if_else(same, places, -1).fill_null(-1).to_numpy()
                sums = per_text(np.add, values[places[codes]], found.bounds, 0) + end
                text_of = np.repeat(np.arange(len(texts)), found.counts())
                again, repeats, groups, times = _repeats(text_of * len(distinct) + codes, found.bounds)
                text_of, codes = np.divmod(groups, max(len(distinct), 1))
                rare = places[codes] < 0
                other = _lists(text_of[rare], len(texts), word=distinct.take(pa.array(codes[rare])).cast(pa.binary()), n=times[rare])

                keys, bounds = _sequences(found)
                fresh = np.ones(len(keys), bool)
                inside = np.ones(len(keys), bool)
                inside[bounds[1:] - 1] = False
                fresh[inside] = np.repeat(~again, found.ends - found.starts + 1)
                log = _look_up(tables, keys)
                lost = np.flatnonzero(np.isnan(log))
                log[lost] = 0
                text_of = np.searchsorted(bounds, lost, "right") - 1
                pairs, n, new = _runs((text_of << SEQUENCE_BITS | keys[lost]) << 1 | fresh[lost])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(texts.first, len(texts)) for i in range(2)],
                     pa.array(found.counts() + 1), *[pa.array(sums[:, j]) for j in range(2)],
                     pa.array(per_text(np.add, log, bounds, 0)),
                     pa.array(per_text(np.add, log * fresh, bounds, 0) + repeats), other,
                     _lists(pairs >> SEQUENCE_BITS, len(texts), sequence=pairs & (1 << SEQUENCE_BITS) - 1, n=n, fresh=new)],
                    names=["doc_id", "learn", "n_tokens", "n_known", "base", "log", "new", "other", "sequences"])

    return run


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    Tokens are runs of bytes other than ASCII white space, with A-Z in lower
    case, and one end per text; a null text is empty.  The model learns from the
    rows where ``learn`` holds.  ``score`` is its log10 probability of the
    text, ``base_score`` that of independent words with add-one smoothing, and
    ``n_known`` the number of tokens that the learned rows have.

    The commonest words and byte sequences are looked up in every task; all
    others are joined.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias("text"))
    words = stored(texts.select("text", "learn").mapInArrow(_vocabulary, "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")
    sequences = fit_bytes(texts.select(F.col("text").cast("string"), "learn"))
    total, distinct = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total, distinct = total or 0, distinct or 0
    scored = words.select("word", (F.col("n") > 0).cast("double").alias("known"),
                          F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1))).alias("base"), "n")
    frequent = scored.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    table = frequent.select("word", "known", "base").toArrow()
    common = sequences.orderBy(F.desc("n"), "sequence").limit(FREQUENT_SEQUENCES).select("sequence", "log").toArrow()
    part = stored(texts.withColumn("text", F.col("text").cast("string")).mapInArrow(
        _text_sums(table, common), "doc_id long, learn boolean, n_tokens long, n_known double, base double, log double, "
                                   "new double, other array<struct<word:binary,n:long>>, "
                                   "sequences array<struct<sequence:long,n:long,fresh:long>>")
        .withColumn("row", F.monotonically_increasing_id()), "text-sums")
    n, none = F.col("times"), F.lit(None).cast("double")
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("doc_id", "long"), ("learn", "boolean"), ("n_tokens", "long"))]
    rest = part.select("row", F.explode("other").alias("o")).select("row", "o.word", F.col("o.n").alias("times")) \
        .join(scored.drop("n"), "word").select(
        "row", *empty, (n * F.col("known")).alias("n_known"), (n * F.col("base")).alias("base"),
        none.alias("log"), none.alias("new"))
    lost = part.select("row", F.explode("sequences").alias("s")).select("row", "s.sequence", F.col("s.n").alias("times"), "s.fresh") \
        .join(sequences.drop("n"), "sequence").select(
        "row", *empty, none.alias("n_known"), none.alias("base"), (n * F.col("log")).alias("log"),
        (F.col("fresh") * F.col("log")).alias("new"))
    sums = part.select(*rest.columns).unionAll(rest).unionAll(lost).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("learn").alias("learn"), F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").cast("long").alias("n_known"), F.sum("base").alias("base_score"), F.sum("log").alias("log"), F.sum("new").alias("new"))
    # both models may be right from the start: the mean of their probabilities
    score = F.greatest("log", "new") + F.log10((1 + F.pow(F.lit(10.0), -F.abs(F.col("log") - F.col("new")))) / 2)
    return sums.select("doc_id", "learn", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", score.alias("score"))
