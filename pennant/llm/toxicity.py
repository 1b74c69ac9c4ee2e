"""Toxicity by a weighted clause grammar whose insult stems are learned from labelled documents.

Words become roles: insult, threat, target, negation, reported speech.  The
roles of a clause run through a cascade of weighted finite-state transducers,
and only what a whole clause says is scored: an insult aimed at somebody weighs
more, a negated or quoted one much less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.near_duplicates import drop_near_duplicates
from pennant.storage import stored
from pennant.llm.text_arrays import Texts, distinct_per_text, mix, span_hashes, text_chunks

STEM_BYTES = range(4, 10)
WHOLE_WORD = np.uint64(0x5851F42D4C957F2D)

# Words of the grammar besides the learned stems.
GRAMMAR = {
    "insult": "idiot idiots moron morons stupid pathetic worthless scum loser losers disgusting "
              "imbecile imbéciles idiota estúpido abschaum schwachkopf",
    "threat": "kill hurt beat destroy smash strangle tuer frapper töten schlagen matar golpear",
    "target": "you your yourself they them he she him her toi vous tu du dich ihr usted ustedes",
    "negation": "not never no isn't aren't don't pas jamais nicht kein keine nunca jamás",
    "report": "said says called wrote claimed quoted reported dit sagte nannte dijo",
}
ROLES = ["gap", *GRAMMAR]
GAP, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
SEED_WEIGHT = 5.0
FLUSH_STEMS = 4_000_000     # so many counts are held before they are summed up and passed on

# What ends a word, and what ends a clause.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(65, 91), *range(97, 123), *range(128, 256), 0x27]] = False
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[[ord(c) for c in ".!?;:\n"]] = True

# A negation or a report reaches over at most this many words without a role.
REACH = 3

# Each transducer maps (state, role) to (next state, factor for the weights that follow, weight
# added).  A role that is missing keeps the state and changes nothing.
TRANSDUCERS = (
    {(0, NEGATION): (1, 0.2, 0.0), (1, NEGATION): (0, 5.0, 0.0), (1, GAP): (0, 5.0, 0.0)},
    {(0, REPORT): (1, 0.3, 0.0), (1, GAP): (0, 1 / 0.3, 0.0)},
    # a threat counts only where somebody follows close behind it: "hurt you", not "they hurt a knee"
    {(0, TARGET): (1, 1.25, 0.0), (1, THREAT): (3, 1.0, 0.0), (0, THREAT): (2, 1.0, 0.0),
     (2, TARGET): (4, 1.25, 3.0), (3, TARGET): (4, 1.0, 3.0), (2, GAP): (0, 1.0, 0.0), (3, GAP): (1, 1.0, 0.0)},
)


def clause_score(places: list[int], roles: list[int], weights: list[float]) -> float:
    """Weight of one clause, given the place, role and own weight of each word that has a role."""
    states, factor, total = [0] * len(TRANSDUCERS), 1.0, 0.0
    steps = []
    for i, (place, role, weight) in enumerate(zip(places, roles, weights)):
        if i and place - places[i - 1] > REACH + 1:
            steps.append((GAP, 0.0))
        steps.append((role, weight))
    for role, weight in steps:
        added = weight
        for i, arcs in enumerate(TRANSDUCERS):
            if (arc := arcs.get((states[i], role))) is not None:
                states[i], step, more = arc
                factor *= step
                added += more
        total += factor * added
    return total


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word and stem hashes with their roles and weights, and the score of no finding."""

    keys: np.ndarray
    roles: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, places: np.ndarray, text_of: np.ndarray, clause: np.ndarray, roles: np.ndarray,
              weights: np.ndarray, n_texts: int) -> np.ndarray:
        """Score of each text, from its words with a role in text order."""
        logit = np.full(n_texts, self.prior)
        hot = np.unique(clause[(roles == INSULT) | (roles == THREAT)])
        at = np.searchsorted(clause, hot), np.searchsorted(clause, hot, "right")
        for a, b in zip(*at):
            logit[text_of[a]] += clause_score(places[a:b].tolist(), roles[a:b].tolist(),
                                              weights[a:b].tolist())
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _word_keys(texts: Texts):
    """Every word, with the hashes of its stems and of the whole word."""
    words = texts.words(_BREAKS)
    size = words.ends - words.starts
    sums = [(np.flatnonzero(size >= n), n) for n in STEM_BYTES]
    keys = [(np.arange(len(words)), mix(span_hashes(texts.data, words.starts, words.ends)) ^ WHOLE_WORD)]
    keys += [(at, mix(span_hashes(texts.data, words.starts[at], words.starts[at] + n))) for at, n in sums]
    return words, keys


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over ``text, toxic``: in how many toxic and in how many clean texts each stem occurs."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def rows() -> pa.RecordBatch:
        keys, inverse = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        bad = np.concatenate([b for _, b in held])
        held.clear()
        counts = [pa.array(np.bincount(inverse[of], minlength=len(keys)).astype(np.int64)) for of in (bad, ~bad)]
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *counts], names=["key", "t", "c"])

    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
        for texts in text_chunks(batch.column(0)):
            words, found = _word_keys(texts)
            text_of = np.repeat(np.arange(len(texts)), words.counts())
            new, of = distinct_per_text(np.concatenate([k for _, k in found]),
                                        np.concatenate([text_of[at] for at, _ in found]))
            held.append((new, toxic[texts.first:texts.first + len(texts)][of]))
            if sum(len(k) for k, _ in held) > FLUSH_STEMS:
                yield rows()
    if held:
        yield rows()


def _seeds() -> dict[int, tuple[int, float]]:
    found = {}
    for role, words in GRAMMAR.items():
        for word in words.split():
            data = np.frombuffer(word.encode(), np.uint8)
            key = mix(span_hashes(data, np.array([0]), np.array([len(data)]))) ^ WHOLE_WORD
            found[int(key[0])] = (ROLES.index(role), SEED_WEIGHT if role == "insult" else 0.0)
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 200_000) -> DataFrame:
    """``doc_id, text, toxic`` of the documents with a label of 0 or 1, of at most ``sample_rows`` labels.

    The labels are chosen by a hash of ``doc_id``.  Their number is bounded, so
    they go to the documents and no text is moved to reach its label.
    """
    sample = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.join(F.broadcast(sample), docs["doc_id"] == sample["doc_id"]) \
        .select(docs["doc_id"], docs["text"], sample["toxic"])


def fit_toxicity(labelled: DataFrame, min_bits: float = 40.0) -> ToxicityModel:
    """Learn insult stems from ``doc_id``, ``text`` and ``toxic`` (0 or 1) of all rows of ``labelled``.

    A stem is the first 4 to 9 bytes of a word, or the whole word.  It is kept
    when chance alone would put it into toxic texts this often with a
    probability under 2 ** -min_bits.  Without toxic texts only the built-in
    words remain.
    """
    rows = stored(labelled.select("doc_id", "text", "toxic"), "labelled-texts")
    # near copies of one toxic text say nothing more about its words
    toxic_rows = drop_near_duplicates(rows.where("toxic = 1"))
    texts = stored(rows.where("toxic = 0").unionAll(toxic_rows)
                   .select(F.lower("text").alias("text"), "toxic"), "toxicity-examples")
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    learned, weights = np.zeros(0, np.uint64), np.zeros(0)
    if toxic:
        counts = texts.select("text", "toxic").mapInArrow(_stem_counts, "key long, t long, c long") \
            .groupBy("key").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        share = toxic / (toxic + clean)
        t, c = F.col("t"), F.col("c")
        p = t / (t + c)
        clean_share = max(clean, 1) / (toxic + clean)
        bits = t * F.log2(p / share) + F.when(c > 0, c * (F.log2(1 - p) - math.log2(clean_share))).otherwise(0.0)
        weight = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
        kept = counts.where((t > 0) & (p > max(0.9, share)) & (bits >= min_bits) & (weight >= 2)) \
            .select("key", weight.alias("weight")).toArrow()
        learned, weights = kept.column("key").to_numpy().view(np.uint64), kept.column("weight").to_numpy()
    seeds = [(k, *v) for k, v in _seeds().items()]
    keys = np.concatenate([learned, np.array([k for k, *_ in seeds], np.uint64)])
    roles = np.concatenate([np.full(len(learned), INSULT), [role for _, role, _ in seeds]]).astype(np.int8)
    weights = np.concatenate([weights, [weight for *_, weight in seeds]])
    keys, first = np.unique(keys, return_index=True)      # what was learned goes before a built-in word
    prior = math.log((toxic + 1) / (clean + 9))
    return ToxicityModel(keys, roles[first], weights[first], min(prior, 0.0))


def _scores(model: ToxicityModel):
    """Arrow task: the toxicity score of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                words, found = _word_keys(texts)
                roles, weights = np.zeros(len(words), np.int8), np.zeros(len(words))
                for at, keys in found:      # longer stems later: the strongest finding counts
                    place = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
                    hit = np.flatnonzero(model.keys[place] == keys)
                    at, place = at[hit], place[hit]
                    better = (roles[at] == 0) | (model.weights[place] > weights[at])
                    roles[at[better]] = model.roles[place[better]]
                    weights[at[better]] = model.weights[place[better]]
                text_of = np.repeat(np.arange(len(texts)), words.counts())
                said = np.flatnonzero(roles)
                ends = np.cumsum(_CLAUSE_END[texts.data])
                clause = ends[words.starts[said]] + text_of[said]     # also ends with its text
                score = model.score(said, text_of[said], clause, roles[said], weights[said], len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(score)],
                    names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every whole text: higher means likelier toxic; null counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")) \
        .mapInArrow(_scores(model), "doc_id long, score double")
