"""Text quality by supervised subword embeddings.

Hashed words, repeated words and character n-grams have learned vectors.  Their
average over a whole document, in which each of these kinds weighs the same,
goes through a softmax.  Training is stochastic gradient descent
in numpy on a bounded sample of labelled documents.  For scoring, the softmax of
two classes is linear in the average, so each vector shrinks to one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.text_arrays import Texts, mix, per_text, text_chunks

BUCKET_BITS = 17
LOOK_BACK = 8       # a word that repeats one of this many before it also counts as a repeat


def _features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features: bucket numbers, and where each text's begin."""
    words = texts.words()
    hashes = words.hashes()
    shift = np.uint64(64 - BUCKET_BITS)
    kinds = [(hashes >> shift, words.bounds)]
    text_of = np.repeat(np.arange(len(texts)), words.counts())
    repeats = np.zeros(len(hashes), np.uint64)
    for back in range(LOOK_BACK, 0, -1):
        same = (hashes[back:] == hashes[:-back]) & (text_of[back:] == text_of[:-back])
        repeats[back:][same] = back
    kinds.append((mix(repeats + np.uint64(1 << 40)) >> shift, words.bounds))
    padded = texts.padded()
    data = padded.data.astype(np.uint64)
    for size in (2, 3, 4):
        grams = np.zeros(max(len(data) - size + 1, 0), np.uint64)
        for j in range(size):
            grams = grams << np.uint64(8) | data[j:len(data) - size + 1 + j]
        # the last windows of a text see the first characters of the next one: leave them out
        starts = np.minimum(padded.offsets[:-1] - 1, len(grams))
        ends = np.maximum(padded.offsets[1:] - size + 1, starts)
        kinds.append((mix(grams + np.uint64(size << 48)) >> shift, (starts, ends)))
    return kinds


def _spans(bounds) -> tuple[np.ndarray, np.ndarray]:
    return bounds if isinstance(bounds, tuple) else (bounds[:-1], bounds[1:])


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket and a bias: the log-odds of good quality."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each text is of good quality."""
        logit, kinds = np.full(len(texts), self.bias), _features(texts)
        for buckets, bounds in kinds:
            starts, ends = _spans(bounds)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets.astype(np.int64)])])
            logit += (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1) / len(kinds)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over ``quality, text``: each text's buckets and their shares."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            kinds = _features(texts)
            rows = []
            for i in range(len(texts)):
                own = [b[_spans(at)[0][i]:_spans(at)[1][i]] for b, at in kinds]
                share = np.concatenate([np.full(len(b), 1 / max(len(b), 1) / len(kinds)) for b in own])
                buckets, inverse = np.unique(np.concatenate(own), return_inverse=True)
                rows.append((buckets.astype(np.int32),
                             np.bincount(inverse, share, len(buckets)).astype(np.float32)))
            ends = np.cumsum([0, *(len(b) for b, _ in rows)]).astype(np.int32)
            lists = lambda k: pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([r[k] for r in rows])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), lists(0), lists(1)],
                names=["quality", "buckets", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, dims: int = 8, epochs: int = 10,
                rate: float = 0.5, seed: int = 3) -> QualityModel:
    """Train on documents (``doc_id, text``) with a ``quality`` of 0 or 1 in ``labels``.

    At most ``sample_rows`` labels are used, chosen by a hash of ``doc_id``.
    Without labelled documents of both classes every text scores the share of
    good ones, or one half.
    """
    sample = labels.where("quality is not null").dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) \
        .select(F.col("doc_id").alias("label_doc"), F.col("quality").cast("int").alias("quality"))
    # the sample is bounded, so it goes to the documents
    rows = docs.join(F.broadcast(sample), docs["doc_id"] == sample["label_doc"]).select(sample["quality"], docs["text"])
    table = rows.mapInArrow(_averages, "quality int, buckets array<int>, shares array<float>").toArrow()
    labels = table.column("quality").to_numpy()
    n_good, n = int((labels == 1).sum()), len(labels)
    size = 1 << BUCKET_BITS
    prior = float(np.log((n_good + 1) / (n - n_good + 1)))
    if n_good in (0, n):
        return QualityModel(np.zeros(size), prior)
    flat = lambda name: table.column(name).combine_chunks()
    buckets, shares = flat("buckets"), flat("shares")
    at = buckets.offsets.to_numpy()
    buckets, shares = buckets.values.to_numpy(), shares.values.to_numpy()
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (size, dims))
    out = rng.uniform(-1 / dims, 1 / dims, (dims, 2))
    bias = np.array([0.0, prior])
    seen = np.full((size, 1), 1e-12)
    balance = np.where(labels == 1, n / (2 * n_good), n / (2 * (n - n_good)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(n):
            own, share = buckets[at[i]:at[i + 1]], shares[at[i]:at[i + 1], None]
            mean = (vectors[own] * share).sum(axis=0)
            odds = mean @ out + bias
            p = np.exp(odds - odds.max())
            p /= p.sum()
            p[labels[i]] -= 1
            p *= balance[i]
            # a bucket's share of a text is tiny: steps adapt to the gradients each bucket has seen
            change = share * (out @ p)
            seen[own] += np.square(change).sum(axis=1, keepdims=True)
            vectors[own] -= step * change / np.sqrt(seen[own])
            out -= 0.1 * step * np.outer(mean, p)
            bias -= 0.1 * step * p
    return QualityModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each whole text: higher means likelier good; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(t) for t in text_chunks(texts))]))

    return score(text.cast("string"))
