"""Language identification with bit-sliced Bloom filters over character n-grams.

Every filter slot holds one bit per language, so one lookup of an n-gram
returns the set of all languages that have it; each 64 languages have slots of
their own.  A text's language is the one
whose bit is set for the largest share of its n-grams, once the share expected
from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.storage import stored
from pennant.llm.text_arrays import Texts, mix, per_text, text_chunks

GRAM_BYTES = 4
PROBES = 3
MASK_BITS = 64
UNDETERMINED = "und"

# ASCII characters that are not letters count as spaces.
_LETTERS_ONLY = np.arange(256, dtype=np.uint8)
_LETTERS_ONLY[[i for i in range(128) if not chr(i).isalpha()]] = 0x20


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text with a space on both sides, and where each text's begin."""
    padded = texts.padded()
    data = _LETTERS_ONLY[padded.data].astype(np.uint32)
    grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:] \
        if len(data) >= GRAM_BYTES else np.zeros(0, np.uint32)
    # a window that begins in a text's last three bytes would reach into the next text
    starts, ends = padded.offsets[:-1] - 1, padded.offsets[1:] - GRAM_BYTES + 1
    inside = np.zeros(len(data) + 1, np.int8)
    long = ends > starts
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long], -1)
    keep = np.cumsum(inside[:len(grams)]).astype(bool)
    keep &= (grams != 0x20202020)
    before = np.concatenate([[0], np.cumsum(keep)])
    return grams[keep], before[np.minimum(np.append(starts, len(grams)), len(grams))]


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` holds a bitmask per slot for each 64 ``languages``; ``false_share`` is per language."""

    languages: list[str]
    slots: list[np.ndarray]
    false_share: np.ndarray

    @staticmethod
    def of(grams: dict[str, np.ndarray], fallback_order: list[str]) -> "LanguageFilters":
        """Filters over each language's n-grams; of equal languages the first in order wins."""
        filters, filled = [], []
        for first in range(0, len(fallback_order), MASK_BITS):
            own = [grams.get(name, np.zeros(0, np.uint32)) for name in fallback_order[first:first + MASK_BITS]]
            # only a language's own n-grams fill its bits, so the largest one decides
            slots = np.zeros(1 << max(12, int(np.ceil(np.log2(64 * max(map(len, own)) + 1)))), np.uint64)
            for i, found in enumerate(own):
                for spot in _spots(found, len(slots)):
                    slots[spot] |= np.uint64(1 << i)
            filters.append(slots)
            filled += [np.mean(slots >> np.uint64(i) & np.uint64(1)) for i in range(len(own))]
        return LanguageFilters(fallback_order, filters, np.array(filled, float) ** PROBES)

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language number, and the share of its n-grams that speaks for it."""
        grams, bounds = _grams(texts)
        n = np.maximum(np.diff(bounds), 1)
        best, most = np.zeros(len(texts), np.int64), np.full(len(texts), -1.0)
        for group, slots in enumerate(self.slots):
            masks = np.full(len(grams), ~np.uint64(0))
            for spot in _spots(grams, len(slots)):
                masks &= slots[spot]
            first = group * MASK_BITS
            for i, false in enumerate(self.false_share[first:first + MASK_BITS]):
                share = per_text(np.add, (masks >> np.uint64(i) & np.uint64(1)).astype(np.int64), bounds, 0) / n
                share = np.clip((share - false) / (1 - false), 0, 1)
                better = share > most
                best[better], most[better] = first + i, share[better]
        return best, most


def _spots(grams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    h = mix(grams.astype(np.uint64))
    for i in range(PROBES):
        yield (h >> np.uint64(20 * i) & np.uint64(n_slots - 1)).astype(np.int64)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over ``lang, text``: how often each n-gram occurs per language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for texts in text_chunks(batch.column(1)):
            grams, bounds = _grams(texts)
            of = np.repeat(np.arange(len(texts)), np.diff(bounds))
            here = langs[texts.first:texts.first + len(texts)]
            for lang in set(here):
                found, n = np.unique(grams[(here == lang)[of]], return_counts=True)
                old = counts.get(lang, (np.zeros(0, np.uint32), np.zeros(0, np.int64)))
                keys, inverse = np.unique(np.concatenate([old[0], found]), return_inverse=True)
                counts[lang] = keys, np.bincount(inverse, np.concatenate([old[1], n]),
                                                 len(keys)).astype(np.int64)
    for lang, (keys, n) in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)],
            names=["lang", "gram", "n"])


def fit_language(labelled: DataFrame, min_share: float = 5e-5) -> LanguageFilters:
    """Learn filters from the whole texts of all rows of ``labelled`` with a ``lang``.

    An n-gram belongs to a language if it makes up at least ``min_share`` of the
    language's n-grams, so a filter never holds more than ``1 / min_share`` of
    them.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", F.lower("text").alias("text"))
    counts = rows.mapInArrow(_gram_counts, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language-grams")
    sums = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    order = [r["lang"] for r in sorted(sums.collect(), key=lambda r: (-r["all"], r["lang"]))]
    kept = counts.join(sums, "lang").where(F.col("n") >= min_share * F.col("all")) \
        .groupBy("lang").agg(F.collect_list("gram").alias("grams")).toArrow()
    grams = {lang.as_py(): found.values.to_numpy().astype(np.uint32)
             for lang, found in zip(kept.column("lang"), kept.column("grams"))}
    return LanguageFilters.of(grams, order)


def _predictions(model: LanguageFilters):
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worded = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for texts in text_chunks(batch.column(1)):
                known = worded[texts.first:texts.first + len(texts)] & bool(model.languages)
                best, score = model.predict(texts) if model.languages else (0, np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                     pa.array(np.where(known, score, 0.0))],
                    names=["doc_id", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    A text that is null or has no letter is ``und`` with a score of 0, and so is
    every text if no language was learned.  Of languages with equal evidence the
    one with the most training text wins.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded")) \
        .mapInArrow(_predictions(model), "doc_id long, lang_pred string, score double")
