"""Near-duplicate documents: banded MinHash candidates, screened by odd sketches, confirmed on full sets.

A document is the set of its distinct word shingles.  Its MinHash samples
choose the buckets it is compared in.  Documents that share a bucket get more
samples, folded into a bitmap by parity, their odd sketch: the number of bits in
which two sketches differ tells how many samples differ, most exactly where
sets are nearly equal.
Only pairs that the sketches let through have their full sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.text_arrays import distinct_per_text, mix, per_text, text_chunks
from pennant.operators.components import connected_components
from pennant.storage import stored

SKETCH_SAMPLES = 512
SKETCH_LONGS = 64           # 4096 parity bits
SHARED_SHINGLES = 1_000_000     # so many of the commonest shingles are known as common


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as near, and how candidates are found.

    With 24 bands of 3 samples, a pair at a similarity of 0.75 shares no band
    with a probability of 2 in a million; closer pairs are missed less often.
    """

    width: int = 5
    percent: int = 75
    bands: int = 24
    rows: int = 3
    seed: int = 11

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def sketch_limit(self) -> int:
        """Most differing sketch bits of a pair that is still compared in full.

        Each sample differs with probability 1 - s and then flips two bits, some
        of which another flip undoes.  Four standard deviations above the
        expected number of differing samples leave out 3 in 100,000 links of
        exactly the least similarity, and practically none above it.
        """
        differ, bits = 1 - self.percent / 100, SKETCH_LONGS * 64
        most = SKETCH_SAMPLES * differ + 4 * (SKETCH_SAMPLES * differ * (1 - differ)) ** 0.5
        return int(bits / 2 * (1 - (1 - 2 / bits) ** (2 * most))) + 10


def _sets(texts, width: int):
    lowered = texts.lowered()
    hashes, text_of = lowered.words().shingles(width)
    hashes, text_of = distinct_per_text(hashes, text_of)
    return hashes, np.searchsorted(text_of, np.arange(len(texts) + 1))


def _sample_keys(n: int, seed: int) -> np.ndarray:
    """Two odd numbers per MinHash function."""
    return np.random.default_rng(seed).integers(1, 1 << 63, (n, 2), dtype=np.uint64) | np.uint64(1)


def _lists(rows: np.ndarray) -> pa.Array:
    """A matrix of hashes as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                                    pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _odd_sketches(hashes: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Per set, the parity of how many MinHash samples fall on each bit."""
    rows = np.arange(len(bounds) - 1)
    sketch = np.zeros((len(rows), SKETCH_LONGS), np.uint64)
    for j, (a, b) in enumerate(keys):
        spot = mix(per_text(np.minimum, (hashes ^ a) * b, bounds, 0) + np.uint64(j)) % np.uint64(SKETCH_LONGS * 64)
        sketch[rows, (spot >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (spot & np.uint64(63))
    return sketch


def _signatures(plan: NearDuplicates):
    """Arrow task: each document's set size, set key and band keys."""
    keys = _sample_keys(plan.samples, plan.seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                hashes, bounds = _sets(texts, plan.width)
                n = np.diff(bounds)
                lows = np.stack([per_text(np.minimum, (hashes ^ a) * b, bounds, 0) for a, b in keys],
                                axis=1) if len(hashes) else np.zeros((len(texts), plan.samples), np.uint64)
                bands = np.zeros((len(texts), plan.bands), np.uint64)
                for j in range(plan.rows):
                    bands = mix(bands + lows[:, j::plan.rows])
                key = [per_text(np.add, mix(hashes + np.uint64(salt)), bounds, 0) for salt in (1, 2)]
                longs = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64).ravel())
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n.astype(np.int64)), longs(key[0]), longs(key[1]), _lists(bands)],
                    names=["doc_id", "n_shingles", "key1", "key2", "bands"])

    return run


def _shingle_sets(plan: NearDuplicates):
    """Arrow task: each document's distinct shingle hashes, their number and its odd sketch."""
    keys = _sample_keys(SKETCH_SAMPLES, plan.seed + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                hashes, bounds = _sets(texts, plan.width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                              pa.array(hashes.view(np.int64))),
                     pa.array(np.diff(bounds)), _lists(_odd_sketches(hashes, bounds, keys))],
                    names=["id", "shingles", "n", "sketch"])

    return run


def _differing(left: str, right: str) -> Column:
    """Number of bits in which two sketches differ."""
    return sum((F.bit_count(F.get(left, i).bitwiseXOR(F.get(right, i))) for i in range(SKETCH_LONGS)), F.lit(0))


def _screened(pairs: DataFrame, sets: DataFrame, plan: NearDuplicates) -> DataFrame:
    """The pairs ``(a, b)`` that sizes and sketches allow."""
    left, right = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
                   for x in "ab")
    return pairs.join(left, "a").join(right, "b") \
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * plan.percent) \
        .where(_differing("s_a", "s_b") <= plan.sketch_limit).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, plan: NearDuplicates) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    return stored(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(common * 100 >= (F.size("x") + F.size("y") - common) * plan.percent)
        .select("a", "b"), "confirmed-links")


def _prefixes(common: np.ndarray, times: np.ndarray, percent: int):
    """Arrow task: the shingles of which similar sets must share one.

    Sets are ordered by how common their shingles are, then by hash.  Of two
    similar enough sets, each has a shingle of the other among its first ones,
    as many as it may lack and one more.  ``left`` is how much of the set is not
    before the shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, sizes, left = [], [], [], []
            for id_, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = shingles.values.to_numpy()
                place = np.minimum(np.searchsorted(common, own), max(len(common) - 1, 0))
                known = np.where(common[place] == own, times[place], 0) if len(common) else np.zeros(len(own))
                size = len(own)
                own = own[np.lexsort((own, known))][:size + 1 - -(-size * percent // 100)]
                sizes.append(np.full(len(own), size))
                left.append(size - np.arange(len(own)))
                ids.append(np.full(len(own), id_))
                keys.append(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (ids, keys, sizes, left)],
                names=["id", "bucket", "n", "left"])

    return run


def _pairs_between_groups(left: DataFrame, sets: DataFrame, plan: NearDuplicates) -> DataFrame:
    """Pairs ``(a, b)`` of different groups among ``left`` (``id, part``) that may be similar.

    Shingles that many of the sets share, such as those of a common passage, come
    last in the order, so they bring no pair together unless there is little else.
    """
    sets = sets.join(left, "id", "left_semi").select("id", "shingles")
    common = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")) \
        .where("n > 4").orderBy(F.desc("n"), "shingle").limit(SHARED_SHINGLES).toArrow().sort_by("shingle")
    rare = sets.mapInArrow(_prefixes(common.column(0).to_numpy(), common.column(1).to_numpy(), plan.percent),
                           "id long, bucket long, n long, left long").join(left, "id")
    sizes = rare.groupBy("bucket", "part").agg(F.count("*").alias("size"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("size", "part"))["part"].alias("main"), F.count("*").alias("parts")) \
        .where("parts > 1")
    rare = stored(rare.join(main.drop("parts"), "bucket"), "rare-shingles")
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("id", "part", "n", "left")]
    # what two sets share from their first common shingle on must be enough for the similarity
    enough = F.least("left_a", "left_b") * (100 + plan.percent) >= (F.col("n_a") + F.col("n_b")) * plan.percent
    return rare.where("part <> main").select("bucket", *side("a")).join(rare.select("bucket", *side("b")), "bucket") \
        .where((F.col("part_a") != F.col("part_b")) & enough) \
        .select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()


def _pairs_with_hubs(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each member ``a`` of a bucket with the bucket's hub ``b``.

    The hub is the member that meets most others, counted over all its buckets,
    and of several such the one with most exact copies.  Among near copies of one
    text that is the text itself or the copy nearest to it, which is nearer to the
    others than they are to each other, and the hub of nearly all their buckets.
    """
    met = shared.groupBy("id").agg(F.sum("size").alias("met")) \
        .join(classes.select(F.col("class_id").alias("id"), "copies"), "id")
    hubs = stored(shared.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "copies", "id"))["id"].alias("hub")),
                  "bucket-hubs")
    return shared.join(hubs, "bucket").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def _groups_apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """``id, part`` of the members of buckets that hold several groups."""
    members = shared.join(found, "id", "left").select("bucket", "id", F.coalesce("component_id", "id").alias("part"))
    split = stored(members.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                   .where("low < high").select("bucket"), "split-buckets")
    return stored(members.join(split, "bucket").select("id", "part").distinct(), "groups-apart")


def near_duplicate_groups(docs: DataFrame, plan: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  Two documents are linked when the intersection of their sets of
    distinct ``width``-word shingles is at least ``percent`` % of the union.
    ``component_id`` is the smallest ``doc_id`` reachable over links; ``kept``
    marks that document.  A document with fewer words than ``width`` has one
    shingle, all its words; one without text or words has none and stands
    alone.  Rows that repeat a ``doc_id`` each get a row of their own.

    Documents with equal sets form one class, which one member stands for.
    Each class is then compared with the hub of every bucket it is in.  Near
    copies of one text mostly share one hub, so a group of any size gives few
    comparisons per member and soon is one.  Members of buckets that still hold
    several groups are compared wherever they share one of the shingles that
    similar sets must share; of those that have such a shingle, the ones outside
    its largest group meet all others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures(plan), "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"),
                    "signatures")
    key = ["n_shingles", "key1", "key2"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "set-classes")
    heads = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    buckets = heads.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    crowded = buckets.groupBy("bucket").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("size")) \
        .where("low < high").select("bucket", "size")
    shared = stored(buckets.join(crowded, "bucket").distinct(), "shared-buckets")
    near = stored(shared.select("id").distinct(), "near-ids")
    sets = stored(texts.join(near, texts.doc_id == near.id, "left_semi").mapInArrow(
        _shingle_sets(plan), "id long, shingles array<long>, n long, sketch array<long>"), "shingle-sets")

    near_hubs = _confirmed(_screened(_pairs_with_hubs(shared, classes), sets, plan), sets, plan)
    found = connected_components(near_hubs)
    rest = _pairs_between_groups(_groups_apart(shared, found), sets, plan)
    last = _confirmed(_screened(rest, sets, plan), sets, plan)

    found = connected_components(found.unionAll(last).toDF("a", "b"))
    groups = classes.join(found, classes.class_id == found.id, "left") \
        .select(*key, F.coalesce("component_id", "class_id").alias("component_id"))
    return signed.select("doc_id", *key).join(groups, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, plan: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``docs`` with one document of each near-duplicate group left, the one with the smallest id."""
    dropped = stored(near_duplicate_groups(docs, plan).where("not kept").select("doc_id"), "dropped-ids")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
