"""Exact search for the vectors with the largest inner products, with M-trees.

An M-tree keeps vectors in pages.  Every page has a centre, a covering radius
and the distance of its centre from its parent's.  A best-first search visits
pages by the smallest distance that anything in them can have, and the stored
distances rule out most centres and vectors by the triangle inequality before
their own distance is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 256
QUERIES_AT_ONCE = 4096
_SLACK = 1e-6


@dataclass
class Page:
    """A node: rows of a leaf or child pages, with their distances from this page's centre."""

    centre: np.ndarray
    radius: float
    to_centre: np.ndarray
    rows: np.ndarray | None = None
    children: list["Page"] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - centre).sum(axis=1))


class MTree:
    """Integer vectors, indexed so that the nearest points have the largest inner products.

    One extra coordinate brings all vectors to the same norm; with a zero there
    for the query, distance falls exactly as the inner product rises.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = np.square(self.vectors).sum(axis=1)
        self.norm = float(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(self.norm - squares)])
        self.root = self._page(np.arange(len(ids)), self.points[0])

    def _page(self, rows: np.ndarray, centre: np.ndarray) -> Page:
        to_centre = _distances(self.points[rows], centre)
        page = Page(centre, float(to_centre.max()), to_centre)
        if len(rows) <= PAGE or page.radius == 0:
            page.rows = rows
            return page
        # centres spread over the page: every n-th row in order of distance
        picked = rows[np.argsort(to_centre, kind="stable")[:: max(1, len(rows) // min(64, len(rows) // PAGE + 2))]]
        centres = np.unique(self.points[picked], axis=0)
        nearest = (np.square(centres).sum(axis=1) - 2 * self.points[rows] @ centres.T).argmin(axis=1)
        if len(np.unique(nearest)) < 2:
            page.rows = rows
            return page
        page.children = [self._page(rows[nearest == i], centres[i]) for i in np.unique(nearest)]
        page.centres = np.array([c.centre for c in page.children])
        page.radii = np.array([c.radius for c in page.children])
        page.to_centre = _distances(page.centres, centre)
        return page

    def search(self, query: np.ndarray, query_id: int, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """Merge this tree's vectors into ``best``, the ``k`` first of ``(-score, id)``."""
        point = np.append(query, 0.0)
        base = float(query @ query) + self.norm

        def limit() -> float:       # distance beyond which nothing can enter the k best
            return np.sqrt(max(base + 2 * best[-1][0], 0.0)) + _SLACK if len(best) == k else np.inf

        start = float(_distances(self.root.centre[None], point)[0])
        heap = [(max(start - self.root.radius, 0.0), 0, start, self.root)]
        pushed = 0
        while heap and heap[0][0] <= limit():
            _, _, own, page = heapq.heappop(heap)
            bound = limit()
            apart = np.abs(own - page.to_centre)        # no entry is nearer than this
            if page.rows is None:
                near = np.flatnonzero(apart - page.radii <= bound)
                away = _distances(page.centres[near], point)
                for i, d in zip(near, away):
                    if (least := max(d - page.radii[i], 0.0)) <= bound:
                        pushed += 1
                        heapq.heappush(heap, (least, pushed, d, page.children[i]))
                continue
            rows = page.rows[apart <= bound]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                keep = scores >= -best[-1][0]
                rows, scores = rows[keep], scores[keep]
            rows, scores = (x[self.ids[rows] != query_id] for x in (rows, scores))
            if len(rows) > k:
                first = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[first], scores[first]
            if len(rows):
                best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores, self.ids[rows])])[:k]
        return best


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    if len(column):
        out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _search(ids: np.ndarray, queries: np.ndarray, k: int):
    """Arrow task: each query's best ``k`` vectors among those of the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in ids]
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = MTree(batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1]))
            best = [tree.search(q, int(i), b, k) for q, i, b in zip(queries, ids, best)]
        rows = [(int(i), v, -s) for i, b in zip(ids, best) for s, v in b]
        yield pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows], pa.int64()) for j in range(3)],
                                         names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds
    are searched against all rows with another id.  Components become
    ``floor(scale * x)`` first, so scores are whole numbers; of equal scores the
    smaller ``vec_id`` ranks first.  Vectors that are null or hold a null or
    non-finite component take no part; a shorter vector counts as ending in
    zeros.  Each Arrow batch of rows is one tree, and queries are sent out
    ``QUERIES_AT_ONCE`` at a time.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                           & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    queries = usable.where("is_query")
    n, dims = usable.agg(F.count_if("is_query"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-n * 5 // (QUERIES_AT_ONCE * 4)))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        ids = own.column(0).to_numpy()
        lists = own.column(1).combine_chunks() if own.num_rows else pa.array([], pa.list_(pa.float64()))
        part = usable.select("vec_id", "vector").mapInArrow(
            _search(ids, _matrix(lists, dims or 0), k), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
