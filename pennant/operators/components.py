"""Connected components of a link table, by joins that never gather a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.storage import stored


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _least(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node itself, to the smallest of them."""
    low = _least(links)
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is either a centre or tied to one centre only."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .unionAll(links.select("b", F.lit(0), F.lit(1)))
    knots = ends.groupBy("id").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1")
    return knots.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every node but the components' own smallest ones.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self links do
    not matter.  Each round turns all neighbourhoods into stars around their
    smallest nodes, until only separate stars are left.  No link gives an empty
    table.  A result can be passed in again among later links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = stored(_small_star(_large_star(links)), "component-links")
        if _settled(links):
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
