"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regforge.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the ends of links ``a``, ``b``.

    Alternates two steps until no link changes: each node sends its larger
    neighbours to the smallest one, then its smaller neighbours. That turns
    every component into a star in few rounds, whatever its shape. Only minima
    are gathered per node, so a node with many links is no large group.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().transform(stored)
    seen = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node's smaller neighbours and itself go to the smallest of them.
        edges = larger.distinct().transform(stored)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct().transform(stored)
        now = _state(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        seen = now


def _state(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.expr("bit_xor(xxhash64(a, b))"), F.lit(0))).first())
