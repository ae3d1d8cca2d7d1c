"""Iterative graph jobs over edge tables: reachability and cycles.

Both loops run a bounded number of Spark joins and cut the lineage of
each level with a reliable checkpoint, so a lost executor recomputes one
level, not the whole history. The driver only sees row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regforge.sources.tables import saved, stored


def ancestors(
    links: DataFrame,
    groups: Sequence[str],
    child: str,
    parent: str,
    ancestor_col: str = "ancestor",
    distance_col: str = "distance",
) -> DataFrame:
    """Every (child, ancestor) pair within each group, with the fewest links.

    Path doubling: the table holds every pair whose shortest chain has at most
    n links, at its shortest distance. A longer one starts with a shortest
    chain of exactly n links, so joining those with all known pairs extends the
    table to 2n. It takes about log2 of the deepest chain steps instead of one
    step per level, and ends when no pair is n links apart; cycles
    give finitely many pairs, so they end it too. Duplicate chains through
    different middles merge map-side before the shuffle.
    """
    g = list(groups)
    edges = links.select(*g, F.col(child).alias("_a"), F.col(parent).alias("_b")).distinct()
    known = edges.withColumn("_d", F.lit(1)).transform(saved)
    reach = 1
    while not (furthest := known.where(F.col("_d") == reach)).isEmpty():
        via = (
            furthest.alias("l")
            .join(
                known.alias("r"),
                [F.col(f"l.{k}") == F.col(f"r.{k}") for k in g] + [F.col("l._b") == F.col("r._a")],
            )
            .select(*[F.col(f"l.{k}") for k in g], F.col("l._a"), F.col("r._b"), (F.col("l._d") + F.col("r._d")).alias("_d"))
        )
        known = (
            known.unionByName(via).groupBy(*g, "_a", "_b").agg(F.min("_d").alias("_d")).transform(saved)
        )
        reach *= 2
    return known.select(
        *g,
        F.col("_a").alias(child),
        F.col("_b").alias(ancestor_col),
        F.col("_d").cast("int").alias(distance_col),
    )


def distances_to(links: DataFrame, marks: DataFrame, node: str, parent: str, mark: str) -> DataFrame:
    """The fewest links from each node to one that bears a mark: ``node``, ``mark``, ``distance``.

    ``marks`` names the marked nodes, which are at distance 0. The marks spread
    from all of them at once, each step to the nodes that link to the last ones,
    so only pairs of the result are ever formed. A pair that is known already is
    dropped, which also ends the loop on cycles.
    """
    edges = links.select(F.col(node), F.col(parent).alias("_parent")).distinct().transform(stored)
    levels = [marks.select(node, mark).distinct().transform(stored)]
    while not levels[-1].isEmpty():
        nearer = reduce(DataFrame.union, levels)
        last = levels[-1].withColumnRenamed(node, "_parent")
        further = edges.join(last, "_parent").select(node, mark).distinct()
        levels.append(further.join(nearer, [node, mark], "left_anti").transform(stored))
    return reduce(DataFrame.union, [level.withColumn("distance", F.lit(i)) for i, level in enumerate(levels)])


def cycle_members(parent_of: DataFrame, node: str, parent: str) -> DataFrame:
    """Nodes that lie on a cycle of a graph where each node has at most one parent.

    Pointer doubling: after step k each node points 2**k links ahead. The
    set of nodes pointed at only shrinks; it stops shrinking exactly when it
    is the set of cycle members (a node with a finite in-tree of height h
    drops out once 2**k > h). Takes about log2 of the deepest tree steps.
    """
    jump = parent_of.select(F.col(node).alias("_x"), F.col(parent).alias("_y")).transform(saved)
    targets = jump.select("_y").distinct().count()
    while True:
        nxt = (
            jump.alias("a")
            .join(jump.alias("b"), F.col("a._y") == F.col("b._x"))
            .select(F.col("a._x"), F.col("b._y"))
            .transform(saved)
        )
        n = nxt.select("_y").distinct().count()
        if n == targets:
            return jump.select(F.col("_y").alias(node)).distinct()
        jump, targets = nxt, n
