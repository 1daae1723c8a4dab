"""Connected components of large graphs as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwright.session import durable


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that it reaches.

    Every round replaces links by links to smaller neighbours, first seen from
    the larger and then from the smaller side, until each node hangs on its root.
    The number of rounds grows with the logarithm of the longest chain.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.join(low, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return (moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())

    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        edges = durable(star(star(edges, True), False))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
