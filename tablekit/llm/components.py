"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import shared_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` (bigint), where
    ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both shrink
    paths by about half, so the number of steps grows with the logarithm of
    the longest path. Each step aggregates before it shuffles and joins by
    node, where adaptive execution splits nodes with very many neighbours.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))

    def tidy(links: DataFrame) -> DataFrame:
        return links.where("a != b").distinct()

    links = tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    links, seen = shared_checkpoint(links), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(both.join(smallest(both), "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("root").alias("b")))
        roots = smallest(large)
        small = tidy(large.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                     .union(roots.select("a", F.col("root").alias("b"))))
        links = shared_checkpoint(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
