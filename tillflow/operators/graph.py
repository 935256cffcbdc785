"""Connected components of an edge list, by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node
near it; a small-star step does so for the smaller neighbours. Together they keep
the components and turn each into a star around its smallest node, in a number
of rounds that grows with the logarithm of a component's size, not with the length
of its chains. Each round is a grouped minimum (combined map-side) and a join,
and is checkpointed to the shared checkpoint folder so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, size): component is the smallest node id of its component."""
    a, b = F.col(src), F.col(dst)
    stars = edges.filter(a.isNotNull() & b.isNotNull() & (a != b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    before = None
    while (now := tuple(stars.agg(*mark).first())) != before:
        before = now
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
    sizes = stars.groupBy("b").agg((F.count(F.lit(1)) + 1).alias("size"))
    members = stars.unionByName(sizes.select(F.col("b").alias("a"), "b"))
    return members.join(sizes, "b").select(F.col("a").alias("node"), F.col("b").alias("component"), "size")
