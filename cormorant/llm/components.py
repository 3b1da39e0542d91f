"""Connected components of an edge list, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cormorant.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Edges point from large to small."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has a single edge, to a node that has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leaves"), F.lit(0).alias("enters")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("leaves"), F.lit(1).alias("enters"))
    )
    nodes = ends.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.max("enters").alias("enters"))
    return nodes.where((F.col("leaves") > 1) | ((F.col("leaves") == 1) & (F.col("enters") == 1))).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Node and smallest node of its component, for every node with an edge (columns a and b) except the smallest.

    The number of rounds grows with the logarithm of the components' size; each round is checkpointed.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    while not _settled(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
