"""Connected components of a large undirected graph, by alternating star contractions.

Each step rewires edges to the smallest neighbour seen, first over all neighbours, then
over smaller ones, until every component is a star around its smallest node. Edge counts
never grow, and a step is one aggregation and one join, whatever the components' sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (larger ones, or all smaller ones) to its least neighbour."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    linked = edges.join(least, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (linked.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour at most, and none if it has larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the smallest node names it.

    The smallest node itself is not listed when it is its component's name. Self loops are
    ignored, repeated edges count once, and an empty edge table gives an empty result.
    """
    current = scratch.save(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), f"{name}-0")
    step = 0
    while not _are_stars(current):
        step += 1
        current = scratch.save(_star(_star(current, large=True), large=False), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
