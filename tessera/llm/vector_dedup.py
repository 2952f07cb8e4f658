"""Near-duplicate vectors: link those of one label that are almost parallel, and group them by links.

Equal vectors become one node. The nodes of a label are dealt into shards at random, and each
shard gets a hierarchical small-world graph (``small_world``), stored as rows. Every node then
queries every shard; of two shards, one asks the other, as links hold both ways. Beams double until
an audit passes: a part of the queries, and some of the shard's own vectors turned away to the
least similarity, must find the links that a full comparison finds. Every link found is
verified in double precision. A pair of shards hands on link counts and one edge for each node
and group, never pairs, and the groups are united over all shards.

Rows whose vector is null, empty, zero, or has null or non-finite components link with nothing, nor do
those without a label or id; vectors of unequal length never link. Repeated rows are vectors each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import broadcast_if_small
from tessera.llm.components import components
from tessera.llm.scratch import Scratch
from tessera.llm.small_world import SmallWorld
from tessera.sources.tables import read_table

#: Nodes of a shard, and queries that search it together.
SHARD, TOGETHER = 8192, 1024
#: First beam, queries and shard vectors that an audit takes of each, and the share of links it must find.
BEAM, AUDITED, RECALL = 16, 128, 0.99
#: Beyond the rounding of scores in single precision.
SLACK = 1e-4


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme components would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _indexed(nodes: pd.DataFrame) -> pd.DataFrame:
    """A shard's graph as rows: each node's place, its links, and its links in each upper layer."""
    nodes = nodes.sort_values("order", ignore_index=True)
    graph = SmallWorld.build(_unit(nodes["vector"]).astype(np.float32))
    nodes["place"] = np.arange(len(nodes), dtype=np.int32)
    nodes["links"] = [[x[i].tolist() for x in graph.layers if i < len(x)] for i in range(len(nodes))]
    return nodes.drop(columns="order")


def _graph(shard: pd.DataFrame, unit: np.ndarray) -> SmallWorld:
    """The graph that ``_indexed`` stored; a node is in the lowest layers."""
    depth = np.array([len(x) for x in shard["links"]])
    layers = [np.stack([np.asarray(x[level - depth[0]], np.int32) for x in shard["links"][depth >= depth[0] - level]])
              for level in range(depth[0])]
    return SmallWorld(unit.astype(np.float32), layers)


def _beam(graph: SmallWorld, queries: np.ndarray, least: float) -> int:
    """The first beam that finds the links of some queries and of some displaced vectors."""
    size = len(graph.unit)
    own = graph.unit[np.linspace(0, size - 1, min(AUDITED, size)).astype(int)]
    away = np.random.default_rng(size).standard_normal(own.shape).astype(np.float32)
    away -= (away * own).sum(axis=1, keepdims=True) * own
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    turned = least + SLACK
    asked = np.concatenate([queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)],
                            turned * own + np.sqrt(max(1 - turned**2, 0)) * away]).astype(np.float32)
    links = asked @ graph.unit.T >= least
    links = links[links.any(axis=1)]
    asked = asked[(asked @ graph.unit.T >= least).any(axis=1)]
    beam = min(BEAM, size)
    while len(asked) and beam < size:
        found = graph.within(asked, least, beam) & links
        if (found.sum(axis=1) / links.sum(axis=1)).mean() >= RECALL:
            break
        beam = min(2 * beam, size)
    return beam


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group of rows and columns that links join, one of its columns with all its rows, then with its columns."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    other = np.ascontiguousarray(linked.T)
    by_row, by_column = np.full(len(rows), -1), np.full(len(columns), -1)
    for first in np.flatnonzero(columns).tolist():
        wave = np.array([first]) if by_column[first] < 0 else np.zeros(0, int)
        while len(wave):
            by_column[wave] = first
            reached = np.flatnonzero(other[wave].any(axis=0) & (by_row < 0))
            by_row[reached] = first
            wave = np.flatnonzero(linked[reached].any(axis=0) & (by_column < 0))
    return by_row, by_column


def _searched(least: float):
    def run(key, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        """Counts of links, and one edge for each node that has any, between two shards or within one."""
        if not len(queries) or not len(shard):
            return pd.DataFrame({"node": [], "n": [], "other": []}).astype("int64")
        within = key[-1] == key[-2]
        shard = shard.sort_values("place", ignore_index=True)
        queries = shard if within else queries
        unit = _unit(shard["vector"])
        asking = unit if within else _unit(queries["vector"])
        graph = _graph(shard, unit)
        beam = _beam(graph, asking.astype(np.float32), least - SLACK)
        linked = np.zeros((len(asking), len(unit)), bool)
        for at in range(0, len(asking), TOGETHER):
            part = graph.within(asking[at:at + TOGETHER].astype(np.float32), least - SLACK, beam)
            for row in np.flatnonzero(part.any(axis=1)).tolist():
                hits = np.flatnonzero(part[row])
                linked[at + row, hits[unit[hits] @ asking[at + row] >= least]] = True
        names, asked = shard["node"].to_numpy(), queries["node"].to_numpy()
        copies, asked_copies = shard["copies"].to_numpy(), queries["copies"].to_numpy()
        if within:
            linked |= linked.T
            np.fill_diagonal(linked, True)
        by_row, by_column = _groups(linked)
        out = [pd.DataFrame({"node": asked, "n": linked @ copies - within, "other": names[by_row]})[by_row >= 0]]
        if not within:
            out.append(pd.DataFrame({"node": names, "n": asked_copies @ linked, "other": names[by_column]})[by_column >= 0])
        return pd.concat(out)
    return run


def similar_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, least: float = 0.93) -> DataFrame:
    """``(id, n_links, component)`` for each row.

    ``n_links`` counts the other vectors of the label whose cosine is ``least`` or more, ``component`` is
    the least id reachable by links. Rows that repeat an id count as one where links are followed.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    exact = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 becomes 0.0
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), exact.alias("vector"))
    taken = F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    rows = rows.withColumn("mark", F.when(taken, F.xxhash64("label", "vector")))
    nodes = scratch.save(
        rows.where("mark is not null").groupBy("mark")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
             F.any_value("vector").alias("vector")).withColumn("size", F.size("vector")), "nodes")
    many = scratch.save(nodes.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
                        .where("shards > 1"), "many")
    dealt = (nodes.join(broadcast_if_small(many), ["label", "size"], "left").fillna(1, "shards")
             .withColumn("order", F.xxhash64("mark", F.lit(1)))
             .withColumn("shard", F.pmod(F.xxhash64("mark", F.lit(2)), F.col("shards")).cast("int")))
    kind = dealt.schema["label"].dataType.simpleString()
    graphs = scratch.save(
        dealt.select("label", "size", "shards", "shard", "node", "copies", "vector", "order")
        .groupBy("label", "size", "shard").applyInPandas(
            _indexed, f"label {kind}, size int, shards int, shard int, node long, copies long, vector array<double>, "
                      "place int, links array<array<int>>"), "graphs")
    # Shard x asks shard y for all x <= y; within one shard, its graph asks itself.
    asking = (graphs.select(F.col("label").alias("of"), F.col("size").alias("long"), F.col("shard").alias("x"), "shards",
                            "node", "copies", "vector", "place")
              .withColumn("y", F.explode(F.sequence(F.col("x"), F.col("shards") - 1)))
              .where("x < y or place = 0"))
    asked = graphs.withColumn("x", F.explode(F.sequence(F.lit(0), F.col("shard"))))
    found = scratch.save(
        asking.groupBy("of", "long", "x", "y").cogroup(asked.groupBy("label", "size", "x", "shard"))
        .applyInPandas(_searched(least), "node long, n long, other long"), "found")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")), scratch, "groups")
    counts = scratch.save(
        found.groupBy("node").agg(F.sum("n").alias("n_links")).join(groups, "node", "left")
        .select("node", "n_links", F.coalesce("component", "node").alias("component")), "counts")
    linked = nodes.select("mark", "node").join(counts, "node").drop("node")
    scratch.drop("many", "graphs", "found")
    return (rows.select("id", "mark").join(linked, "mark", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their near duplicates of equal label: how many, whose group, and whether to keep them."""
    found = similar_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
