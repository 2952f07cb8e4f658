"""Nearest neighbours by inner product, as a join of vector blocks.

Vectors are quantised to int8 with one scale each. Queries and candidates meet in tiles, one
matrix product of int8 codes each. Its error has a bound from the two rounding residuals, so
only candidates whose upper bound reaches the k-th best lower bound are computed again, in
double precision on the original vectors. Tiles hand on k rows a query, which are merged. The
result is exact.

Vectors that are null, empty, zero, or hold null or non-finite components take no part, nor
do rows without an id. Vectors of unequal length never meet. Ties go to the smaller id;
repeated rows are candidates each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Queries and candidates of a tile, about.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16384
#: Candidates multiplied at once within a tile.
STRIP = 4096


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales, and the norms of what codes stand for and of what they leave out."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    stood = codes * scale[:, None]
    return codes, scale, np.linalg.norm(stood, axis=1), np.linalg.norm(vectors - stood, axis=1)


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query, ids, scores) with each query's ``k`` largest exact inner products in the tile."""
    q_codes, q_scale, q_norm, q_rest = _quantised(queries)
    kept: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in query_ids]
    floor = np.full(len(queries), -np.inf)
    for at in range(0, len(vectors), STRIP):
        part, names = vectors[at:at + STRIP], ids[at:at + STRIP]
        codes, scale, norm, rest = _quantised(part)
        # Sums of int8 products stay below 2**24 up to a thousand dimensions, so float32 holds them.
        kind = np.float32 if part.shape[1] <= 1000 else np.float64
        near = (q_codes.astype(kind) @ codes.astype(kind).T) * (q_scale[:, None] * scale)
        slack = (q_norm[:, None] * rest + q_rest[:, None] * (norm + rest)) * (1 + 1e-6) + 1e-6 * q_norm[:, None] * norm
        low = np.where(names == query_ids[:, None], -np.inf, near - slack)
        if len(part) >= k:
            floor = np.maximum(floor, np.partition(low, len(part) - k, axis=1)[:, len(part) - k])
        for row, close in enumerate(near + slack >= floor[:, None]):
            hits = np.flatnonzero(close & (names != query_ids[row]))
            # Summed alike for every row, so equal vectors tie exactly.
            scores = (part[hits] * queries[row]).sum(axis=1)
            order = np.lexsort((names[hits], -scores))[:k]
            kept[row].append((names[hits][order], scores[order]))
    for row, parts in enumerate(kept):
        names, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((names, -scores))[:k]
        yield query_ids[row], names[order], scores[order]


def _tile(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            for query, names, scores in best_in_tile(
                    np.stack(queries["vector"]).astype(float), queries["id"].to_numpy(),
                    np.stack(vectors["vector"]).astype(float), vectors["id"].to_numpy(), k):
                out.append(pd.DataFrame({"query_id": query, "id": names, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype(
            {"query_id": "int64", "id": "int64", "score": "float64"})
    return run


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``k`` largest inner products among other ids.

    ``is_query`` is a condition on ``id``. With fewer candidates, all of them are returned.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & _usable(F.col("vector"))))
    queries = rows.where(is_query)
    n, q = rows.count(), queries.count()
    tall, wide = max(1, math.ceil(q / QUERY_BLOCK)), max(1, math.ceil(n / CANDIDATE_BLOCK))
    deal = lambda parts, seed: F.pmod(F.xxhash64("id", F.monotonically_increasing_id(), F.lit(seed)), F.lit(parts)).cast("int")
    # Rows get their block before they are copied: all copies must carry the same one.
    left = (queries.select("*", F.size("vector").alias("size"), deal(tall, 1).alias("x"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(wide - 1))).alias("y")))
    right = (rows.select("*", F.size("vector").alias("size"), deal(wide, 2).alias("y"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(tall - 1))).alias("x")))
    best = left.groupBy("size", "x", "y").cogroup(right.groupBy("size", "x", "y")).applyInPandas(
        _tile(k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = nearest(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
