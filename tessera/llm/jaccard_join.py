"""N-gram Jaccard join: group documents linked by near-equal sets of word shingles.

Documents become sets of distinct word shingles; equal sets are one node, so exact copies
cost one row. A node with more shingles of its own than a similar pair can differ in has no
partner; a fixed part of the shingle domain is enough to tell for most. Of the others, those that
share a partition signature (``part_enum``) are candidates:

1. each signature's nodes are compared with one of them, its centre, by byte sketches;
2. each node is compared exactly with the least centre left, then with those centres that the links
   found so far have not joined to it; links contract the nodes into components;
3. where a signature still joins several components, sketches tell which of its nodes may have a link
   to another one; these are compared exactly, across components.

Near copies share many signatures but few centres. So in the last step all nodes that share a centre
meet at once, in blocks of bounded size, and two nodes that share several centres count for the least
one only. A node is handed on once for each centre, however large the group.

Near copies that a centre links thus cost about one exact comparison each, and still no
link between components is lost. Blocks hand on only links that join two components, fewer than
they have nodes. Features and nodes are 64-bit fingerprints.

Texts that are null, empty or without words have no shingles and link with nothing. Rows
without an id get a null component. Repeated rows are each answered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import broadcast_if_small
from tessera.llm.components import components
from tessera.llm.part_enum import difference, folded, signatures, sketch
from tessera.llm.scratch import Scratch
from tessera.llm.words import hash_words, mix, ngrams, slices
from tessera.sources.tables import read_table

#: Nodes of a centre that one task compares with as many others.
BLOCK = 512
#: Part of the shingle domain searched for shingles of one node alone, as a multiple of the
#: share of its shingles in which a node may differ from a similar one.
SEARCHED = 1.5


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, with each text's offset.

    A text of fewer words is one shingle; one without words has none.
    """
    found = hash_words(texts, lower=True)
    counts = np.diff(found.offsets)
    grams = ngrams(found.hashes, words)
    parts = []
    for first, count in zip(found.offsets[:-1].tolist(), counts.tolist(), strict=True):
        part = (grams[first:first + count - words + 1].copy() if count >= words
                else ngrams(found.hashes[first:first + count], count) if count else grams[:0])
        part.sort()
        parts.append(part)
    sizes = np.array([len(x) for x in parts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    features = np.concatenate([*parts, np.zeros(0, np.uint64)])
    new = np.ones(len(features), bool)
    new[1:] = features[1:] != features[:-1]
    new[offsets[:-1][sizes > 0]] = True
    return features[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def _nodes(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(features), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _sized(percent: int, words: int):
    """Each row's set size and node, and its shingles in the searched part of their domain."""
    limit = np.uint64(min(SEARCHED * (100 - percent) / 100, 1) * (2**64 - 2**11))

    def run(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                features, offsets = shingle_sets(texts, words)
                low = np.concatenate([[0], np.cumsum(features <= limit)])[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.array(np.diff(offsets)),
                     pa.array(_nodes(features, offsets)), _lists(features[features <= limit], low)],
                    ["id", "size", "node", "searched"])
    return run


def _featured(percent: int, words: int):
    def run(batches):
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                features, offsets = shingle_sets(texts, words)
                marks, owners = signatures(features, offsets, percent)
                marks = marks[np.argsort(owners, kind="stable")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))])
                drawn = [sketch(features[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(features, offsets)), pa.array(np.diff(offsets)), _lists(marks, ends),
                     _lists(features, offsets), pa.array(drawn, pa.binary())],
                    ["node", "size", "signatures", "features", "sketch"])
    return run


def _most_different(size, other, percent: int):
    return (size + other) * (100 - percent) // (100 + percent)


def _possible(percent: int):
    """Pairs whose sketches allow a link."""
    def run(batches):
        for batch in batches:
            most = _most_different(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(), percent)
            drawn = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), strict=True)
            apart = np.array([difference(*folded(pair))[0] for pair in drawn], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= most))
    return run


def _joining(part: np.ndarray, i: int, hits: np.ndarray) -> np.ndarray:
    """One of the later nodes ``hits`` for each component that node ``i`` is not yet joined to; joins them in ``part``."""
    labels, first = np.unique(part[hits], return_index=True)
    other = labels != part[i]
    part[np.isin(part, labels[other])] = part[i]
    return hits[first[other]]


def _sharing(lists: pa.ListArray, wanted: np.ndarray) -> np.ndarray:
    """Which of the lists hold one of the wanted values."""
    ends = np.concatenate([[0], np.cumsum(np.isin(lists.flatten().to_numpy(), wanted))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return ends[offsets[1:]] > ends[offsets[:-1]]


def _across(percent: int):
    """Nodes of a block with a possible link to another component, each once.

    Blocks come with every block of their centre in turn, first with themselves.
    """
    def run(batches):
        key = None
        for batch in batches:
            out = [np.zeros((3, 0), np.int64)]
            for centre, block, home, rows in zip(*map(batch.column, ("centre", "block", "own", "rows")), strict=True):
                fields, centre = rows.values, centre.as_py()
                size, node, component = (fields.field(x).to_numpy() for x in ("size", "node", "component"))
                sketches, centres = fields.field("sketch").to_pylist(), fields.field("centres")
                if key != (centre, block.as_py()):
                    key, own = (centre, block.as_py()), (size, node, component, sketches, centres)
                    waiting = np.full(len(node), home == block)  # no node at all may be in a block
                drawn = folded([*own[3], *sketches])
                mine, drawn = drawn[:len(waiting)], drawn[len(waiting):]
                found = np.zeros(len(waiting), bool)
                for i in np.flatnonzero(waiting):
                    others = np.flatnonzero(component != own[2][i])
                    near = others[difference(mine[i], drawn[others]) <= _most_different(size[others], own[0][i], percent)]
                    if len(near):
                        shared = own[4][i].values.to_numpy()
                        found[i] = not _sharing(centres.take(pa.array(near)), shared[shared < centre]).all()
                waiting &= ~found
                out.append(np.stack([np.full(found.sum(), centre), own[1][found], own[2][found]]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], ["centre", "node", "component"])
    return run


def _compared(percent: int):
    """Exact links between a block's nodes, as far as they join components."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        node, part = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
        sets = [np.asarray(x, np.int64).view(np.uint64) for x in rows["features"]]
        sizes = np.array([len(x) for x in sets])
        drawn = folded([sketch(x) for x in sets])
        links = []
        for i in range(len(node) - 1):
            others = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
            if not len(others):
                continue
            others = others[difference(drawn[i], drawn[others]) <= _most_different(sizes[others], sizes[i], percent)]
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in others], np.int64)
            hits = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
            links += [(node[i], node[j]) for j in (_joining(part, i, hits) if len(hits) else hits)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal each centre's nodes into ``blocks`` blocks; a node is in its ``own`` one."""
    sizes = rows.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return rows.join(sizes, "centre").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _paired(rows: DataFrame) -> DataFrame:
    """Let blocks meet: ``x`` and ``y`` name two of them; each pair of a centre's nodes meets."""
    return (rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"x": F.least("own", "with"), "y": F.greatest("own", "with")}))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs of nodes whose exact similarity reaches the threshold."""
    sets = sets.select("node", "features")
    both = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right"))))
    union = F.size("left") + F.size("right") - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * union).select("a", "b")


def near_copies(docs: DataFrame, id_col: str, text_col: str, percent: int = 80, words: int = 5) -> DataFrame:
    """``(id, size, component)`` for each row: its shingles, and the least id reachable by links.

    Two texts link when their shingle sets share at least ``percent`` of their union.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-copies")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sets = scratch.save(rows.mapInArrow(
        _sized(percent, words), f"id {id_type}, size long, node long, searched array<long>"), "sets")
    filled = sets.where("id is not null and size > 0")
    alone = (filled.select("node", F.explode("searched").alias("feature"))
             .groupBy("feature").agg(F.min("node").alias("node"), F.max("node").alias("last"))
             .where("node = last").groupBy("node").agg(F.count("*").alias("alone")))

    # One document of each node that may have partners.
    one = scratch.save(
        filled.groupBy("node").agg(F.min("id").alias("id"), F.max("size").alias("size")).join(alone, "node", "left")
        .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("size")).select("id"), "one")
    features = scratch.save(
        rows.join(broadcast_if_small(one), "id", "left_semi").select("text")
        .mapInArrow(_featured(percent, words),
                    "node long, size long, signatures array<long>, features array<long>, sketch binary")
        .dropDuplicates(["node"]), "features")

    marks = features.select("node", F.explode("signatures").alias("signature"))
    shared = (marks.groupBy("signature").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
              .where("centre < last").drop("last"))
    members = scratch.save(marks.join(shared, "signature").distinct(), "members")
    drawn = features.select("node", "size", "sketch")
    stars = members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    near = scratch.save(
        stars.join(drawn.toDF("a", "size_a", "sketch_a"), "a").join(drawn.toDF("b", "size_b", "sketch_b"), "b")
        .mapInArrow(_possible(percent), "a long, b long"), "near")
    first = scratch.save(_linked(near.groupBy("b").agg(F.min("a").alias("a")), features, percent), "first")
    joined = components(first, scratch, "joined")
    others = (near.join(joined.toDF("a", "part_a"), "a", "left").join(joined.toDF("b", "part_b"), "b", "left")
              .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b"))
    links = scratch.save(first.unionByName(_linked(others, features, percent)), "links")
    parts = components(links, scratch, "parts")

    # A centre has been compared with all nodes of its signatures; the others have yet to meet.
    placed = scratch.save(
        members.where("node != centre").join(parts, "node", "left")
        .select("signature", "centre", "node", F.coalesce("component", "node").alias("component")), "placed")
    scratch.drop("members")
    split = (placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("signature"))
    apart = scratch.save(placed.join(split, "signature").groupBy("node").agg(
        F.min("component").alias("component"), F.collect_set("centre").alias("centres")), "apart")
    met = apart.withColumn("centre", F.explode("centres"))
    blocks = (_blocks(met).join(drawn, "node").groupBy("centre", "own", "blocks")
              .agg(F.collect_list(F.struct("node", "component", "size", "sketch", "centres")).alias("rows")))
    meetings = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).repartition("centre", "block")
                .sortWithinPartitions("centre", "block", F.col("own") != F.col("block")))
    possible = scratch.save(
        meetings.mapInArrow(_across(percent), "centre long, node long, component long"), "possible")
    more = scratch.save(
        _paired(_blocks(possible).join(features.select("node", "features"), "node"))
        .select("centre", "x", "y", "node", "component", "features")
        .groupBy("centre", "x", "y").applyInPandas(_compared(percent), "a long, b long"), "more")
    whole = components(links.unionByName(more), scratch, "whole")
    scratch.drop("one", "features", "near", "first", "links", "placed", "apart", "possible", "more")

    labelled = (sets.select("id", "size", F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.col("node")).alias("node"))
                .join(whole, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component"))
    least = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("component"))
    return labelled.join(least, "label", "left").select("id", "size", F.coalesce("component", "id").alias("component"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles, at least nine tenths in common."""
    return near_copies(read_table(spark, folder, "documents"), "doc_id", "text", percent=90, words=3).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
