"""Substring deduplication: remove long word passages that an earlier document has too.

Repeated windows are found level by level. Half-length windows come first; only documents
where some of these repeat are looked at again, with windows of twice the length that are
made of repeated ones, until the wanted length is reached or no candidate survives.

At the first level a document does not list all its windows: each full-length window is
stood for by its smallest half-length one, and equal windows choose the same. Whole copies
of an earlier document go at once, without comparing windows. Windows are compared by
64-bit fingerprints.

Null texts have no words. Documents shorter than a window are kept whole. Rows without an
id are kept whole and remove nothing. Repeated rows are each answered; they do not remove
each other, since only a smaller id does.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.words import hash_words, mix, ngrams, slices
from tessera.sources.tables import read_table

#: The first level's windows have more than half this many words, and no more than it.
FIRST_LEVEL = 25


def levels(length: int) -> list[int]:
    """Window lengths from the first level up to ``length``, each at most twice the one before."""
    found = [length]
    while found[0] > FIRST_LEVEL:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _lists(owners: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=count))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _marked(short: int, length: int):
    """Each document's word count, fingerprint, and the short windows that stand for its long ones."""
    def run(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                words = hash_words(texts)
                counts = np.diff(words.offsets)
                owner = np.repeat(np.arange(len(texts)), counts)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                    mix(words.hashes + np.arange(len(owner)).astype(np.uint64) - words.offsets[owner].astype(np.uint64)),
                    dtype=np.uint64)])
                whole = mix(sums[words.offsets[1:]] - sums[words.offsets[:-1]] + counts.astype(np.uint64))
                chosen, chooser = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                if len(owner) >= length:
                    least = _window_min(ngrams(words.hashes, short), length - short + 1)
                    inside = owner[:len(least)] == owner[length - 1:]
                    least, first = least[inside], owner[:len(inside)][inside]
                    new = np.ones(len(least), bool)
                    new[1:] = (least[1:] != least[:-1]) | (first[1:] != first[:-1])
                    chosen, chooser = least[new], first[new]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.array(counts), pa.array(whole.view(np.int64)),
                     _lists(chooser, chosen, len(texts))], ["id", "n_words", "whole", "windows"])
    return run


def _extended(short: int, length: int, sampled: bool):
    """Windows of ``length`` words that consist of repeated shorter ones, once a document."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                words = hash_words(batch.column("text").slice(row, 1)).hashes
                if len(words) < length:
                    continue
                repeated = batch.column("windows")[row].values.to_numpy().view(np.uint64)
                part = ngrams(words, short)
                if sampled:
                    alive = np.isin(_window_min(part, length - short + 1), repeated)
                else:
                    part = np.isin(part, repeated)
                    alive = part[:len(words) - length + 1] & part[length - short:]
                found = np.unique(ngrams(words, length)[alive]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.full(len(found), row))), pa.array(found)], ["id", "window"])
    return run


def _cut(length: int, texts: bool):
    """Remove the words under repeated windows. Without windows, the text is kept whole or,
    for a copy of an earlier document, removed whole."""
    def run(batches):
        for batch in batches:
            for at, part in slices(batch.column("text")):
                out = []
                for row, text in enumerate(part.to_pylist(), at):
                    words = (text or "").encode().split()
                    count = len(words)
                    repeated = batch.column("windows")[row]
                    if batch.column("copy")[row].as_py() and count >= length:
                        words = []
                    elif repeated.is_valid and count >= length:
                        hits = np.isin(ngrams(hash_words(part.slice(row - at, 1)).hashes, length),
                                       repeated.values.to_numpy().view(np.uint64))
                        edge = np.zeros(count + 1, np.int64)
                        edge[:len(hits)] += hits
                        edge[length:length + len(hits)] -= hits[:count + 1 - length]
                        words = [w for w, covered in zip(words, np.cumsum(edge[:count]).tolist(), strict=True) if not covered]
                    kept = b" ".join(words)
                    out.append((count, count - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if texts else None))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(part)),
                     *(pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True))],
                    ["id", "n_words", "n_removed", "kept_sha256", "kept"])
    return run


def _earlier(windows: DataFrame) -> DataFrame:
    """The windows that more than one document has, with the smallest id."""
    return (windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .where("first < last").select("window", "first"))


def drop_repeats(docs: DataFrame, id_col: str, text_col: str, length: int = 50, texts: bool = True) -> DataFrame:
    """``(id, n_words, n_removed, kept_sha256, kept)`` for each row.

    Removes every word covered by a window of ``length`` words that also starts in a
    document with a smaller id. ``kept`` has the other words, joined by single spaces; with
    ``texts=False`` it is null and only its digest is carried.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    result = f"id {id_type}, n_words long, n_removed long, kept_sha256 string, kept string"
    sizes = levels(length) if length > FIRST_LEVEL else [length, length]

    marked = scratch.save(rows.mapInArrow(
        _marked(sizes[0], sizes[1]), f"id {id_type}, n_words long, whole long, windows array<long>"), "marked")
    long = marked.where(F.col("id").isNotNull() & (F.col("n_words") >= length))
    firsts = long.groupBy("whole").agg(F.min("id").alias("first"))
    placed = long.select("id", "whole").join(firsts, "whole").select("id", (F.col("id") > F.col("first")).alias("copy"))
    copies = placed.where("copy").select("id").distinct()
    windows = (long.join(copies, "id", "left_anti").select("id", F.explode("windows").alias("window")))
    hits = (windows.join(_earlier(windows), "window").groupBy("id").agg(F.collect_set("window").alias("windows")))

    # One pass over all texts: those without a candidate are done, the others go on.
    known = hits.select("id", "windows", F.lit(False).alias("copy")).unionByName(
        copies.select("id", F.lit(None).cast("array<long>").alias("windows"), F.lit(True).alias("copy")))
    joined = rows.join(known, "id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    staged = scratch.save(joined.mapInArrow(
        _staged(length, texts), f"{result}, text string, windows array<long>"), "staged")
    scratch.drop("marked")
    alive = staged.where("windows is not null").select("id", "text", "windows")

    for number, (short, size) in enumerate(zip(sizes, sizes[1:], strict=False)):
        windows = scratch.save(alive.mapInArrow(
            _extended(short, size, sampled=number == 0), f"id {id_type}, window long"), f"windows-{size}")
        repeated = windows.join(_earlier(windows), "window")
        if size == length:
            repeated = repeated.where("first < id")
        found = repeated.groupBy("id").agg(F.collect_set("window").alias("windows"))
        alive = alive.drop("windows").join(found, "id", "left" if size == length else "inner")
    # Documents that dropped out at a level in between have no repeated window: kept whole.
    ended = staged.where("windows is not null").select("id", "text").join(
        alive.select("id", "windows"), "id", "left") if len(sizes) > 2 else alive
    cut = ended.withColumn("copy", F.lit(False)).mapInArrow(_cut(length, texts), result)
    return staged.where("windows is null").select(cut.columns).unionByName(cut)


def _staged(length: int, texts: bool):
    """Answer the rows that need no windows; pass the text of the others on."""
    cut = _cut(length, texts)

    def run(batches):
        for batch in batches:
            waiting = batch.column("windows").is_valid()
            done = batch.filter(pc.invert(waiting))
            for part in cut([done]):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.list_(pa.int64()))],
                    [*part.schema.names, "text", "windows"])
            rest = batch.filter(waiting)
            yield pa.RecordBatch.from_arrays(
                [rest.column("id"), *(pa.nulls(len(rest), t) for t in (pa.int64(), pa.int64(), pa.string(), pa.string())),
                 rest.column("text"), rest.column("windows")],
                ["id", "n_words", "n_removed", "kept_sha256", "kept", "text", "windows"])
    return run


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document when passages of 50 words that an earlier one has are removed."""
    found = drop_repeats(read_table(spark, folder, "documents"), "doc_id", "text", length=50, texts=False)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
