"""Language identification with averaged hashed subword embeddings and a linear softmax.

Every run of three bytes of a text, in lower case, hashes to a row of an embedding table. The
rows' mean goes through a linear layer to one score a language. Both are trained together by
stochastic gradient descent. Since mean and layer are linear, prediction adds up one small
precomputed table, so whole texts of any length take one pass.

A temperature fitted on rows kept out of the training turns scores into probabilities, and the
least one that a rightly placed row of these had is the bar for acceptance.

Training uses a bounded sample of labelled rows, ``per_label`` for each language. Texts that are
null or have no letter are ``und`` with score 0 and not accepted. Repeated rows are each answered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.sources.tables import read_table

BUCKETS, SIZE = 1 << 13, 16
EPOCHS, BATCH, RATE = 60, 64, 0.5
#: Texts of the calibration that are scored together.
CALIBRATED = 1024
#: Languages learned at most, the most frequent first.
LABELS = 400
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class LanguageModel(NamedTuple):
    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    bar: float


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte runs of each text, which a space pads, and each text's first one."""
    padded = [b" " + (t or "").encode() + b"  " for t in texts]
    data = _LOWER[np.frombuffer(b"".join(padded), np.uint8)]
    found = ((data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D)))
    found = (found * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 13)
    return found, np.cumsum([0, *map(len, padded[:-1])])


def _counted(batches):
    for batch in batches:
        for at, part in slices(batch.column("text")):
            found, starts = subwords(part.to_pylist())
            ends = [*starts[1:], len(found)]
            counts = [np.bincount(found[a:b], minlength=BUCKETS) for a, b in zip(starts, ends, strict=True)]
            buckets = [np.flatnonzero(x) for x in counts]
            shares = [(x[own] / x.sum()).astype(np.float32).tobytes() for x, own in zip(counts, buckets, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(at, len(part)), pa.array([x.astype(np.int16).tobytes() for x in buckets], pa.binary()),
                 pa.array(shares, pa.binary())], ["label", "buckets", "shares"])


class SubwordShares:
    """Each text's share of every subword bucket. Only buckets that a text has are held, a small part of all."""

    def __init__(self, buckets: list[bytes], shares: list[bytes]):
        self.texts = list(zip(buckets, shares, strict=True))

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        """Full rows of the chosen texts."""
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for row, text in zip(out, rows.tolist(), strict=True):
            buckets, shares = self.texts[text]
            row[np.frombuffer(buckets, np.int16)] = np.frombuffer(shares, np.float32)
        return out


def fit(shares: SubwordShares, targets: np.ndarray, labels: list[str]) -> LanguageModel:
    """Train on the subword shares of texts; every fifth text calibrates."""
    draw = np.random.default_rng(0)
    order = draw.permutation(len(shares))
    kept, train = order[::5], np.setdiff1d(order, order[::5])
    embed = draw.normal(0, 1, (BUCKETS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for rows in np.array_split(draw.permutation(train), max(1, len(train) // BATCH)):
            own = shares[rows]
            mean = own @ embed
            error = softmax(mean @ layer + bias)
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= max(1, len(rows))
            back = error @ layer.T
            layer -= rate * 20 * (mean.T @ error)
            bias -= rate * error.sum(axis=0)
            embed -= rate * 200 * (own.T @ back)
    table = embed @ layer
    raw = np.concatenate([shares[rows] @ table for rows in np.array_split(kept, len(kept) // CALIBRATED + 1)]) + bias
    heats = np.geomspace(0.25, 16, 25)
    own = np.arange(len(kept)), targets[kept]
    losses = [-np.log(softmax(raw / t)[own] + 1e-12).sum() for t in heats]
    heat = float(heats[int(np.argmin(losses))])
    sure = softmax(raw / heat)
    right = sure[own][sure.argmax(axis=1) == targets[kept]]
    return LanguageModel(labels, table / heat, bias / heat, min(0.5, float(right.min())) if len(right) else 0.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(docs: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = 500) -> LanguageModel | None:
    """Fit a model on about ``per_label`` rows of each language, chosen by their id's hash.

    Without labelled rows there is no model.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(LABELS).collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, per_label / count).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    found = chosen.select("label", "text").mapInArrow(_counted, "label string, buckets binary, shares binary").toArrow()
    if not found.num_rows:
        return None
    labels = sorted(set(found["label"].to_pylist()))
    shares = SubwordShares(found["buckets"].to_pylist(), found["shares"].to_pylist())
    return fit(shares, np.searchsorted(labels, found["label"].to_pylist()), labels)


def _judged(model: LanguageModel | None):
    def run(batches):
        for batch in batches:
            for at, part in slices(batch.column("text"), 2 << 20):
                rows = len(part)
                letters = batch.column("letters").slice(at, rows).to_numpy(zero_copy_only=False).astype(bool)
                names, best = np.full(rows, UNKNOWN, object), np.zeros(rows)
                if model and letters.any():
                    found, starts = subwords(part.to_pylist())
                    counts = np.diff([*starts, len(found)])
                    sums = np.add.reduceat(model.table[found], starts, axis=0, dtype=np.float64)
                    sure = softmax(sums / counts[:, None] + model.bias)
                    names[letters] = np.array(model.labels, object)[sure.argmax(axis=1)][letters]
                    best[letters] = np.minimum(sure.max(axis=1)[letters], 1.0)
                accepted = letters & (best >= model.bar) if model else np.zeros(rows, bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, rows), pa.array(names, pa.string()), pa.array(best), pa.array(accepted)],
                    ["id", "language", "score", "accepted"])
    return run


def identify(docs: DataFrame, id_col: str, text_col: str, model: LanguageModel | None) -> DataFrame:
    """``(id, language, score, accepted)`` of each whole text; without a model all are ``und``."""
    text = F.col(text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")
                       ).mapInArrow(_judged(model), f"id {id_type}, language string, score double, accepted boolean")


def held_out(id_col: Column, parts: int = 4) -> Column:
    """Whether a row is kept out of training: one part in ``parts``, by checksum of its id."""
    return F.crc32(id_col.cast("string")) % parts == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is kept out of training."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    return identify(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "accepted")
