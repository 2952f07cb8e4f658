"""Quality classifier by co-training: a text view and a metadata view teach each other.

One logistic model sees the text alone (which words occur, and how its characters and words are
made up), the other the metadata alone (language, source, length). Over a few rounds each labels
the rows it is surest of for the other one. Rows kept out of this calibrate and weigh both views,
and the combined model scores every whole document.

Training uses bounded samples, ``labelled`` and ``unlabelled`` rows at most, about. Null or
empty texts have no words and are judged by what is left. A class that no labelled row has is
never predicted. Repeated rows are each answered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import hash_words, mix, slices
from tessera.sources.tables import read_table

BITS = 17
ROUNDS, SURE, EPOCHS, BATCH = 3, 0.97, 12, 128
#: Bytes of the word beginnings that are features, which inflected words share.
BEGINNINGS = (4, 5)
#: A feature of fewer sampled rows is left out.
LEAST_ROWS = 4


class Rows(NamedTuple):
    """Hashed features that hold for each row, from its offset on."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.offsets)[rows]
        ends = np.cumsum(sizes)
        picked = np.repeat(self.offsets[rows] - (ends - sizes), sizes) + np.arange(sizes.sum())
        return Rows(self.features[picked], np.concatenate([[0], ends]))

    def score(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.features], dtype=float)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]] + weights[-1]


def text_view(texts: pa.Array) -> Rows:
    """Words and word beginnings that occur, and binned shares of capitals, marks, digits,
    repeated and long words."""
    words = hash_words(texts, lower=True)
    count = len(texts)
    owner = np.repeat(np.arange(count), np.diff(words.offsets))
    raw = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([0, *map(len, raw)])
    found = [words.hashes]
    begin = np.zeros(len(owner), np.uint64)
    for i in range(max(BEGINNINGS)):
        place = np.minimum(words.starts + i, words.ends - 1)
        begin = begin * np.uint64(257) + (data[place] | 32) * (words.starts + i < words.ends)
        if i + 1 in BEGINNINGS:
            found.append(mix(begin + np.uint64(i)))
    keys = np.unique(np.concatenate([(owner << BITS) | (f >> np.uint64(64 - BITS)).astype(np.int64) for f in found]))
    rows = keys >> BITS
    total = np.maximum(np.diff(words.offsets), 1)
    kind = np.zeros(256, np.int64)
    kind[65:91], kind[48:58] = 1, 2
    kind[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
    shape = kind[data]
    shares = [np.bincount(rows, minlength=count) / total, np.diff(ends) / total / 20]
    for k in (1, 2, 3):
        run = np.concatenate([[0], np.cumsum(shape == k)])
        shares.append((run[ends[1:]] - run[ends[:-1]]) / np.maximum(np.diff(ends), 1))
    bins = [mix(np.minimum(s * 40, 40).astype(np.uint64) + np.uint64(1000 * (i + 1))) >> np.uint64(64 - BITS)
            for i, s in enumerate(shares)]
    features = np.concatenate([keys & ((1 << BITS) - 1), *(b.astype(np.int64) for b in bins)])
    rows = np.concatenate([rows, *([np.arange(count)] * len(bins))])
    order = np.argsort(rows, kind="stable")
    return Rows(features[order], np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=count))]))


def metadata_view(columns: list[list]) -> Rows:
    """The value of each metadata column, numbers by their order of magnitude."""
    found = []
    for i, column in enumerate(columns):
        names = [f"{i}:{round(np.log2(abs(v) + 1)) if isinstance(v, int | float) else v}" for v in column]
        hashes = hash_words(pa.array([n.replace(" ", "_") for n in names], pa.string())).hashes
        found.append((hashes[:len(names)] >> np.uint64(64 - BITS)).astype(np.int64))
    stacked = np.stack(found, axis=1)
    return Rows(stacked.ravel(), np.arange(len(stacked) + 1) * len(columns))


def fit(rows: Rows, targets: np.ndarray) -> np.ndarray:
    """Logistic weights by adaptive gradient steps; the last one is the constant."""
    common = np.bincount(rows.features, minlength=1 << BITS) >= LEAST_ROWS
    weights, seen = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-6)
    draw = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for part in np.array_split(draw.permutation(len(targets)), max(1, len(targets) // BATCH)):
            batch = rows.take(part)
            error = sigmoid(batch.score(weights)) - targets[part]
            slope = np.bincount(batch.features, np.repeat(error, np.diff(batch.offsets)), 1 << BITS) * common
            hit = np.append(np.flatnonzero(slope), len(weights) - 1)
            slope = np.append(slope[hit[:-1]], error.sum()) / len(part) + 1e-5 * weights[hit]
            seen[hit] += slope ** 2
            weights[hit] -= 0.1 * slope / np.sqrt(seen[hit])
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Classifier(NamedTuple):
    """Weights of both views, and how their scores combine."""

    text: np.ndarray
    metadata: np.ndarray
    mixed: np.ndarray

    def predict(self, text: Rows, metadata: Rows) -> np.ndarray:
        return sigmoid(text.score(self.text) * self.mixed[0] + metadata.score(self.metadata) * self.mixed[1] + self.mixed[2])


def _combined(first: np.ndarray, second: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Calibrate two scores into one probability, by Newton steps of a small logistic model."""
    scale = np.array([max(1.0, first.std()), max(1.0, second.std()), 1.0])
    x = np.stack([first, second, np.ones(len(first))], axis=1) / scale
    prior, pull = np.array([1.0, 0.0, 0.0]), np.array([0.5, 0.5, 0.01])

    def loss(m):
        return np.logaddexp(0, np.where(targets == 1, -1, 1) * (x @ m)).sum() + pull @ (m - prior) ** 2 / 2

    mixed = prior
    for _ in range(30):
        p = sigmoid(x @ mixed)
        slope = x.T @ (p - targets) + pull * (mixed - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        while np.abs(step).max() > 1e-9 and loss(mixed - step) > loss(mixed):
            step = step / 2
        mixed = mixed - step
    return mixed / scale


def co_train(text: Rows, metadata: Rows, targets: np.ndarray) -> Classifier:
    """Train both views on 0/1 targets, with -1 for unlabelled rows."""
    known = np.flatnonzero(targets >= 0)
    kept, start = known[::5], np.setdiff1d(known, known[::5])
    views = (text, metadata)
    pools = [{int(i): int(targets[i]) for i in start} for _ in views]
    open_rows = np.flatnonzero(targets < 0)
    for turn in range(ROUNDS):
        weights = [fit(view.take(np.array(list(pool))), np.array(list(pool.values()), float))
                   for view, pool in zip(views, pools, strict=True)]
        if turn == ROUNDS - 1 or not len(open_rows):
            break
        for own, other in ((0, 1), (1, 0)):
            p = sigmoid(views[own].take(open_rows).score(weights[own]))
            for label, sure in ((1, p), (0, 1 - p)):
                best = np.argsort(-sure, kind="stable")[:max(1, len(start) // 10)]
                pools[other].update({int(open_rows[i]): label for i in best if sure[i] >= SURE})
    mixed = _combined(text.take(kept).score(weights[0]), metadata.take(kept).score(weights[1]), targets[kept])
    return Classifier(*weights, mixed)


def _view_rows(batches):
    for batch in batches:
        for at, part in slices(batch.column("text")):
            view = text_view(part)
            lists = pa.ListArray.from_arrays(pa.array(view.offsets.astype(np.int32)), pa.array(view.features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [lists, *(batch.column(i).slice(at, len(part)) for i in range(1, batch.num_columns))],
                ["words", *batch.schema.names[1:]])


def train(docs: DataFrame, id_col: str, text_col: str, metadata: list[str], labels: DataFrame, targets: list[str],
          labelled: int = 8000, unlabelled: int = 4000) -> dict[str, Classifier]:
    """One classifier for each 0/1 column of ``labels`` that has both values."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)])
    known = labels.select(F.col(id_col).alias("id"), *[F.col(t).cast("int").alias(f"t{i}") for i, t in enumerate(targets)]).dropDuplicates(["id"])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 24)) / float(1 << 24)
    parts = [(known, "inner", min(1.0, labelled / max(1, known.count()))), (known, "left_anti", min(1.0, unlabelled / max(1, rows.count())))]
    sampled = [rows.where(place < share).join(side.where(place < share), "id", how) for side, how, share in parts]
    shape = [f"m{i} {rows.schema[f'm{i}'].dataType.simpleString()}" for i in range(len(metadata))]
    columns = ["text", *[f"m{i}" for i in range(len(metadata))], *[f"t{i}" for i in range(len(targets))]]
    both = sampled[0].select(columns).unionByName(sampled[1], allowMissingColumns=True).select(columns)
    found = both.mapInArrow(_view_rows, ", ".join(["words array<int>", *shape, *[f"t{i} int" for i in range(len(targets))]])).toArrow()
    if not found.num_rows:
        return {}
    words = found["words"].combine_chunks()
    text = Rows(words.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]))
    about = metadata_view([found[f"m{i}"].to_pylist() for i in range(len(metadata))])
    out = {}
    for i, target in enumerate(targets):
        values = found[f"t{i}"].fill_null(-1).to_numpy()
        if {0, 1} <= set(values.tolist()):
            out[target] = co_train(text, about, values)
    return out


def _scored(models: dict[str, Classifier], targets: list[str]):
    def run(batches):
        for batch in batches:
            for at, part in slices(batch.column("text")):
                text = text_view(part)
                about = metadata_view([batch.column(i).slice(at, len(part)).to_pylist() for i in range(2, batch.num_columns)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(part)),
                     *(pa.array(models[t].predict(text, about)) if t in models else pa.nulls(len(part), pa.float64()) for t in targets)],
                    ["id", *targets])
    return run


def score(docs: DataFrame, id_col: str, text_col: str, metadata: list[str], models: dict[str, Classifier], targets: list[str]) -> DataFrame:
    """``id`` and the probability of each target, for every row; null without a model."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)]
                       ).mapInArrow(_scored(models, targets), ", ".join([f"id {id_type}", *[f"{t} double" for t in targets]]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good and how likely toxic; those to keep are good and not toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    metadata, targets = ["lang", "source", "n_chars"], ["quality", "toxic"]
    models = train(docs, "doc_id", "text", metadata, labels, targets)
    keep = (F.coalesce("quality", F.lit(1.0)) >= 0.5) & (F.coalesce("toxic", F.lit(0.0)) < 0.5)
    return score(docs, "doc_id", "text", metadata, models, targets).select(
        F.col("id").alias("doc_id"), "quality", "toxic", keep.alias("keep"))
