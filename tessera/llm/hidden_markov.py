"""Language-model scores from a hidden Markov model over all words of a corpus.

Latent states emit word classes: each frequent word is a class, and other words share one by
their last letters. A class emits its words by their counts in the corpus. Baum-Welch sums the
expected counts of every partition's texts, and a scaled forward recursion gives the exact
likelihood of each whole text.

Word counts, classes and expected counts cover all training texts. A small sample only finds the
starting point. Training cuts texts into runs of ``RUN`` tokens, scoring never does. The
frequent words' table has at most ``TABLE`` rows; counts of all others are joined.

Null and empty texts have one token, their end. Without training texts, nothing is known and all
words are equally likely. Repeated rows are each answered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.words import hash_words, mix, slices
from tessera.sources.tables import read_table

#: Words whose counts every task holds, and those that are a class of their own.
TABLE, OWN = 1 << 18, 1 << 11
ENDINGS = 1 << 10
STATES, STEPS, SAMPLE_STEPS, SAMPLE_ROWS = 8, 2, 30, 400
RUN = 512
SLICE = 12 << 20
#: The token after the last word.
END = np.uint64(0x0E0D)


class Tokens(NamedTuple):
    """Words of texts, each text followed by its end, with the class of each word's ending."""

    words: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


class Counts(NamedTuple):
    """Frequent words in order with their counts and classes, and sums over all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    tokens: int
    distinct: int


def tokenize(texts: pa.Array) -> Tokens:
    found = hash_words(texts, lower=True)
    rows = len(texts)
    data = np.frombuffer(b"".join((t or "").encode() for t in texts.to_pylist()) + b" ", np.uint8)
    last, before = data[found.ends - 1].astype(np.uint64), data[np.maximum(found.ends - 2, found.starts)].astype(np.uint64)
    endings = (mix((last | np.uint64(32)) * np.uint64(257) + (before | np.uint64(32))) >> np.uint64(54)).astype(np.int64)
    offsets = found.offsets + np.arange(rows + 1)
    words, kinds = np.full(offsets[-1], END), np.zeros(offsets[-1], np.int64)
    inner = np.ones(offsets[-1], bool)
    inner[offsets[1:] - 1] = False
    words[inner], kinds[inner] = found.hashes, endings
    return Tokens(words, kinds, offsets)


def classes_of(tokens: Tokens, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class, and its row in the frequent words or -1."""
    row = np.minimum(np.searchsorted(counts.words, tokens.words), len(counts.words) - 1)
    row[counts.words[row] != tokens.words] = -1
    return np.where((row >= 0) & (counts.classes[row] >= 0), counts.classes[row], OWN + tokens.endings), row


def likelihoods(model: Model, seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log probability of each class sequence, by the forward recursion."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    total, first = np.zeros(len(sizes)), offsets[order]
    state = None
    for t, n in enumerate(live.tolist()):
        state = (model.start if t == 0 else state[:n] @ model.moves) * model.emits[seen[first[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


def expected(model: Model, seen: np.ndarray, offsets: np.ndarray, opening: np.ndarray) -> Model:
    """Expected starts, moves and emissions over all sequences; only ``opening`` ones count as starts."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left").tolist()
    first = offsets[order]
    ahead, scales = [], []
    for t, n in enumerate(live):
        state = (model.start if t == 0 else ahead[-1][:n] @ model.moves) * model.emits[seen[first[:n] + t]]
        scales.append(state.sum(axis=1)[:, None])
        ahead.append(state / scales[-1])
    moves = np.zeros_like(model.moves)
    weights = np.empty((len(seen), len(model.start)))
    back = np.ones((0, len(model.start)))
    for t in range(len(live) - 1, -1, -1):
        n = live[t]
        back = np.concatenate([back, np.ones((n - len(back), back.shape[1]))])
        weights[first[:n] + t] = ahead[t] * back
        if t:
            come = model.emits[seen[first[:n] + t]] * back / scales[t]
            moves += ahead[t - 1][:n].T @ come
            back = come @ model.moves.T
    emits = np.stack([np.bincount(seen, weights[:, k], len(model.emits)) for k in range(weights.shape[1])], axis=1)
    start = weights[offsets[:-1][opening]].sum(axis=0)
    return Model(start, moves * model.moves, emits)


def normalised(counts: Model) -> Model:
    """The most likely model given expected counts, smoothed so that nothing is impossible."""
    start, moves, emits = counts.start + 0.1, counts.moves + 0.1, counts.emits + 0.01
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of runs of at most ``RUN`` tokens, and which of them open a text."""
    starts = np.concatenate([*(np.arange(a, b, RUN) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)), offsets[-1:]])
    return starts, np.isin(starts[:-1], offsets[:-1])


def _counted(batches):
    for batch in batches:
        for _, part in slices(batch.column("text"), SLICE):
            tokens = tokenize(part)
            words, first, counts = np.unique(tokens.words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(tokens.endings[first].astype(np.int32)), pa.array(counts)], ["word", "ending", "n"])


def _gathered(model: Model, counts: Counts):
    def run(batches):
        total = None
        for batch in batches:
            for _, part in slices(batch.column("text"), SLICE):
                tokens = tokenize(part)
                found = expected(model, classes_of(tokens, counts)[0], *_runs(tokens.offsets))
                total = found if total is None else Model(*(a + b for a, b in zip(total, found, strict=True)))
        if total is not None:
            flat = np.concatenate([x.ravel() for x in total])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "n"])
    return run


def _scored(model: Model, counts: Counts):
    def run(batches):
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, part in slices(batch.column("text"), SLICE):
                tokens = tokenize(part)
                seen, row = classes_of(tokens, counts)
                owner = np.repeat(np.arange(len(part)), np.diff(tokens.offsets))
                known = np.where(row >= 0, counts.counts[row], 0)
                logs = np.log10(known + 1.0)
                shared = seen >= OWN
                sums = lambda x: np.bincount(owner, x, len(part))
                rare = row < 0
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(part)))]).astype(np.int32)
                columns = {
                    "id": batch.column("id").slice(at, len(part)), "row": pa.array(number + np.arange(len(part))),
                    "n_tokens": pa.array(np.diff(tokens.offsets)), "n_known": pa.array(sums(known > 0).astype(np.int64)),
                    "counted": pa.array(sums(logs)),
                    "model": pa.array(likelihoods(model, seen, tokens.offsets) / np.log(10)
                                      + sums(np.where(shared, logs - counts.weights[seen], 0.0))),
                    "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.words[rare].view(np.int64))),
                }
                number += len(part)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def _counts(words: DataFrame) -> Counts:
    """Sums over all words, and a table of the frequent ones that is bounded whatever the corpus."""
    histogram = sorted((r["n"], r["count"]) for r in words.groupBy("n").count().collect())
    tokens, distinct = sum(n * c for n, c in histogram), sum(c for _, c in histogram)
    least, held = 1 << 62, 0
    for n, c in reversed(histogram):
        if held + c > TABLE:
            break
        least, held = n, held + c
    top = words.where((F.col("n") >= least) | (F.col("word") == int(END))).toArrow()
    keys, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    if END not in keys:
        keys, n = np.append(keys, END), np.append(n, 0)
    rank = np.lexsort((keys, -n, keys != END))
    classes = np.full(len(keys), -1)
    classes[rank[:OWN]] = np.arange(min(OWN, len(keys)))
    order = np.argsort(keys)
    own = [int(k) for k in keys.view(np.int64)[rank[:OWN]]]
    mass = words.where(~F.col("word").isin(own)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    weights = np.zeros(OWN + ENDINGS)
    for r in mass:
        weights[OWN + r["ending"]] = np.log10(r["n"] + r["v"] + 1.0)
    return Counts(keys[order], n[order], classes[order], weights, tokens, distinct)


def language_scores(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

    ``training`` is the condition on ``id`` for rows to learn from. Scores are log10
    probabilities of the text: of the model, and of independent words with add-one smoothing.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learned = rows.where(training)
    words = scratch.save(learned.select("text").mapInArrow(_counted, "word long, ending int, n long")
                         .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")
    counts = _counts(words)

    draw = np.random.default_rng(0)
    model = normalised(Model(np.ones(STATES), np.eye(STATES) * 20 + 1, draw.gamma(1.0, 1.0, (OWN + ENDINGS, STATES))))
    share = SAMPLE_ROWS / max(1, learned.count())
    sample = learned.where(F.pmod(F.xxhash64("id"), F.lit(1 << 24)) < share * (1 << 24)).select("text").toArrow()["text"]
    if len(sample):
        tokens = tokenize(sample.combine_chunks())
        seen, runs = classes_of(tokens, counts)[0], _runs(tokens.offsets)
        for _ in range(SAMPLE_STEPS):
            model = normalised(expected(model, seen, *runs))
    for _ in range(STEPS):
        sums = learned.select("text").mapInArrow(_gathered(model, counts), "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        if sums.num_rows:
            flat = sums["n"].to_numpy()[np.argsort(sums["place"].to_numpy())]
            cut = np.split(flat, [STATES, STATES + STATES ** 2])
            model = normalised(Model(cut[0], cut[1].reshape(STATES, STATES), cut[2].reshape(-1, STATES)))

    id_type = rows.schema["id"].dataType.simpleString()
    scored = scratch.save(rows.mapInArrow(
        _scored(model, counts), f"id {id_type}, row long, n_tokens long, n_known long, counted double, model double, rare array<long>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more"), F.count("*").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    spread = float(np.log10(counts.tokens + counts.distinct + 1.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * spread).alias("base_score"), (F.col("model") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the language model finds every document; a seventh of them is kept out of training."""
    held_out = F.crc32(F.col("id").cast("string")) % 7 == 2
    return language_scores(read_table(spark, folder, "documents"), "doc_id", "text", ~held_out).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
