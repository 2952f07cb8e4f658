"""Sampled subword segmentations of whole texts, without repeats, and their decoding.

All segmentations of a text into vocabulary pieces form a lattice. Each gets its log
probability plus Gumbel noise, and the ``k`` largest are an exact sample without
replacement. They are found by best-first search over perturbed bounds: a set of
segmentations is bounded by the largest noisy value in it, which is drawn directly. The best
set is opened by drawing one path through it; what is left of it splits by the piece at which
other paths first turn away, each part with a bound of its own.

A piece of merge rank r has probability in proportion to 1 / (r + 1). Characters that are no
piece are spelt in byte pieces, so decoding gives back every text exactly. Noise depends on the
row's key, the sample and the place in the text alone, not on how rows are spread.

Null texts have null samples, empty texts one empty sample. Rows with a null key share a
seed, as do repeated rows, which so get the same answer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import _BYTE_STEP, _sized, mix, slices
from tessera.sources.tables import read_table

#: Bytes of text segmented together; more texts share more words.
SLICE = 5 << 19
#: Bytes of distinct words whose lattice is worked out at once, small enough for a processor's cache.
PART = 1 << 16
FILTER_BITS = 20


class Vocabulary(NamedTuple):
    """Pieces as bytes, where a space stands for the word mark; those of single bytes apart."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    usable: np.ndarray


def load_vocabulary(model: str) -> Vocabulary:
    """Read a sentencepiece model file; runs of spaces and control pieces are never produced."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=model)
    count = source.get_piece_size()
    pieces, byte_ids, usable = [], np.zeros(256, np.int64), np.zeros(count, bool)
    for i in range(count):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            pieces.append(bytes([value]))
            continue
        pieces.append(b"" if source.is_control(i) or source.is_unknown(i) else piece.replace("▁", " ").encode())
        usable[i] = bool(pieces[-1]) and b" " not in pieces[-1][1:]
    ranks = np.array([-source.get_score(i) for i in range(count)])
    return Vocabulary(pieces, -np.log(np.where(usable, ranks, count) + 2), byte_ids, usable)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that a segmentation came from."""
    return b"".join(vocabulary.pieces[i] for i in ids)[1:].decode()


class _Lattice(NamedTuple):
    """Edges by their start: ``first`` is each start's first edge.

    ``share`` is the log share of a start's paths that take an edge, ``upto`` the share of those that
    take one up to this; ``alone`` marks edges without another choice.
    """

    starts: np.ndarray
    first: np.ndarray
    upto: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    share: np.ndarray
    alone: np.ndarray
    last: np.ndarray

    def begin(self, edge: int) -> int:
        return int(np.searchsorted(self.first, edge, side="right")) - 1


class _Index:
    """Looks up all pieces in a buffer at once, by running hashes."""

    def __init__(self, vocabulary: Vocabulary):
        self.values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        self.vocabulary = vocabulary
        ids = np.flatnonzero(vocabulary.usable)
        sizes = np.array([len(vocabulary.pieces[i]) for i in ids])
        data = np.frombuffer(b"".join(vocabulary.pieces[i] for i in ids), np.uint8)
        sums, inverse = self.sums(data)
        ends = np.cumsum(sizes)
        hashes = mix((sums[ends] - sums[ends - sizes]) * inverse[ends - sizes])
        order = np.argsort(hashes)
        # A last row that no piece has lets a search run past the others.
        self.hashes, self.ids = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(ids[order], 0)
        self.sizes = np.unique(sizes)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
        head, row, count = np.unique(self.hashes[:-1] >> np.uint64(64 - FILTER_BITS), return_index=True, return_counts=True)
        self.row = np.zeros(1 << FILTER_BITS, np.int32)
        self.row[head] = row
        self.most = int(count.max())

    def sums(self, data):
        powers, inverse = _sized(_BYTE_STEP, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self.values[data], powers[:len(data)], out=sums[1:])
        return np.cumsum(sums, out=sums), inverse

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Lattice:
        """The pieces of every unit of the buffer, with each one's share of the paths from its start."""
        parts, unit, place, edge = [], 0, 0, 0
        while unit < len(ends):
            after = max(unit + 1, int(np.searchsorted(ends, place + PART, side="right")))
            end = int(ends[after - 1])
            part = self._part(data[place:end], starts[unit:after] - place, ends[unit:after] - place)
            parts.append(part._replace(starts=part.starts + place, first=part.first[:-1] + edge,
                                       to=part.to + place, last=part.last + place))
            unit, place, edge = after, end, edge + len(part.piece)
        columns = list(zip(*parts, strict=True))
        parts.clear()  # each column's parts are freed once it is whole
        whole = _Lattice(*(np.concatenate(columns.pop(0)) for _ in _Lattice._fields))
        return whole._replace(first=np.append(whole.first, edge))

    def _part(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Lattice:
        limit = np.repeat(ends, ends - starts)
        sums, inverse = self.sums(data)
        at = np.arange(len(data))
        room = limit - at
        found = []
        for size in self.sizes.tolist():  # shortest first, so fewer and fewer places have room
            at = at[room[at] >= size]
            hashes = mix((sums[at + size] - sums[at]) * inverse[at])
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
            hashes = hashes[hit]
            row = self.row[hashes >> np.uint64(64 - FILTER_BITS)]
            for _ in range(self.most - 1):
                row += self.hashes[row] < hashes
            same = self.hashes[row] == hashes
            start = at[hit[same]]
            found.append((start, start + size, self.ids[row[same]]))
        begin, to, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        # Characters that are no piece of their own are spelt in bytes.
        width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        alone = np.zeros(len(data), bool)
        alone[begin[to - begin == width[begin]]] = True
        head = np.flatnonzero((width > 0) & ~alone)
        spelt = np.repeat(head, width[head])
        spelt += np.arange(len(spelt)) - np.repeat(np.cumsum(width[head]) - width[head], width[head])
        begin = np.concatenate([begin, spelt])
        to = np.concatenate([to, spelt + 1])
        piece = np.concatenate([piece, self.vocabulary.byte_ids[data[spelt]]])

        order = np.argsort(begin, kind="stable")
        begin, to, piece = begin[order], to[order], piece[order]
        choices = np.bincount(begin, minlength=len(data))
        first = np.concatenate([[0], np.cumsum(choices)])

        # Total weight of all paths from each place to its unit's end, from the end backwards.
        weight = self.vocabulary.scores[piece]
        away = room[begin]
        # Short keys sort in linear time.
        order = np.argsort(away.astype(np.uint16) if away.max(initial=0) < 1 << 16 else away, kind="stable")
        start, away, following, heavy = begin[order], away[order], to[order], weight[order]
        total = np.full(len(data) + 1, -np.inf)
        new = np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1]]))
        steps = np.flatnonzero(np.concatenate([[True], np.diff(away[new]) > 0, [True]]))
        edges = np.concatenate([new, [len(start)]])
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            i, j = edges[a], edges[b]
            ahead = np.where(away[i] == following[i:j] - start[i:j], 0.0, total[following[i:j]])
            total[start[new[a:b]]] = np.logaddexp.reduceat(heavy[i:j] + ahead, new[a:b] - i)
        ahead = np.where(to == limit[begin], 0.0, total[to])
        share = np.minimum(weight + ahead - total[begin], 0.0)
        run = np.concatenate([[0.0], np.cumsum(np.exp(share))])
        upto = run[1:] - run[first[begin]]
        upto[first[1:][choices > 0] - 1] = np.inf
        return _Lattice(starts, first, upto, to.astype(np.int32), piece.astype(np.int32), share, choices[begin] == 1, limit.astype(np.int32))


def _mixed(*parts, state=np.zeros(1, np.uint64)) -> np.ndarray:
    for part in parts:
        state = mix(np.asarray(part).astype(np.uint64) + state * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    return state


def _uniform(*parts, **state) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the given integers."""
    return ((_mixed(*parts, **state) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)  # one for each row of the longest part


def _walk(lattice: _Lattice, at: np.ndarray, seeds: np.ndarray, places: np.ndarray):
    """Draw one path from each place to its unit's end: (unit of each edge, edges), in order."""
    active, keys = np.arange(len(at)), _mixed(seeds, places)
    units, edges, step = [], [], 0
    while len(active):
        edge, draw = lattice.first[at], _uniform(step, state=keys[active])
        behind = np.flatnonzero(lattice.upto[edge] <= draw)
        while len(behind):
            edge[behind] += 1
            behind = behind[lattice.upto[edge[behind]] <= draw[behind]]
        units.append(active)
        edges.append(edge)
        on = lattice.to[edge]
        more = on < lattice.last[at]
        active, at, step = active[more], on[more], step + 1
    units, edges = np.concatenate(units), np.concatenate(edges)
    order = np.argsort(units, kind="stable")
    return units[order], edges[order]


class _Path(NamedTuple):
    """A drawn path; ``turns`` are the noisy values at which others leave it, before the path's own value bounds them."""

    edges: np.ndarray
    units: np.ndarray
    value: float
    turns: np.ndarray
    turned: int
    barred: list[int]

    def bound(self) -> float:
        """The largest noisy value among the paths that leave this one."""
        return -np.logaddexp(-self.value, -self.turns.max())


def _opened(lattice, edges, units, value, turned, barred, seed, sample) -> _Path:
    """A drawn path with a value for each set of paths that leave it first at some piece."""
    share = lattice.share[edges]
    with np.errstate(divide="ignore"):  # the log share of the paths that take another edge
        rest = np.where(lattice.alone[edges], -np.inf, np.log(-np.expm1(share)))
    if turned >= 0:
        begin = lattice.begin(edges[turned])
        left = 1.0 - np.exp(lattice.share[barred]).sum()
        more = len(barred) < lattice.first[begin + 1] - lattice.first[begin]
        rest[turned] = np.log(left) if more and left > 0 else -np.inf
    turns = np.cumsum(share) - share + rest - np.log(-np.log(_uniform(seed, sample, 7, np.arange(len(edges)))))
    turns[:max(turned, 0)] = -np.inf
    return _Path(edges, units, value, turns, turned, barred)


def segmentations(texts: list[bytes], seeds: np.ndarray, index: _Index, k: int) -> list[list[tuple]]:
    """For each text, up to ``k`` distinct ``(piece ids, log probability, inclusion)``."""
    data = np.frombuffer(b"".join(b" " + t for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    heads = np.cumsum(sizes) - sizes
    # No piece spans a space or a line feed, so texts are chains of small units.
    cut = (data == 32) | (data == 10)
    cut[1:] |= data[:-1] == 10
    cut[heads] = True
    starts = np.flatnonzero(cut)
    ends = np.concatenate([starts[1:], [len(data)]])
    sums, inverse = index.sums(data)
    kinds, which, unit_kind = np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]), return_index=True, return_inverse=True)
    lengths = (ends - starts)[which]
    kind_ends = np.cumsum(lengths)
    picked = np.repeat(starts[which] - (kind_ends - lengths), lengths) + np.arange(kind_ends[-1])
    del sums, inverse, cut
    lattice = index.lattice(data[picked], kind_ends - lengths, kind_ends)
    origin = lattice.starts[unit_kind]
    bounds = np.searchsorted(starts, np.concatenate([heads, [len(data)]]))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    place = np.arange(len(owner)) - bounds[owner]

    units, edges = _walk(lattice, origin, mix(seeds)[owner], place)
    cuts = np.searchsorted(units, bounds)
    tops = -np.log(-np.log(_uniform(seeds, 0, 3)))
    found = [[_opened(lattice, edges[cuts[i]:cuts[i + 1]], units[cuts[i]:cuts[i + 1]], tops[i], -1, [], seeds[i], 0)]
             for i in range(len(texts))]
    for sample in range(1, k):
        turns = []
        for i, paths in enumerate(found):
            best = max(paths, key=_Path.bound)
            value = best.bound()
            if len(paths) < sample or value == -np.inf:
                continue  # all segmentations are out
            turn = int(best.turns.argmax())
            best.turns[turn] = -np.inf
            barred = best.barred if turn == best.turned else [int(best.edges[turn])]
            start = lattice.begin(best.edges[turn])
            open_edges = np.setdiff1d(np.arange(lattice.first[start], lattice.first[start + 1]), barred)
            chance = np.cumsum(np.exp(lattice.share[open_edges]))
            draw = _uniform(seeds[i], sample, 5, turn)[0] * chance[-1]
            edge = int(open_edges[min(np.searchsorted(chance, draw, side="right"), len(open_edges) - 1)])
            turns.append((i, best, turn, value, [*barred, edge], edge))
        if not turns:
            break
        # Draw the rest of all these paths together: of the unit that turned, then of the units after it.
        at, names, who = [], [], []
        for n, (i, best, turn, _, _, edge) in enumerate(turns):
            unit = int(best.units[turn])
            inside = lattice.to[edge] < lattice.last[lattice.begin(edge)]
            at.append(np.concatenate([[lattice.to[edge]] if inside else [], origin[unit + 1:bounds[i + 1]]]).astype(np.int64))
            names.append(np.arange(unit + (not inside), bounds[i + 1]))
            who.append(np.full(len(names[-1]), n))
        names, who = np.concatenate(names), np.concatenate(who)
        rows = np.array([t[0] for t in turns])
        drawn, more = _walk(lattice, np.concatenate(at), mix(seeds + np.uint64(sample))[rows[who]], place[names])
        ranges = np.searchsorted(who[drawn], np.arange(len(turns) + 1)) if len(drawn) else np.zeros(len(turns) + 1, int)
        for n, (i, best, turn, value, barred, edge) in enumerate(turns):
            part = slice(ranges[n], ranges[n + 1])
            found[i].append(_opened(
                lattice, np.concatenate([best.edges[:turn], [edge], more[part]]),
                np.concatenate([best.units[:turn + 1], names[drawn[part]]]), value, turn, barred, seeds[i], sample))
    out = []
    for text, paths in zip(texts, found, strict=True):
        if not text:
            out.append([(np.zeros(0, np.int64), 0.0, 1.0)])
            continue
        next_value = max(p.bound() for p in paths)  # the best value left out
        chances = [float(lattice.share[p.edges].sum()) for p in paths]
        out.append([(lattice.piece[p.edges], c, float(-np.expm1(-np.exp(min(c - next_value, 50.0)))) if next_value > -np.inf else 1.0)
                    for p, c in zip(paths, chances, strict=True)])
    return out


SAMPLES = "array<struct<ids:array<int>,log_probability:double,inclusion:double>>"


def _answer(texts: pa.Array, seeds: np.ndarray, index: _Index, k: int) -> pa.Array:
    """Samples of each text as an Arrow column."""
    found = segmentations([(t or "").encode() for t in texts.to_pylist()], seeds, index, k)
    found = [samples if t else [] for t, samples in zip(texts.is_valid().to_pylist(), found, strict=True)]
    flat = [s for samples in found for s in samples]
    ids = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *(len(s[0]) for s in flat)]).astype(np.int32)),
        pa.array(np.concatenate([np.zeros(0, np.int32), *(s[0] for s in flat)], dtype=np.int32, casting="unsafe")))
    rows = pa.StructArray.from_arrays(
        [ids, pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64())],
        ["ids", "log_probability", "inclusion"])
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, mask=np.array([*texts.is_null().to_pylist(), False])), rows)


def _sampled(vocabulary: Vocabulary, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(vocabulary)
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for at, part in slices(batch.column("text"), SLICE):
                # Nothing of one slice is held while the next is worked out.
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(part)), _answer(part, seeds[at:at + len(part)], index, k)], ["id", "samples"])
    return run


def sample_pieces(docs: DataFrame, id_col: str, text_col: str, model: str, k: int = 2, seed: int = 0) -> DataFrame:
    """``(id, samples)``: up to ``k`` distinct segmentations of each text, best noisy value first.

    Each has its piece ids, its log probability among all segmentations of the text, and the
    chance that a sample of ``k`` includes it, given the values left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(id_col), F.lit(seed)).alias("seed"))
            .mapInArrow(_sampled(load_vocabulary(model), k), f"id {id_type}, samples {SAMPLES}"))


def default_model() -> str:
    """The public 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    found = sample_pieces(read_table(spark, folder, "documents"), "doc_id", "text", default_model())
    return found.select(F.col("id").alias("doc_id"), "samples")
