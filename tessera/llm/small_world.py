"""A hierarchical navigable small-world graph over unit vectors, with searches for many queries at once.

Vectors are inserted in the given order, which should be random. Each links to near ones that lie
in different directions, and is linked back. The graph over the first vectors alone, kept at a few
sizes, is an upper layer: a search passes from the smallest layer to the whole graph, each time
from the best vectors found. All queries of a batch take each step together, in numpy.
"""

from __future__ import annotations

import numpy as np

#: Links of a vector, and one spare, which only vectors that nothing else leads to may take.
DEGREE = 16
#: Vectors of the top layer, and how many times larger each further layer is.
TOP, GROWTH = 64, 8
#: Beam used while inserting.
BUILD_BEAM = 32
#: Numbers held at once, about, in the arrays of one step.
HELD = 1 << 23


def _chosen(unit: np.ndarray, near: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Of each row's candidates (-1: none), ``DEGREE``: first those nearer to the row than to any chosen before."""
    order = np.argsort(-scores, axis=1, kind="stable")
    near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
    out = np.full((len(near), DEGREE), -1, np.int32)
    rows = max(1, HELD // (near.shape[1] * max(near.shape[1], unit.shape[1])))
    for at in range(0, len(near), rows):
        part, to_row = near[at:at + rows], scores[at:at + rows]
        vectors = unit[part]
        between = vectors @ vectors.transpose(0, 2, 1)
        kept = part >= 0
        for j in range(1, part.shape[1]):
            kept[:, j] &= ~(kept[:, :j] & (between[:, j, :j] >= to_row[:, j, None])).any(axis=1)
        first = np.argsort(np.where(part < 0, 2, ~kept), axis=1, kind="stable")[:, :DEGREE]
        out[at:at + rows, :first.shape[1]] = np.take_along_axis(part, first, 1)
    return out


def beam_search(unit, links, queries, entries, beam: int, seen=None, linked=None, least: float = np.inf):
    """The best ``beam`` vectors that each query reaches from its entries: (numbers or -1, scores).

    ``seen`` and ``linked`` (queries x vectors), when given, note all vectors compared, and those
    whose score is ``least`` or more.
    """
    seen = np.zeros((len(queries), len(links)), bool) if seen is None else seen
    near = np.full((len(queries), beam), -1, np.int32)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    rows, fresh = np.arange(len(queries)), entries
    while len(rows):
        new = (fresh >= 0) & ~seen[rows[:, None], fresh]
        r, c = np.nonzero(new)
        found = fresh[r, c]
        got = np.full(fresh.shape, -np.inf, np.float32)
        got[r, c] = np.einsum("ij,ij->i", unit[found], queries[rows[r]])
        seen[rows[r], found] = True
        if linked is not None:
            hit = got[r, c] >= least
            linked[rows[r[hit]], found[hit]] = True
        all_scores = np.concatenate([scores[rows], got], axis=1)
        best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        scores[rows] = np.take_along_axis(all_scores, best, 1)
        near[rows] = np.take_along_axis(np.concatenate([near[rows], np.where(new, fresh, -1)], axis=1), best, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], axis=1), best, 1)
        rows = rows[open_[rows].any(axis=1)]
        step = np.where(open_[rows], scores[rows], -np.inf).argmax(axis=1)
        open_[rows, step] = False
        fresh = links[near[rows, step]]
    return near, scores


class SmallWorld:
    """The graph: ``layers`` from the top down, each the links of its first vectors."""

    def __init__(self, unit: np.ndarray, layers: list[np.ndarray]):
        self.unit, self.layers = unit, layers
        self.around = _both_ways(layers[-1]) if layers else None

    @classmethod
    def build(cls, unit: np.ndarray) -> SmallWorld:
        first = min(TOP, len(unit))
        links = np.full((len(unit), DEGREE + 1), -1, np.int32)
        graph = cls(unit, [])  # grows until it is whole
        graph._insert(links, 0, first)
        done, size = first, first * GROWTH
        graph.layers = [links[:done].copy()]
        while done < len(unit):
            end = min(2 * done, done + 1024, size, len(unit))
            graph._insert(links, done, end)
            done = end
            if done == size and done < len(unit):
                graph.layers.append(links[:done].copy())
                size *= GROWTH
        if len(unit) > first:
            graph.layers.append(links)
        _attach(graph.layers[-1], len(graph.layers[0]))
        return cls(unit, graph.layers)

    def _insert(self, links: np.ndarray, first: int, end: int) -> None:
        """Insert the vectors from ``first`` to ``end``; they may link to each other as well."""
        new = self.unit[first:end]
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        count = min(DEGREE, end - first)
        peers = np.argpartition(-among, count - 1, axis=1)[:, :count]
        scores = np.take_along_axis(among, peers, 1)
        near = np.where(np.isfinite(scores), peers + first, -1)
        if first:
            older, old_scores = beam_search(self.unit, links[:first], new, self.entries(new), BUILD_BEAM)
            near, scores = np.concatenate([near, older], axis=1), np.concatenate([scores, old_scores], axis=1)
        links[first:end, :DEGREE] = _chosen(self.unit, near, scores)
        # Link back: each vector linked to weighs its newest links against those it has.
        target = links[first:end, :DEGREE].ravel()
        source = np.repeat(np.arange(first, end), DEGREE)[target >= 0]
        target = target[target >= 0]
        score = np.einsum("ij,ij->i", self.unit[target], self.unit[source])
        order = np.lexsort((-score, target))
        target, source, score = target[order], source[order], score[order]
        named, start = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(start, np.diff([*start, len(target)]))
        back = np.full((len(named), 2 * DEGREE), -1, np.int64)
        back[:, :DEGREE] = links[named, :DEGREE]
        few = rank < DEGREE
        back[np.searchsorted(named, target[few]), DEGREE + rank[few]] = source[few]
        ordered = np.sort(back, axis=1)  # a link may stand in both halves
        ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
        rows = max(1, HELD // (2 * DEGREE * self.unit.shape[1]))
        for at in range(0, len(named), rows):
            part = ordered[at:at + rows]
            near = np.einsum("ijk,ik->ij", self.unit[part], self.unit[named[at:at + rows]])
            links[named[at:at + rows], :DEGREE] = _chosen(self.unit, part, np.where(part >= 0, near, -np.inf))

    def entries(self, queries: np.ndarray, beam: int = 4) -> np.ndarray:
        """Where to enter the next layer: the best vectors of those above it."""
        found = np.broadcast_to(np.arange(len(self.layers[0]), dtype=np.int32), (len(queries), len(self.layers[0])))
        for links in self.layers[:-1] if len(self.layers[-1]) == len(self.unit) else self.layers:
            found = beam_search(self.unit, links, queries, found, beam)[0]
        return found

    def within(self, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Which vectors reach a score of ``least`` (queries x vectors), as far as the search finds them.

        Beams end at ``beam`` vectors, but every vector found to reach the score is followed further,
        so large groups need no larger beams.
        """
        links = self.layers[-1]
        linked = np.zeros((len(queries), len(links)), bool)
        seen = np.zeros_like(linked)
        beam_search(self.unit, links, queries, self.entries(queries), beam, seen, linked, least)
        followed = np.zeros_like(linked)
        targets, offsets = self.around
        step = max(1, HELD // (8 * DEGREE))
        waiting = np.flatnonzero(linked)
        while len(waiting):
            later = [waiting[:0]]
            for at in range(0, len(waiting), step):
                row, node = np.divmod(waiting[at:at + step], len(links))
                counts = offsets[node + 1] - offsets[node]
                ends = np.cumsum(counts)
                after = targets[np.arange(ends[-1]) + np.repeat(offsets[node] - ends + counts, counts)]
                there = np.repeat(row * len(links), counts) + after
                there = np.unique(there[~seen.ravel()[there]])
                seen.ravel()[there] = True
                for part in np.array_split(there, len(there) * queries.shape[1] // HELD + 1):
                    row, node = np.divmod(part, len(links))
                    hits = part[np.einsum("ij,ij->i", self.unit[node], queries[row]) >= least]
                    linked.ravel()[hits] = True
                    later.append(hits)
            waiting = np.concatenate(later)
        return linked


def _attach(links: np.ndarray, entries: int) -> None:
    """Lead to every vector: those out of reach of the entries take the spare link of one within reach."""
    reached = np.zeros(len(links), bool)
    wave = np.arange(entries)
    while True:
        while len(wave):
            reached[wave] = True
            after = np.unique(links[wave])
            after = after[after >= 0]
            wave = after[~reached[after]]
        wave = np.flatnonzero(~reached)[:1]
        if not len(wave):
            return
        holder = np.flatnonzero(reached & (links[:, DEGREE] < 0))[0]
        links[holder, DEGREE] = wave[0]


def _both_ways(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that each one links to or is linked from, with each one's offset."""
    source = np.repeat(np.arange(len(links)), links.shape[1])[links.ravel() >= 0]
    target = links.ravel()[links.ravel() >= 0]
    pairs = np.unique(np.concatenate([source * len(links) + target, target.astype(np.int64) * len(links) + source]))
    return pairs % len(links), np.searchsorted(pairs, np.arange(len(links) + 1) * len(links))
