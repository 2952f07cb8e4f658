"""Periodic runs: stretches of a text that repeat the same words over and over.

Each completed block of 2**k words keeps a catcher for squares whose period lies between two
and four blocks: a square that long has a whole block in its first half, and that block again
one period later. Every appended word ends a suffix that is compared with the two blocks whose
catchers are open at its distance. A catch is followed to both sides for as long as the words
agree; if it makes a square, it is part of one run. Periods under ``SHORT`` words are watched word
by word. The comparisons of all words of a slice of texts are made at once for each block size.

Texts that are null, empty or without words have no runs. Repeated rows are each answered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import hash_words, mix, slices

#: Shortest period left to catchers; their least blocks have a quarter as many words at least.
SHORT = 8
#: Words compared at once when catches are followed.
COMPARED = 1 << 20


class Runs(NamedTuple):
    """Runs as ranges of word numbers, with their periods."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(x[chosen] for x in self))


def _joined(parts: list[Runs]) -> Runs:
    """All runs by start, end and period, each range once with its least period."""
    runs = Runs(*(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts, strict=True)))
    runs = runs.where(np.lexsort((runs.period, runs.end, runs.start)))
    new = np.ones(len(runs.start), bool)
    new[1:] = (runs.start[1:] != runs.start[:-1]) | (runs.end[1:] != runs.end[:-1])
    return runs.where(new)


def _stretches(marks: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each series of numbers that are ``step`` apart."""
    cuts = np.flatnonzero(np.diff(marks) != step)
    return (marks[np.concatenate([[0], cuts + 1])], marks[np.concatenate([cuts, [-1]])]) if len(marks) else (marks, marks)


def _short(words: np.ndarray, owner: np.ndarray, least: int) -> Runs:
    """Runs whose period is under ``SHORT``."""
    found = []
    for period in range(1, SHORT):
        same = np.flatnonzero(words[period:] == words[:-period])
        first, last = _stretches(same[owner[same] == owner[same + period]])
        end = last + 1 + period
        found.append(Runs(first, end, np.full(len(first), period)).where(end - first >= max(least, 2 * period)))
    return _joined(found)


def _known(runs: Runs, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which catches lie in a run found earlier whose period divides theirs."""
    if not len(runs.start):
        return np.zeros(len(start), bool)
    reach = np.maximum.accumulate(runs.end)
    holder = np.maximum.accumulate(np.where(runs.end == reach, np.arange(len(reach)), 0))
    at = np.searchsorted(runs.start, start, side="right") - 1
    holder = holder[np.maximum(at, 0)]
    return (at >= 0) & (runs.end[holder] >= end) & (period % runs.period[holder] == 0)


def _agreeing(words, owner, at, period, step: int, most: int) -> np.ndarray:
    """How many words from each place on, going by ``step``, equal the word one period later; under ``most``."""
    counts = np.zeros(len(at), np.int64)
    rows = max(1, COMPARED // most)
    for row in range(0, len(at), rows):
        place = at[row:row + rows, None] + step * np.arange(most)
        later = place + period[row:row + rows, None]
        inside = (place >= 0) & (later < len(words))
        place, later = np.where(inside, place, 0), np.where(inside, later, 0)
        same = inside & (words[place] == words[later]) & (owner[place] == owner[later])
        same[:, -1] = False
        counts[row:row + rows] = same.argmin(axis=1)
    return counts


def _caught(words, owner, blocks, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that come again two to four blocks later: (first word, end, period), joined where they follow each other."""
    anchor = np.repeat(blocks[::size], size)
    starts, periods = [], []
    for jump in (2, 3):
        place = np.flatnonzero(blocks[jump * size:] == anchor[:max(len(blocks) - jump * size, 0)]) + jump * size
        start = (place // size - jump) * size
        whole = owner[start] == owner[place + size - 1]
        starts.append(start[whole])
        periods.append((place - start)[whole])
    start, period = np.concatenate(starts), np.concatenate(periods)
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Numbers that follow each other only within one period.
    first, last = _stretches(start + period * (len(words) // size + 4) * size, size)
    width = (len(words) // size + 4) * size
    return first % width, last % width + size, first // width


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int) -> Runs:
    """All runs of consecutive texts' hashed words, of at least ``least`` words and two periods."""
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words))
    runs = _short(words, owner, least)
    blocks, made, size = words, 1, SHORT // 2
    while True:
        while made < size:
            blocks = mix(blocks[:-made] * np.uint64(0x9E3779B97F4A7C15) + blocks[made:]) if len(blocks) > made else blocks[:0]
            made *= 2
        # Only texts that two periods fit into go on.
        chosen = counts[owner] >= 4 * size
        if not chosen.any():
            return runs
        blocks = np.concatenate([blocks, np.zeros(len(words) - len(blocks), np.uint64)])
        if not chosen.all():
            words, owner, place, blocks = words[chosen], owner[chosen], place[chosen], blocks[chosen]
        start, end, period = _caught(words, owner, blocks[:len(words) - size + 1], size)
        new = ~_known(runs, place[start], place[end - 1] + 1 + period, period)
        start, end, period = start[new], end[new], period[new]
        if len(start):
            start = start - _agreeing(words, owner, start - 1, period, -1, size)
            end = end + _agreeing(words, owner, end, period, 1, size)
            square = (end - start >= period) & (end - start + period >= least)
            start, end, period = start[square], end[square], period[square]
            runs = _joined([runs, Runs(place[start], place[end - 1] + 1 + period, period)])
        size *= 2


def _texts(least: int):
    def run(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                found = hash_words(texts)
                runs = find_runs(found.hashes, found.offsets, least)
                edge = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(edge, runs.start + runs.period, 1)
                np.add.at(edge, runs.end, -1)
                kept = np.cumsum(edge[:-1]) == 0
                home = np.searchsorted(runs.start, found.offsets)
                collapsed = []
                for row, text in enumerate(texts.to_pylist()):
                    words = (text or "").encode().split()
                    if home[row] < home[row + 1]:
                        own = kept[found.offsets[row]:found.offsets[row + 1]].tolist()
                        words = [word for word, stays in zip(words, own, strict=True) if stays]
                    collapsed.append(b" ".join(words).decode())
                first = np.repeat(found.offsets[:-1], np.diff(home))
                fields = [pa.array(x) for x in (runs.start - first, runs.end - runs.start, runs.period)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.array(np.diff(found.offsets)),
                     pa.ListArray.from_arrays(pa.array(home.astype(np.int32)), pa.StructArray.from_arrays(
                         fields, ["start", "length", "period"])), pa.array(collapsed, pa.string())],
                    ["id", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, id_col: str, text_col: str, least: int = 12) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for each row.

    A run is a stretch of words with a smallest period, at least two periods and ``least`` words long,
    that no word beside it continues. ``runs`` holds ``(start, length, period)`` by start, then
    period; word numbers count from 0. ``collapsed`` is the text's words, joined by single spaces,
    without those that a run holds after its first period.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_texts(least), f"id {id_type}, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")
