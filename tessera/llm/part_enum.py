"""Signatures that similar sets must share: partition the features, enumerate subsets.

Sets are banded by size. Within a band, two sets whose Jaccard similarity reaches the
threshold differ in at most ``k`` features. The feature domain is cut into more groups than
pairs of differences fit into, so some group holds at most one; each group is cut into
``HALVES`` partitions again, and every subset that leaves out one partition is a signature.
One of these subsets has the same features in both sets, so no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np

from tessera.llm.words import mix

#: Partitions of a group. A signature covers all but one of them.
HALVES = 2
#: Groups beyond those that must exist, so that similar sets agree in several subsets.
SPARE = 1
#: Low bits of a signature that hold its size band.
BAND_BITS = 7


def _starts() -> np.ndarray:
    starts = [1]
    while len(starts) < 1 << BAND_BITS:
        starts.append(starts[-1] * 5 // 4 + 1)
    return np.array(starts)


#: First set size of each band; a band is a quarter wide.
STARTS = _starts()


def most_different(band: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Features in which two similar sets of a band differ at most."""
    return 2 * (STARTS[band + 1] - 1) * (100 - percent) // (100 + percent)


def bands(sizes: np.ndarray, percent: int):
    """Yield (set numbers, bands): each set's own band, then the next where it may have partners."""
    home = np.searchsorted(STARTS, sizes, side="right") - 1
    for chosen, band in ((sizes > 0, home), ((sizes > 0) & (sizes * 100 >= percent * STARTS[home + 1]), home + 1)):
        yield np.flatnonzero(chosen), band[chosen]


def _cells(features, offsets, sets, counts):
    """Sum the features of each set by partition: (first cell of each set, sums, filled)."""
    sizes = np.diff(offsets)[sets]
    base = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    picked = features[np.repeat(offsets[sets] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(len(owner))]
    part = ((picked >> np.uint64(32)) * counts[owner].astype(np.uint64)) >> np.uint64(32)
    cell = base[owner] + part.astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sums, filled = np.zeros(base[-1], np.uint64), np.zeros(base[-1], bool)
    sums[cell[first]] = np.add.reduceat(mix(picked), first)
    filled[cell[first]] = True
    return base, sums, filled


def signatures(features: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of many sets, and the set each belongs to.

    ``features`` holds each set's distinct 64-bit features in order, from its offset on.
    Bands whose similar sets are identical get none.
    """
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for sets, band in bands(np.diff(offsets), percent):
        differ = most_different(band, percent)
        sets, band, differ = sets[differ > 0], band[differ > 0], differ[differ > 0]
        if not len(sets):
            continue
        groups = differ // 2 + 1 + SPARE
        base, sums, filled = _cells(features, offsets, sets, groups * HALVES)
        sums, filled = sums.reshape(-1, HALVES), filled.reshape(-1, HALVES)
        owner = np.repeat(np.arange(len(sets)), groups)
        group = np.arange(len(owner)) - base[owner] // HALVES
        subsets = list(combinations(range(HALVES), HALVES - 1))
        full = np.stack([filled[:, x].any(axis=1) for x in subsets], axis=1)
        # Similar sets share more than SPARE subsets, so empty ones matter only beyond that many.
        empty = np.bincount(owner, (~full).sum(axis=1), len(sets)) > SPARE
        for number, subset in enumerate(subsets):
            mark = mix(sums[:, subset].sum(axis=1, dtype=np.uint64)
                       + mix((group * len(subsets) + number + 1).astype(np.uint64)))
            mark = (mix(mark + band[owner].astype(np.uint64)) << np.uint64(BAND_BITS)) | band[owner].astype(np.uint64)
            use = full[:, number] | empty[owner]
            found.append(mark[use])
            owners.append(sets[owner[use]])
    return np.concatenate(found), np.concatenate(owners)


def sketch(features: np.ndarray) -> bytes:
    """Features of a set in each of many equal parts of their domain, modulo 256.

    The parts are a power of two, about one for each feature or two.
    """
    bits = max(int(len(features)).bit_length() - 1, 0)
    cells = (features >> np.uint64(32)) >> np.uint64(32 - bits)
    return np.bincount(cells.astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


def folded(sketches: Iterable[bytes]) -> np.ndarray:
    """Sketches as rows of equal length, that of the shortest."""
    rows = [np.frombuffer(x, np.uint8) for x in sketches]
    length = min(map(len, rows))
    return np.stack([x if len(x) == length else x.reshape(length, -1).sum(axis=1, dtype=np.uint8) for x in rows])


def difference(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Least number of features in which the sets of folded sketches differ from a first one."""
    apart = np.atleast_2d(others) - one
    return np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)
