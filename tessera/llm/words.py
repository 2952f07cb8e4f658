"""Hashed words and word n-grams of whole text columns, vectorised with numpy.

Operators that compare word sequences run inside Arrow batches and only need equality,
so words become 64-bit fingerprints: polynomial hashes read off running sums, a few
passes over the bytes for any number of words. The multipliers are fixed, so every task
of every run gives a word the same fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: space and the control characters tab to carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_CHUNK = 1 << 19


class Words(NamedTuple):
    """Words of consecutive texts: fingerprints, byte ranges, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (step, pow(step, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


def _sized(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    # One table for each multiplier serves all usual sizes.
    return _powers(step, 1 << max(20, int(size).bit_length()))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_STEP)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[np.frombuffer(SEPARATORS, np.uint8)] = 0
    return values


def slices(texts: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes, to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Fingerprint every word of every text; null texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    values = _byte_values(lower)
    parts = []
    at = 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        while end < len(data):  # never cut a word
            gaps = np.flatnonzero(values[data[at:end]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + _CHUNK, len(data))
        parts.append(_chunk(data[at:end], values, bounds, at))
        at = end
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def _chunk(data, values, bounds, at):
    value = values[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(data))] - at
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverse = _sized(_BYTE_STEP, len(data))
    value *= powers[:len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return starts + at, ends + at, hashes


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` consecutive words, across text borders too."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _sized(_WORD_STEP, len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64)])
    return mix((sums[size:] - sums[:count]) * inverse[:count] + np.uint64(size))
