"""Joins against a small table whose size is measured before it is broadcast."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the small side that every executor can hold at once.
BROADCAST_ROWS = 200_000


def broadcast_parts(small: DataFrame, key: str, rows: int = BROADCAST_ROWS) -> Iterator[DataFrame]:
    """Yield ``small`` in broadcast parts of about ``rows`` rows at most, dealt by ``key``.

    Joining each part in turn is exact at any size: a larger table takes more passes over the
    other side, never more memory. An empty table yields nothing.
    """
    count = small.count()
    parts = -(-count // rows)
    for part in range(parts):
        yield F.broadcast(small.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part) if parts > 1 else small)


def broadcast_if_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored side of a join for broadcast when it has few rows; a larger one is shuffled."""
    return F.broadcast(side) if side.count() <= rows else side
