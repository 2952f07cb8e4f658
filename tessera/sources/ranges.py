"""Read ranges of about equal size, for loading a table in parallel.

Ranges of equal width leave most rows to a few readers when keys lie in blocks far apart or repeat
unevenly. Here the bounds are quantiles of the keys, from one pass over the key column that
keeps a small sketch per task. Each range is an SQL condition, so it serves a JDBC source
(``predicates``) as well as a filter that reaches a Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest error of a quantile's rank is one row in so many.
ACCURACY = 10_000


def even_bounds(source: DataFrame, key: str, parts: int = 16) -> list[int]:
    """Bounds of at most ``parts`` ranges, ascending; none if one range holds all.

    A key that many rows share is never split, so it may take the place of several ranges.
    """
    shares = [i / parts for i in range(1, parts)]
    row = source.agg(F.min(key).alias("least"), F.percentile_approx(key, shares, ACCURACY).alias("bounds")).first()
    return sorted({bound for bound in row["bounds"] or [] if bound > row["least"]})


def conditions(key: str, bounds: list[int]) -> list[str]:
    """One condition per range; every row, also without a key, meets exactly one."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:], strict=False)]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *between, f"{key} >= {bounds[-1]}"]


def read_ranges(source: DataFrame, key: str, bounds: list[int]) -> DataFrame:
    """The whole source, each range by a scan of its own."""
    return reduce(DataFrame.unionAll, [source.where(condition) for condition in conditions(key, bounds)])


def range_number(key: str, bounds: list[int]) -> Column:
    """The range that a row lies in."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda bound: bound <= F.coalesce(F.col(key), F.lit(-2**63))))
