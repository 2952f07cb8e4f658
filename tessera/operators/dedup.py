"""First-seen deduplication by key.

The silver layer keeps, for each key, the first row ever landed and discards later
versions and repeats. "First" is the smallest arrival stamp (the run stamp of the
landing); rows with the same stamp are interchangeable, and the smallest row by the
remaining columns is taken so that the choice is deterministic. NULL keys count as
one key.

``first_seen`` reduces with ``min(struct(stamp, ...))``, a partial aggregate, so a
key holding many rows is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen(df: DataFrame, keys: list[str] | tuple[str, ...], stamp: str) -> DataFrame:
    """One row per key (NULL is a key): the row with the smallest ``stamp``."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != stamp]
    picked = F.min(F.struct(F.col(stamp), *[F.col(c) for c in others])).alias("_f")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*[(F.col(c) if c in keys else F.col(f"_f.{c}")).alias(c)
                        for c in df.columns])
