"""Find source rows that incremental loads have missed.

A load takes rows above a high-water mark, so rows that reach the source late, with an
older change value, never land. Comparing every source row with every landed one would
shuffle both tables. Instead both sides are summed up per cell, a day of change values
and a group of keys: row count and combined row hashes, combined on the map side. Only rows of
cells that differ are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.changes import ChangeSpec

#: Groups of keys within a day.
GROUPS = 64
_CELL = ["_day", "_group"]


def _marked(rows: DataFrame, spec: ChangeSpec, columns: list[str]) -> DataFrame:
    known = " AND ".join(f"{c} IS NOT NULL" for c in (*spec.keys, spec.sequence))
    return rows.where(known).withColumns({
        "_day": F.col(spec.sequence).cast("date"), "_group": F.pmod(F.xxhash64(*spec.keys), F.lit(GROUPS)).cast("int"),
        # A hash leaves NULLs out, so their places are hashed too.
        "_row": F.xxhash64(*columns, F.concat_ws("", *[F.col(c).isNull().cast("int") for c in columns]))})


def missed_rows(source: DataFrame, landed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Source rows with a key and change value that no landed row equals in the table's columns.

    Repeated rows count as one where they are compared, and come back as often as the source has them.
    """
    columns = [c for c in spec.columns if c in source.columns]
    ours, theirs = _marked(source, spec, columns), _marked(landed.select(*columns), spec, columns)

    def cells(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*_CELL).agg(F.struct(F.count("*"), F.bit_xor("_row")).alias(side))

    differing = (cells(ours, "source").join(cells(theirs, "landed"), _CELL, "left")
                 .where(~F.col("source").eqNullSafe(F.col("landed"))).select(*_CELL))
    differing = F.broadcast(differing)  # few: days times groups, however many rows they hold
    known = theirs.join(differing, _CELL, "left_semi").select("_row").distinct()
    return ours.join(differing, _CELL, "left_semi").join(known, "_row", "left_anti").select(*source.columns)


def behind(rows: DataFrame, gold: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keys whose latest change among ``rows`` a type 1 table lacks.

    Returns the keys, ``problem`` ("missing" or "stale"), ``stored`` and ``latest`` change value.
    """
    latest = rows.groupBy(*spec.keys).agg(F.max(spec.sequence).alias("latest"))
    stored = gold.select(*spec.keys, F.col(spec.sequence).alias("stored"))
    return (latest.join(stored, list(spec.keys), "left").where("stored IS NULL OR latest > stored")
            .select(*spec.keys, F.when(F.col("stored").isNull(), "missing").otherwise("stale").alias("problem"), "stored", "latest"))
