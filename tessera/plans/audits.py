"""Audits of the landed (bronze) data.

* ``bronze_run_manifest`` - per table and extract run: rows landed and the range of
  change values they carry, the record an operator checks after each load.
* ``late_arrivals`` - per table: how many rows landed more than 24 hours after their
  change time, and the worst delay in whole days. Late rows are what the gold change capture has to
  slot into the middle of a key's history, so this sizes that work.

Both are single partial aggregations over the landed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import tables

#: Landed activity tables and their change columns.
CHANGE_COLUMNS = {
    tables.USERS: "updated_at",
    tables.ARTISTS: "updated_at",
    tables.TRACKS: "updated_at",
    tables.STREAMS: "stream_timestamp",
}
#: A row is late when it lands more than this many days after its change time.
LATE_AFTER_DAYS = 1


def run_manifest(landed: DataFrame, table: str, change_col: str) -> DataFrame:
    return (landed.groupBy("landed_at")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(change_col).alias("min_change"), F.max(change_col).alias("max_change"))
            .select(F.lit(table).alias("source_table"), "landed_at", "rows",
                    "min_change", "max_change"))


def lateness(landed: DataFrame, table: str, change_col: str) -> DataFrame:
    day = 86_400_000_000
    waited = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col(change_col).cast("timestamp"))
    return landed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(waited > LATE_AFTER_DAYS * day).alias("late_rows"),
        F.max(F.floor(waited / day)).alias("max_days_late")).select(
        F.lit(table).alias("source_table"), "rows", "late_rows",
        F.col("max_days_late").cast("int").alias("max_days_late"))


def _each_table(spark: SparkSession, folder: str, build) -> DataFrame:
    parts = [build(tables.read_table(spark, folder, t), t, c) for t, c in CHANGE_COLUMNS.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, run_manifest)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, lateness)
