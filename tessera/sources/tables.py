"""Reading the landed source tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so later
``select`` / ``where`` calls reach the scan as column pruning and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Source tables of the music-streaming service and their natural keys.
USERS = "dim_users"
ARTISTS = "dim_artists"
TRACKS = "dim_tracks"
STREAMS = "fact_streams"
DATES = "dim_date"
LOAD_SPECS = "load_specs"
CDC_MARKS = "cdc_marks"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table (a Parquet file or folder) under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Batch read of a catalog table, refreshed first so appends by streams show."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
