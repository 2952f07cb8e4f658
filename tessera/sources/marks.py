"""High-water marks of the incremental extract.

One JSON record ``{"cdc": "<text>"}`` per table, stored as
``<root>/<table>_cdc/cdc.json`` and replaced only after a landing succeeded. The
records are a few bytes each, so they are read and written directly on the shared
file system rather than through a Spark job. Mark text is
``yyyy-MM-dd HH:mm:ss.ffffff`` for timestamps (always six fraction digits, so the
microseconds of the last landed change are never lost) and ``yyyy-MM-dd`` for dates.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import files

TIMESTAMP_MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_MARK_FORMAT = "yyyy-MM-dd"


def mark_text(value, data_type: T.DataType):
    """Column expression formatting a change value as stored mark text."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, TIMESTAMP_MARK_FORMAT)
    if isinstance(data_type, T.DateType):
        return F.date_format(value, DATE_MARK_FORMAT)
    return value.cast("string")


class MarkStore:
    """The control folder holding one mark record per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}_cdc/cdc.json"

    def get(self, table: str) -> str | None:
        """The stored mark text, or None when the table was never loaded."""
        text = files.read_text(self.spark, self.path(table))
        return None if text is None else json.loads(text).get("cdc")

    def put(self, table: str, cdc: str) -> None:
        """Replace the table's mark record with ``cdc``."""
        files.write_text(self.spark, self.path(table), json.dumps({"cdc": cdc}))

    def seed(self, marks: DataFrame) -> None:
        """Store the marks of a ``(source_table, cdc)`` table for tables without one.

        The table holds one row per source table, so it is small by construction.
        """
        for row in marks.select("source_table", "cdc").collect():
            if row["source_table"] and self.get(row["source_table"]) is None:
                self.put(row["source_table"], row["cdc"])

    def snapshot(self, tables: list[str]) -> dict[str, str | None]:
        return {t: self.get(t) for t in tables}
