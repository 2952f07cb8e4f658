"""Intermediate tables of one run, kept in the shared checkpoint folder.

Writing a table cuts the lineage before it: when executors are lost, later stages read
the files again instead of recomputing everything. Tables that only feed actions inside
an operator are dropped by it; those behind a returned DataFrame stay, since it is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir
from tessera.sources.files import remove_own


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self.made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return a read of it."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run has written and no longer reads."""
        for name in names:
            if name in self.made:
                remove_own(self.spark, f"{self.folder}/{name}")
                self.made.remove(name)
