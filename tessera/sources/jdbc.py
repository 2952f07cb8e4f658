"""Relational sources read over JDBC.

``jdbc_scan`` reads every column of ``schema.table``. With a numeric, date or
timestamp ``partition_column`` and its bounds, Spark opens ``num_partitions``
parallel range queries instead of one connection; filters applied afterwards (the
high-water-mark predicate) are pushed into the generated ``WHERE`` clause, as long
as the literal is cast to the column's type rather than the column to the literal's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, schema: str, table: str, properties: dict[str, str] | None = None,
                 partition_column: str | None = None, lower_bound: str | None = None,
                 upper_bound: str | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10000) -> dict[str, str]:
    """Reader options for one table; range partitioning only when fully specified."""
    opts = {"url": url, "dbtable": f"{schema}.{table}", "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true", "pushDownPredicate": "true",
            "pushDownLimit": "true"}
    opts.update(properties or {})
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return opts


def jdbc_scan(spark: SparkSession, url: str, schema: str, table: str, **kwargs) -> DataFrame:
    """All rows and columns of ``schema.table``, typed by the JDBC type mapping."""
    return spark.read.format("jdbc").options(**jdbc_options(url, schema, table, **kwargs)).load()


def jdbc_range_scan(spark: SparkSession, url: str, schema: str, table: str, predicates: list[str],
                    properties: dict[str, str] | None = None) -> DataFrame:
    """``schema.table`` by one query for each condition, as :func:`~tessera.sources.ranges.conditions` gives them."""
    known = {k: v for k, v in jdbc_options(url, schema, table, properties).items() if k not in ("url", "dbtable")}
    return spark.read.jdbc(url, f"{schema}.{table}", predicates=predicates, properties=known)


def jdbc_source(spark: SparkSession, url: str,
                properties: dict[str, str] | None = None) -> Callable[[str, str], DataFrame]:
    """A ``(schema, table) -> DataFrame`` reader for the extract loop."""
    def read(schema: str, table: str) -> DataFrame:
        return jdbc_scan(spark, url, schema, table, properties=properties)
    return read
