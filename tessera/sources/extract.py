"""Incremental extract: source rows changed since a high-water mark, landed in bronze.

For each load spec, one run:

1. read the stored mark (none means a full load); a non-empty ``from_date`` replaces
   it for this run only;
2. select the source rows whose change column is strictly greater than the mark.
   The mark literal is cast to the column's type, so the predicate reaches the
   Parquet scan or the JDBC query as a pushed filter; NULL change values never pass;
3. land them as one Snappy Parquet run folder ``<bronze>/<table>/<table>_<UTC stamp>``;
4. count the landed rows and take their greatest change value from the landed files
   (cheap, column-pruned, and consistent with what was actually landed, even if the
   source moved meanwhile). With nothing landed the run folder is removed and the
   mark stays; otherwise the mark becomes the greater of the old mark and that
   value, written only now that the landing has succeeded.

A stop between steps 3 and 4 leaves the mark behind, so the next run lands the same
rows again: bronze is at-least-once and gold change capture absorbs the repeats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import files
from tessera.sources.marks import MarkStore, mark_text

SourceReader = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class LoadSpec:
    """One table of the extract loop."""

    source_table: str
    cdc_col: str
    source_schema: str = "dbo"
    from_date: str = ""


@dataclass(frozen=True)
class LoadResult:
    source_table: str
    rows_landed: int
    old_mark: str | None
    new_mark: str | None
    run_path: str | None


RESULT_SCHEMA = "source_table string, rows_landed bigint, old_mark string, new_mark string"


def read_specs(specs: DataFrame) -> list[LoadSpec]:
    """Load specs in row order (the spec table is one row per source table)."""
    ordered = specs.withColumn("_order", F.monotonically_increasing_id()).orderBy("_order")
    return [LoadSpec(r["source_table"], r["cdc_col"], r["source_schema"] or "dbo",
                     r["from_date"] or "")
            for r in ordered.collect()]


def run_stamp(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def changed_rows(source: DataFrame, cdc_col: str, mark: str | None) -> DataFrame:
    """Rows whose change value is strictly above ``mark`` (all rows when None)."""
    if mark is None or mark == "":
        return source
    col_type = source.schema[cdc_col].dataType
    return source.where(F.col(cdc_col) > F.lit(mark).cast(col_type))


def effective_mark(stored: str | None, from_date: str) -> str | None:
    """A non-empty ``from_date`` overrides the stored mark for one run."""
    return from_date if from_date else stored


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Cast landed rows to a sink schema: columns in the target's order and types,
    missing ones as typed NULL. Booleans stay booleans, and text longer than the sink
    allows is cut to its first characters; other values that do not fit the target type
    become NULL instead of failing the load."""
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present and isinstance(f.dataType, T.VarcharType):
            cols.append(F.col(f.name).cast("string").substr(1, f.dataType.length).alias(f.name))
        elif f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def land(changes: DataFrame, run_path: str) -> None:
    changes.write.mode("errorifexists").option("compression", "snappy").parquet(run_path)


def landed_stats(spark: SparkSession, run_path: str, cdc_col: str, col_type: T.DataType,
                 old_mark: str | None) -> tuple[int, str | None]:
    """Row count of a landed run and the mark text after it."""
    landed = spark.read.parquet(run_path).select(cdc_col)
    top = F.max(cdc_col)
    if old_mark is not None:
        top = F.greatest(top, F.lit(old_mark).cast(col_type))
    row = landed.agg(F.count(F.lit(1)).alias("n"), mark_text(top, col_type).alias("m")).first()
    return int(row["n"]), row["m"]


def load_table(spark: SparkSession, source: DataFrame, spec: LoadSpec, marks: MarkStore,
               bronze_root: str, stamp: str | None = None, store_mark: bool = True,
               sink_schema: T.StructType | None = None) -> LoadResult:
    """Land one table's changed rows as one run and advance its mark.

    With ``sink_schema`` the landed rows are first conformed to it (see :func:`conform`).
    """
    table = spec.source_table
    old = marks.get(table)
    col_type = source.schema[spec.cdc_col].dataType
    changes = changed_rows(source, spec.cdc_col, effective_mark(old, spec.from_date))
    if sink_schema is not None:
        changes = conform(changes, sink_schema)
        col_type = sink_schema[spec.cdc_col].dataType
    run_path = f"{bronze_root.rstrip('/')}/{table}/{table}_{stamp or run_stamp()}"
    land(changes, run_path)
    rows, new = landed_stats(spark, run_path, spec.cdc_col, col_type, old)
    if rows == 0:
        files.remove_own(spark, run_path)
        return LoadResult(table, 0, old, old, None)
    if store_mark:
        marks.put(table, new)
    return LoadResult(table, rows, old, new if store_mark else old, run_path)


def load_tables(spark: SparkSession, specs: list[LoadSpec], read_source: SourceReader,
                marks: MarkStore, bronze_root: str) -> list[LoadResult]:
    """Run the specs one after another, each with its own mark."""
    results = []
    for spec in specs:
        source = read_source(spec.source_schema, spec.source_table)
        results.append(load_table(spark, source, spec, marks, bronze_root))
    return results


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.source_table, r.rows_landed, r.old_mark, r.new_mark) for r in results],
        RESULT_SCHEMA)
