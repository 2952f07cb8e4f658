"""Schemas of landed runs: stored, evolved with new columns, or rescued.

A stream's schema is fixed when it starts, so the schema of a bronze folder is
resolved between runs and stored (as ``StructType`` JSON) at a schema location:

* ``add_columns`` mode extends the stored schema with columns that appear in later
  runs; rows of older runs read them as NULL. Column order follows the newest run
  (the source's declared order), followed by columns only older runs had.
* ``rescue`` mode keeps the stored schema and puts the values of any other column
  into ``_rescued_data``, a compact JSON object, NULL when there is nothing to keep. Values
  of a column whose type changed land there too when the stored type cannot hold them.

The union of file schemas comes from Parquet footers (``mergeSchema``), read in a
distributed job; no data pages are read.
"""

from __future__ import annotations

import json
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import files

RESCUED = "_rescued_data"
ADD_COLUMNS = "add_columns"
RESCUE = "rescue"


class SchemaStore:
    """One stored ``StructType`` at a schema location, with the runs it covers.

    Remembering which run folders are folded into the schema lets the next resolution read
    the footers of the others only, whatever order they land in.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def get(self) -> T.StructType | None:
        return self.load()[0]

    def load(self) -> tuple[T.StructType | None, set[str]]:
        """The stored schema (None if unset) and the names of the runs it covers."""
        text = files.read_text(self.spark, f"{self.location}/schema.json")
        if text is None:
            return None, set()
        record = json.loads(text)
        return T.StructType.fromJson(json.loads(record["schema"])), set(record["runs"])

    def put(self, schema: T.StructType, runs: set[str]) -> None:
        record = {"schema": schema.json(), "runs": sorted(runs)}
        files.write_text(self.spark, f"{self.location}/schema.json", json.dumps(record))


def read_runs(spark: SparkSession, bronze_dir: str, schema: T.StructType | None = None,
              merge: bool = True) -> DataFrame:
    """Batch read of every run file under ``bronze_dir``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif merge:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(bronze_dir)


def run_folders(spark: SparkSession, bronze_dir: str) -> list[str]:
    """Run folder names under ``bronze_dir``, oldest first (names sort by run stamp)."""
    return [n for n in files.list_names(spark, bronze_dir) if not n.startswith((".", "_"))]


def runs_schema(spark: SparkSession, bronze_dir: str, runs: list[str]) -> T.StructType | None:
    """Union of the file schemas of the given runs (footers only)."""
    if not runs:
        return None
    paths = [f"{bronze_dir.rstrip('/')}/{r}" for r in runs]
    return (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
            .parquet(*paths).schema)


def evolve(stored: T.StructType | None, merged: T.StructType | None,
           newest: T.StructType | None) -> T.StructType:
    """Stored columns extended with new ones, in the newest run's order."""
    by_name = {}
    for schema in (merged, stored):
        for f in (schema.fields if schema is not None else []):
            by_name.setdefault(f.name, f)
    order: list[str] = []
    for schema in (newest, stored, merged):
        for f in (schema.fields if schema is not None else []):
            if f.name not in order:
                order.append(f.name)
    return T.StructType([by_name[n] for n in order])


def resolve(spark: SparkSession, bronze_dir: str, store: SchemaStore,
            mode: str = ADD_COLUMNS) -> T.StructType:
    """The schema to read ``bronze_dir`` with now, stored for the next run.

    Only runs that the stored schema does not cover yet are inspected, also when they land
    under an older name. Run folders without data files are left for later.
    ``add_columns`` returns (and stores) the evolved schema. ``rescue`` keeps the first
    schema it stored (see :func:`rescue_read`).
    """
    stored, covered = store.load()
    names = run_folders(spark, bronze_dir)
    fresh = [r for r in names if r not in covered and files.has_data(spark, f"{bronze_dir.rstrip('/')}/{r}")]
    runs = [r for r in names if r in covered or r in fresh]
    if mode == ADD_COLUMNS:
        merged = runs_schema(spark, bronze_dir, fresh)
        newest = None
        if fresh and fresh[-1] == runs[-1]:
            newest = merged if len(fresh) == 1 else runs_schema(spark, bronze_dir, runs[-1:])
        evolved = evolve(stored, merged, newest)
        if fresh:
            store.put(evolved, covered | set(fresh))
        return evolved
    if mode == RESCUE:
        if stored is None:
            stored = runs_schema(spark, bronze_dir, runs[:1])
            if stored is None:
                raise ValueError(f"no landed runs under {bronze_dir}")
            store.put(stored, set(runs[:1]))
        return stored
    raise ValueError(f"unknown schema mode {mode!r}")


def rescued_json(extra: list[Column]) -> Column:
    """Compact JSON object of the non-NULL extra columns; NULL when all are NULL."""
    if not extra:
        return F.lit(None).cast("string")
    text = F.to_json(F.struct(*extra))
    return F.when(text == F.lit("{}"), F.lit(None).cast("string")).otherwise(text)


def rescue_columns(df: DataFrame, stored: T.StructType) -> DataFrame:
    """The stored columns plus ``_rescued_data``, which holds what does not fit them.

    That is every other column, and each value of a column landed in another type that the
    stored type cannot hold: text that does not parse, or a number that would change.
    """
    landed = {f.name: f.dataType for f in df.schema.fields}
    keep, extra = [], []
    for f in stored.fields:
        if f.name == RESCUED:
            continue
        value = F.col(f.name) if f.name in landed else F.lit(None).cast(f.dataType)
        if f.name in landed and landed[f.name] != f.dataType:
            fitted = value.try_cast(f.dataType)
            fits = fitted.isNotNull()
            if not isinstance(landed[f.name], T.StringType):
                fits &= fitted.try_cast(landed[f.name]).eqNullSafe(value)
            extra.append(F.when(~fits, value).alias(f.name))
            value = F.when(fits, fitted)
        keep.append(value.alias(f.name))
    names = {f.name for f in stored.fields}
    extra += [F.col(c) for c in landed if c not in names and c != RESCUED]
    return df.select(*keep, rescued_json(extra).alias(RESCUED))


def same_typed(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Cut files or folders, in order, into stretches whose columns have the same types, with their schemas.

    A stretch that does not merge is halved, so a lasting type change costs a few more footer
    reads, however many runs there are.
    """
    if not paths:
        return []
    try:
        merged = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(*paths)
        return [(merged.schema, paths)]
    except (PySparkException, Py4JJavaError) as error:  # the latter when a task finds the conflict
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    half = len(paths) // 2
    return same_typed(spark, paths[:half]) + same_typed(spark, paths[half:])


def fitted_read(spark: SparkSession, paths: list[str], store: SchemaStore) -> DataFrame:
    """Read files of any schemas in the stored one, which gains columns that it lacks.

    A stored column keeps its type; values that do not fit it are in ``_rescued_data``.
    """
    parts = same_typed(spark, paths)
    stored, covered = store.load()
    schema = T.StructType(list(stored.fields) if stored else [])
    for landed, _ in parts:
        schema = T.StructType(schema.fields + [f for f in landed.fields if f.name not in schema.fieldNames()])
    if schema != stored:
        store.put(schema, covered)
    return reduce(DataFrame.unionByName, [
        rescue_columns(spark.read.schema(landed).option("recursiveFileLookup", "true").parquet(*part), schema)
        for landed, part in parts])


def evolving_read(spark: SparkSession, bronze_dir: str, store: SchemaStore) -> DataFrame:
    """Batch read of all runs with the evolved schema."""
    schema = resolve(spark, bronze_dir, store, ADD_COLUMNS)
    return read_runs(spark, bronze_dir, schema).select(*schema.fieldNames())


def rescue_read(spark: SparkSession, bronze_dir: str, store: SchemaStore) -> DataFrame:
    """Batch read of all runs against the stored schema, rescuing what does not fit it.

    The first run's schema is stored if none is yet.
    """
    runs = [r for r in run_folders(spark, bronze_dir) if files.has_data(spark, f"{bronze_dir.rstrip('/')}/{r}")]
    stored = resolve(spark, bronze_dir, store, RESCUE)
    parts = [
        rescue_columns(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*part), stored)
        for schema, part in same_typed(spark, [f"{bronze_dir.rstrip('/')}/{r}" for r in runs])]
    return reduce(DataFrame.unionByName, parts)
