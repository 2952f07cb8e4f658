"""Extract jobs over a folder of source tables.

The folder's tables stand for the relational source (``dim_*``, ``fact_streams``)
and for the two control inputs: ``load_specs`` (the loop input) and ``cdc_marks``
(the marks as last stored). Each job gets a fresh bronze and control folder in the
shared work area, seeds the control folder from ``cdc_marks`` and then runs the
extract as a load would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import work_dir
from tessera.sources import extract, ranges, tables
from tessera.sources.marks import MarkStore


class ExtractJob:
    """Bronze and control folders of one extract run over ``folder``'s tables."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark = spark
        self.folder = folder
        self.root = root or work_dir(spark, "extract")
        self.bronze = f"{self.root}/bronze"
        self.marks = MarkStore(spark, f"{self.root}/control")

    def seed_marks(self) -> None:
        self.marks.seed(tables.read_table(self.spark, self.folder, tables.CDC_MARKS))

    def specs(self) -> list[extract.LoadSpec]:
        return extract.read_specs(tables.read_table(self.spark, self.folder, tables.LOAD_SPECS))

    def spec(self, table: str) -> extract.LoadSpec:
        for s in self.specs():
            if s.source_table == table:
                return s
        raise KeyError(f"no load spec for {table}")

    def source(self, schema: str, table: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, table)

    def load(self, spec: extract.LoadSpec, store_mark: bool = True,
             sink_schema: T.StructType | None = None) -> extract.LoadResult:
        src = self.source(spec.source_schema, spec.source_table)
        return extract.load_table(self.spark, src, spec, self.marks, self.bronze,
                                  store_mark=store_mark, sink_schema=sink_schema)

    def landed(self, result: extract.LoadResult) -> DataFrame:
        """The rows a load landed, read back from its run folder (none if skipped)."""
        src = self.source("dbo", result.source_table)
        if result.run_path is None:
            return src.limit(0)
        return self.spark.read.schema(src.schema).parquet(result.run_path)


def extract_above_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows the next extract sends: ``stream_timestamp`` strictly after the
    stored ``fact_streams`` mark."""
    marks = tables.read_table(spark, folder, tables.CDC_MARKS)
    row = marks.where(F.col("source_table") == tables.STREAMS).select("cdc").first()
    facts = tables.read_table(spark, folder, tables.STREAMS)
    return extract.changed_rows(facts, "stream_timestamp", None if row is None else row["cdc"])


def backfill_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Re-extract ``dim_tracks`` from its spec's ``from_date``; the mark never lowers."""
    job = ExtractJob(spark, folder)
    job.seed_marks()
    return job.landed(job.load(job.spec(tables.TRACKS)))


def source_full_scan(spark: SparkSession, folder: str) -> DataFrame:
    """First load of ``dim_date``, which has no stored mark: every row lands."""
    job = ExtractJob(spark, folder)
    job.seed_marks()
    return job.landed(job.load(job.spec(tables.DATES)))


def incremental_load_one_table(spark: SparkSession, folder: str, schema: str = "dbo",
                               table: str = tables.USERS, cdc_col: str = "updated_at",
                               from_date: str = "") -> DataFrame:
    """Single-table entry point: land one table's changes since its mark."""
    job = ExtractJob(spark, folder)
    job.seed_marks()
    return job.landed(job.load(extract.LoadSpec(table, cdc_col, schema, from_date)))


#: Sink types of the track table where they differ from the source's.
TRACK_SINK_TYPES = {"track_name": T.VarcharType(30), "duration_sec": T.LongType(),
                    "release_date": T.TimestampNTZType(), "landed_at": T.DateType()}


def load_with_type_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """First load of ``dim_tracks`` into a sink with declared column types."""
    job = ExtractJob(spark, folder)
    source = job.source("dbo", tables.TRACKS)
    sink = T.StructType([T.StructField(f.name, TRACK_SINK_TYPES.get(f.name, f.dataType)) for f in source.schema])
    result = job.load(extract.LoadSpec(tables.TRACKS, "updated_at"), sink_schema=sink)
    return extract.conform(source.limit(0), sink) if result.run_path is None else spark.read.parquet(result.run_path)


#: Tables loaded whole by ranges of their key.
RANGE_KEYS = {tables.USERS: "user_id", tables.ARTISTS: "artist_id", tables.TRACKS: "track_id", tables.STREAMS: "stream_id"}


def parallel_full_load(spark: SparkSession, folder: str, parts: int = 16) -> DataFrame:
    """Land each table whole, as one run read by key ranges of about equal size; what each range holds."""
    job = ExtractJob(spark, folder)
    found = None
    for table, key in RANGE_KEYS.items():
        source = job.source("dbo", table)
        bounds = ranges.even_bounds(source, key, parts)
        run = f"{job.bronze}/{table}/{table}_{extract.run_stamp()}"
        extract.land(ranges.read_ranges(source, key, bounds), run)
        landed = spark.read.schema(source.schema).parquet(run)
        edges = F.array(F.lit(None), *map(F.lit, bounds), F.lit(None)).cast("array<bigint>")
        rows = (landed.groupBy(ranges.range_number(key, bounds).alias("range_no")).agg(F.count("*").alias("row_count"))
                .select(F.lit(table).alias("source_table"), "range_no", F.get(edges, F.col("range_no")).alias("lower"),
                        F.get(edges, F.col("range_no") + 1).alias("upper"), "row_count"))
        found = rows if found is None else found.unionByName(rows)
    return found


def incremental_load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The extract loop over every load spec: ``source_table, rows_landed, old_mark,
    new_mark`` per spec."""
    job = ExtractJob(spark, folder)
    job.seed_marks()
    results = extract.load_tables(spark, job.specs(), job.source, job.marks, job.bronze)
    return extract.results_frame(spark, results)
