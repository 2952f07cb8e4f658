"""Structured Streaming flows from bronze runs to silver, staging and gold.

Every flow reads each new file exactly once (the file source's log in the checkpoint),
runs either once over what is new (``availableNow``) or continuously on a
processing-time trigger, and restarts from its checkpoint. Flows up to staging publish each
batch's files once, whatever was tried again: through the commit log of the file sink, which
the next flow reads, or by renaming a finished folder that a replay then leaves alone. So a
replayed batch never reaches the next flow twice.

* :func:`copy_flow` - stateless cleaning into an append-only table.
* :func:`fitted_flow` - the same for runs whose columns come, or change type, over time.
* :func:`first_seen_flow` - keeps the first row ever landed per key. The state store
  remembers what is kept; no table is searched.
* :func:`dedup_flow` - Spark's streaming deduplication, for inputs whose rows per key are
  interchangeable.
* :func:`rules_flow` - a staging step: rows failing a quality rule are set apart.
* :func:`change_flow` - type 1 / type 2 upserts into a :class:`KeyedTable`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import quality
from tessera.sources.schema import SchemaStore, fitted_read
from tessera.streaming.sinks import CODEC, BatchPartitionedTable, KeyedTable

Transform = Callable[[DataFrame], DataFrame]

#: Columns that staging adds: whether a row keeps all rules (a partition), and which it breaks.
ACCEPTED, BROKEN = "accepted", "broken_rules"


def file_stream(spark: SparkSession, bronze_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New run files under ``bronze_dir`` as a stream (subfolders searched)."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(bronze_dir)


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 table: str | None = None) -> DataFrame:
    """A Parquet table written by a flow, read as a stream of its new files.

    A table registered in the catalog is read by name; otherwise by path.
    """
    if table and spark.catalog.tableExists(table):
        return spark.readStream.table(table)
    return spark.readStream.schema(schema).parquet(path)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _run(writer, target: BatchPartitionedTable | KeyedTable, trigger: str | None) -> StreamingQuery:
    """Start a flow whose batches name their table; a restart without new files names it too."""
    query = _finish(_trigger(writer, trigger).start(), trigger)
    target.register()
    return query


def _finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    if trigger is None or trigger == "availableNow":
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def copy_flow(stream: DataFrame, transform: Transform, path: str, checkpoint: str,
              table: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Clean and append to a Parquet table; once over new files unless a trigger is given."""
    writer = (transform(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = _trigger(writer, trigger)
    query = writer.toTable(table) if table else writer.start()
    return _finish(query, trigger)


#: Bytes of landed files that one micro-batch takes, so that a first load runs in several.
BATCH_BYTES = 1 << 40
#: What Spark offers of any file; contents are read only if asked for.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def fitted_flow(spark: SparkSession, bronze_dir: str, store: SchemaStore, transform: Transform,
                target: BatchPartitionedTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Clean and append landed files of any schemas; a changed column stops no start.

    The stream carries file names only, each once. A batch reads its files by their own
    schemas and fits the values to the stored one (see :func:`~tessera.sources.schema.fitted_read`).
    """
    names = (spark.readStream.format("binaryFile").schema(FILE_COLUMNS).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").option("maxBytesPerTrigger", str(BATCH_BYTES)).load(bronze_dir).select("path"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The file source's own log holds these names on the driver as well.
        paths = sorted(row.path for row in batch.collect())
        if paths:
            target.write_once(transform(fitted_read(spark, paths, store)), batch_id)
            target.register()

    writer = names.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, target, trigger)


def first_seen_flow(stream: DataFrame, transform: Transform, keys: list[str], stamp: str,
                    target: BatchPartitionedTable, checkpoint: str,
                    trigger: str | None = None) -> StreamingQuery:
    """Keep the first landed row per key (NULL is a key), across micro-batches and restarts.

    A streaming aggregation holds, per key, the least ``(batch time, stamp, values)``. A batch puts
    out the keys it has touched; those whose row is from this very batch are new. Of rows with one
    stamp, the least by its values as text is kept. Values are held as text, so later runs may add
    columns at the end. The state grows with the kept keys, in as many parts as the first start set.
    """
    stream.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = transform(stream)
    values = [f for f in rows.schema.fields if f.name not in (*keys, stamp)]
    texts = F.array(*[F.col(f.name).cast("string") for f in values]).cast("array<string>")
    # Constant within a batch and kept in its log, so a replay sees the same time.
    timed = rows.select(*keys, F.current_timestamp().alias("_batch"), F.col(stamp).alias("_stamp"), texts.alias("_values"))
    kept = timed.groupBy(*keys).agg(F.min(F.struct("_batch", "_stamp", "_values")).alias("_first"), F.max("_batch").alias("_last"))
    parts = {f.name: F.get("_first._values", F.lit(i)).cast(f.dataType) for i, f in enumerate(values)}
    parts |= {stamp: F.col("_first._stamp")} | {k: F.col(k) for k in keys}

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("_first._batch = _last")
        target.write_once(new.select(*[parts[c].alias(c) for c in rows.columns]), batch_id)
        target.register()

    writer = kept.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, target, trigger)


def dedup_flow(stream: DataFrame, transform: Transform, keys: list[str], path: str,
               checkpoint: str, table: str | None = None,
               trigger: str | None = None) -> StreamingQuery:
    """Keep one row per key with Spark's streaming deduplication.

    Kept keys live in the state store (RocksDB) and never expire, so later runs and
    restarts add nothing for a kept key. Within one micro-batch the surviving row is
    whichever comes first, so use :func:`first_seen_flow` when the earliest landing
    must win; this flow suits inputs whose rows per key are interchangeable (exact
    repeats). The state's partition count is fixed by the first start.
    """
    deduped = transform(stream).dropDuplicates(keys)
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = _trigger(writer, trigger)
    query = writer.toTable(table) if table else writer.start()
    return _finish(query, trigger)


def rules_flow(stream: DataFrame, rules: quality.Rules, path: str, checkpoint: str,
               trigger: str | None = None) -> StreamingQuery:
    """Staging step: every row is stored once, apart by whether it keeps all rules.

    Rejected rows stay with the names of the rules they break, so drops can be counted at any
    time and a replayed batch cannot count them twice.
    """
    # A task keeps a file open for each of the two folders; otherwise it would sort all its rows by folder.
    stream.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    broken = F.array_compact(F.array(*[
        F.when(~quality.rule_passes(predicate), F.lit(name)) for name, predicate in rules.items()]).cast("array<string>"))
    staged = stream.withColumn(BROKEN, broken).withColumn(ACCEPTED, F.size(BROKEN) == 0)
    writer = (staged.writeStream.format("parquet").outputMode("append").partitionBy(ACCEPTED)
              .option("compression", CODEC).option("checkpointLocation", checkpoint).option("path", path))
    return _finish(_trigger(writer, trigger).start(), trigger)


def staged_rows(staged: DataFrame) -> DataFrame:
    """The rows of a staging table (read or streamed) that keep all rules, as they came."""
    return staged.where(F.col(ACCEPTED).cast("boolean")).drop(ACCEPTED, BROKEN)


def staged_counts(staged: DataFrame, rules: quality.Rules, table_name: str) -> DataFrame:
    """``(table_name, rule_name, passed, failed)`` of a staging table, for each rule."""
    kept = {name: f"NOT array_contains({BROKEN}, '{name}')" for name in rules}
    return quality.rule_metrics(staged, kept, table_name)


def change_flow(stream: DataFrame, transform: Transform, target: KeyedTable,
                checkpoint: str, metrics: BatchPartitionedTable | None = None,
                trigger: str | None = None) -> StreamingQuery:
    """Apply each micro-batch of change rows to a type 1 / type 2 target.

    The target's rules are checked on the incoming rows (failures counted per batch
    when ``metrics`` is given), and by the target on the rows it is about to store. A batch is
    read more than once, so the stream must not keep state.
    """
    rules = target.spec.rules

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch)
        if target.spec.scd_type == 2:
            # A history needs its rows several times. A type 1 merge reads only the keys beforehand,
            # which takes less than keeping whole rows.
            rows = rows.persist()
        try:
            if rules and metrics is not None:
                metrics.write_batch(quality.rule_metrics(rows, rules, target.spec.name), batch_id)
            target.upsert(quality.expect_all_or_drop(rows, rules), batch_id)
            target.register()
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, target, trigger)


def identity(df: DataFrame) -> DataFrame:
    return df
