"""Idempotent targets for ``foreachBatch`` flows.

``foreachBatch`` is at-least-once: after a failure the last micro-batch runs again
with the same id. Both targets here turn that into an exactly-once effect.

``BatchPartitionedTable``
    Each micro-batch writes its rows into its own ``batch_id=<n>`` partition. A replay
    replaces what the first attempt wrote or, where other streams read the table, leaves a
    finished partition as it is.

``KeyedTable``
    A change-capture target (type 1 or type 2) partitioned by ``key_bucket`` =
    ``pmod(xxhash64(keys), buckets)``. A batch rewrites only the buckets its keys
    touch: its rows and the stored ones are re-derived together and written once, as a new
    version of these buckets. A type 1 batch that is small beside the table and brings nothing
    new, such as a run landed twice, writes nothing. A small file names the version in use of
    each bucket. It is replaced when the new version is whole, so a stop at any time leaves the
    old or the new table, and readers never see a mix; then the old version is removed.
    The re-derivation is a function of the set of change rows, so replaying a batch, or a
    run landing twice, changes nothing. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import changes, quality
from tessera.sources import files

BATCH_COL = "batch_id"
BUCKET_COL = "key_bucket"
VERSION_COL = "version"
#: Parts of a bucket that are merged, and stored, by tasks of their own.
BUCKET_PARTS = 16
#: Rows of a batch whose keys every executor can hold at once.
SMALL_BATCH = 200_000
#: A type 1 batch of up to so many small ones is first cut down to the rows that change the table,
#: if the table has ``LARGER`` times its rows.
PASSES, LARGER = 4, 10
#: Codec of the tables' files: about a fifth smaller than the default one, for as much time.
CODEC = "zstd"
#: Versions written by this process, which it may delete.
_WRITTEN: set[str] = set()


class BatchPartitionedTable:
    """Append-style target made replay-safe by one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def write_once(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch under its final name when it is whole; a replay changes nothing.

        A replayed batch is worked out all the same, as the stream's state is stored on the way.
        """
        path, staged = f"{self.path}/{BATCH_COL}={batch_id}", f"{self.path}/.{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", CODEC).parquet(staged)
        if files.exists(self.spark, path):
            files.remove_own(self.spark, staged)
        else:
            files.rename(self.spark, staged, path)

    def read_all(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)

    def read(self) -> DataFrame:
        return self.read_all().drop(BATCH_COL)

    def register(self) -> None:
        """Name the table in the session catalog (once there is data to describe)."""
        if self.name and self.exists():
            self.spark.catalog.refreshByPath(self.path)
            if not self.spark.catalog.tableExists(self.name):
                self.spark.catalog.createTable(self.name, path=self.path, source="parquet")
            else:
                self.spark.sql(f"REFRESH TABLE {self.name}")


def key_bucket(keys: tuple[str, ...], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class KeyedTable:
    """A change-capture target stored as Parquet, partitioned by key bucket.

    Buckets that have no version yet are read from ``path`` itself, where a table may have been
    written as a whole.
    """

    def __init__(self, spark: SparkSession, path: str, spec: changes.ChangeSpec,
                 buckets: int = 64, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.buckets = buckets
        self.name = name
        self.versions = f"{self.path}.versions"
        self.pointer = f"{self.versions}/_current.json"

    def _current(self) -> dict:
        """``buckets``: the version in use of each bucket, "" if it is empty; ``schema`` of the versions."""
        return json.loads(files.read_text(self.spark, self.pointer) or '{"buckets": {}}')

    def exists(self) -> bool:
        return files.exists(self.spark, self.pointer) or files.exists(self.spark, self.path)

    def _in_use(self, buckets: list[int] | None = None) -> list[tuple[str, T.StructType, str]]:
        """Folders that hold the rows in use, each with its columns and the condition that these rows meet."""
        current, parts = self._current(), []
        wanted = f"{BUCKET_COL} IN ({', '.join(map(str, buckets))})" if buckets else "true"
        if "schema" in current:
            by_version: dict[str, list[str]] = {}
            for bucket, version in current["buckets"].items():
                if version:
                    by_version.setdefault(version, []).append(bucket)
            used = " OR ".join(f"{VERSION_COL} = '{v}' AND {BUCKET_COL} IN ({', '.join(b)})" for v, b in by_version.items())
            parts.append((self.versions, T.StructType.fromJson(current["schema"]), f"({used or 'false'}) AND {wanted}"))
        if files.exists(self.spark, self.path):
            replaced = ", ".join(current["buckets"])
            rest = f"{BUCKET_COL} NOT IN ({replaced})" if replaced else "true"
            parts.append((self.path, self.spark.read.parquet(self.path).schema, f"{rest} AND {wanted}"))
        return parts

    def _stored(self, buckets: list[int] | None = None) -> DataFrame:
        rows = None
        for path, schema, condition in self._in_use(buckets):
            part = self.spark.read.schema(schema).parquet(path).where(condition).select(*self.spec.output_columns)
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def read(self) -> DataFrame:
        return self._stored()

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of change rows to the touched buckets."""
        spec = self.spec
        new_rows = batch.select(*spec.columns)
        # At most `buckets` small integers: the partitions this batch can change.
        found = new_rows.groupBy(key_bucket(spec.keys, self.buckets).alias(BUCKET_COL)).count().collect()
        touched = [r[BUCKET_COL] for r in found]
        if not touched:
            return
        stored, kept, rows = self._stored(touched) if self.exists() else None, None, sum(r["count"] for r in found)
        if stored is not None and spec.scd_type == 1 and (
                rows <= SMALL_BATCH or (rows <= PASSES * SMALL_BATCH and LARGER * rows <= stored.count())):
            self._upsert_changed(self._changed(stored, new_rows, rows).persist(), batch_id)
            return
        if stored is not None and spec.scd_type == 2:
            # Only the batch's keys are re-derived; other keys of the touched buckets are
            # carried over as stored, so the sort and window work scales with the batch.
            batch_keys = new_rows.select(*spec.keys).distinct()
            kept = stored.join(batch_keys, list(spec.keys), "left_anti")
            stored = stored.join(batch_keys, list(spec.keys), "left_semi")
        if spec.scd_type == 1:
            merged = self._latest(new_rows if stored is None else stored.unionByName(new_rows))
        else:
            merged = changes.merge_changes(stored, new_rows, spec).withColumn(BUCKET_COL, key_bucket(spec.keys, self.buckets))
        if kept is not None:
            merged = merged.unionByName(kept.withColumn(BUCKET_COL, key_bucket(spec.keys, self.buckets)))
        if spec.scd_type == 2:
            # Rebalancing keeps small buckets in one file and splits large ones over several tasks.
            merged = merged.hint("rebalance", BUCKET_COL)
        self._replace(quality.expect_all_or_drop(merged, spec.rules), touched, f"batch{batch_id}")

    def _changed(self, stored: DataFrame, new_rows: DataFrame, rows: int) -> DataFrame:
        """The latest rows of a type 1 batch's keys, as far as they are not stored already.

        Stored rows are looked up by as many keys at a time as every executor can hold, so they are not shuffled.
        """
        keys, parts = new_rows.select(*self.spec.keys).distinct(), -(-rows // SMALL_BATCH)
        part = F.pmod(F.xxhash64(*self.spec.keys), F.lit(parts))
        before = reduce(DataFrame.unionByName, [
            stored.join(F.broadcast(keys.where(part == n)), list(self.spec.keys), "left_semi") for n in range(parts)])
        return changes.latest_per_key(before.unionByName(new_rows), self.spec).exceptAll(before)

    def _upsert_changed(self, changed: DataFrame, batch_id: int) -> None:
        """Put changed rows, one a key, in place of the stored ones of their keys."""
        spec, bucket = self.spec, key_bucket(self.spec.keys, self.buckets)
        try:
            found = changed.groupBy(bucket.alias(BUCKET_COL)).count().collect()
            touched = [r[BUCKET_COL] for r in found]
            if not touched:
                return
            stored = self._stored(touched)
            if sum(r["count"] for r in found) <= SMALL_BATCH:
                kept = stored.join(F.broadcast(changed.select(*spec.keys)), list(spec.keys), "left_anti")
                merged = kept.unionByName(changed).withColumn(BUCKET_COL, bucket)
            else:
                merged = self._latest(stored.unionByName(changed))
            self._replace(quality.expect_all_or_drop(merged, spec.rules), touched, f"batch{batch_id}")
        finally:
            changed.unpersist()

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest row of each key, in tasks that hold parts of few buckets, so one shuffle serves merge and files."""
        bucket = key_bucket(self.spec.keys, self.buckets)
        part = F.pmod(F.xxhash64(*self.spec.keys, F.lit(1)), F.lit(BUCKET_PARTS)).cast("int")
        # Both follow from the keys, so they are worked out again after the shuffle instead of being sent.
        dealt = rows.repartition(bucket, part).withColumns({BUCKET_COL: bucket, "_part": part})
        return changes.latest_per_key(dealt, self.spec, (BUCKET_COL, "_part")).drop("_part")

    def _replace(self, rows: DataFrame, touched: list[int], label: str) -> None:
        """Store whole buckets as a new version and use it from then on."""
        version = f"{label}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.versions}/{VERSION_COL}={version}"
        rows.write.partitionBy(BUCKET_COL).option("compression", CODEC).parquet(folder)
        _WRITTEN.add(folder)
        filled = {name.split("=")[1] for name in files.list_names(self.spark, folder) if name.startswith(BUCKET_COL)}
        old = self._current()["buckets"]
        new = {str(b): version if str(b) in filled else "" for b in touched}
        schema = T.StructType([f for f in rows.schema if f.name != BUCKET_COL]).add(VERSION_COL, T.StringType()).add(BUCKET_COL, T.IntegerType())
        files.write_text(self.spark, self.pointer, json.dumps({"buckets": old | new, "schema": schema.jsonValue()}))
        self._publish({b: old.get(b) for b in new})

    def _publish(self, replaced: dict[str, str | None]) -> None:
        """Free what buckets held before, and name the new version in the session catalog."""
        for bucket, version in replaced.items():
            folder = f"{self.versions}/{VERSION_COL}={version}"
            old = f"{folder if version else self.path}/{BUCKET_COL}={bucket}"
            if version and folder in _WRITTEN:
                files.remove_own(self.spark, old)
            elif version != "" and files.exists(self.spark, old):
                self.spark.read.parquet(old).limit(0).write.mode("overwrite").parquet(old)
        for path in (self.versions, self.path):
            self.spark.catalog.refreshByPath(path)
        self.register()

    def read_quarantine(self) -> DataFrame:
        """Rows set apart by :meth:`quarantine`; a move that was tried again counts once."""
        return self.spark.read.parquet(f"{self.path}.quarantine").distinct()

    def quarantine(self, broken: DataFrame) -> None:
        """Move all rows of the given keys to the quarantine table.

        They are stored there before they leave this table, so a stop in between loses none.
        """
        keys = broken.select(*self.spec.keys).distinct()
        touched = [r[0] for r in keys.select(key_bucket(self.spec.keys, self.buckets)).distinct().collect()]
        if not touched:
            return
        stored = self._stored(touched)
        stored.join(keys, list(self.spec.keys), "left_semi").write.mode("append").parquet(f"{self.path}.quarantine")
        rest = stored.join(keys, list(self.spec.keys), "left_anti").withColumn(BUCKET_COL, key_bucket(self.spec.keys, self.buckets))
        self._replace(rest.hint("rebalance", BUCKET_COL), touched, "quarantine")

    def register(self) -> None:
        """Name the rows in use as a view of the session catalog."""
        if not self.name or not self.exists():
            return
        if self.spark.catalog.tableExists(self.name) and self.spark.catalog.getTable(self.name).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {self.name}")  # an external table over one folder; its files stay
        columns = ", ".join(f"`{c}`" for c in self.spec.output_columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS " + " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{path}` WHERE {condition}" for path, _, condition in self._in_use()))
