"""The bronze -> silver -> gold flows of the music-streaming lakehouse.

A :class:`Lakehouse` names the folders of one deployment under a root:

``bronze/<table>/<run>/``     landed runs (written by the extract)
``silver/<table>/``           cleaned tables
``staging/<table>/``          silver rows with the rules they break; gold takes those that break none
``gold/<table>/``             change-capture targets
``checkpoints/<flow>/``       one checkpoint per flow
``schemas/<table>/``          stored bronze schemas
``metrics/<flow>/``           rule failure counts per micro-batch

Each flow runs once over what is new by default or continuously with
``trigger="10 seconds"``-style processing-time triggers. Methods return the streaming query;
``read_*`` methods read the results. ``refresh`` passes what has landed through silver and staging
to gold, for all five tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import changes, quality, reconcile
from tessera.plans import layers
from tessera.sources import extract, files
from tessera.sources import schema as schemas
from tessera.sources import tables
from tessera.streaming import flows
from tessera.streaming.sinks import BATCH_COL, BatchPartitionedTable, KeyedTable


#: Per source table: the silver table that keeps all its rows, how it is cleaned, and the gold table.
CHAINS = {
    tables.USERS: ("user_changes", layers.clean_users, layers.USER_HISTORY),
    tables.ARTISTS: ("artist_changes", layers.clean_artists, layers.ARTIST_HISTORY),
    tables.TRACKS: ("tracks", layers.clean_tracks, layers.TRACK_HISTORY),
    tables.DATES: ("dates", layers.clean_dates, layers.DATE_HISTORY),
    tables.STREAMS: ("streams", layers.clean_streams, layers.STREAM_LATEST),
}


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                      f"LOCATION '{self.root}/catalog/{database}.db'")

    # ------------------------------------------------------------ folders
    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver_path(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold_path(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def checkpoint(self, flow: str) -> str:
        return f"{self.root}/checkpoints/{flow}"

    def metrics(self, flow: str) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.root}/metrics/{flow}")

    def table_name(self, layer: str, table: str) -> str | None:
        return f"{self.database}.{layer}_{table}" if self.database else None

    def bronze_schema(self, table: str, mode: str = schemas.ADD_COLUMNS) -> T.StructType:
        store = schemas.SchemaStore(self.spark, f"{self.root}/schemas/{table}")
        return schemas.resolve(self.spark, self.bronze(table), store, mode)

    def bronze_stream(self, table: str, max_files: int | None = None) -> DataFrame:
        return flows.file_stream(self.spark, self.bronze(table), self.bronze_schema(table),
                                 max_files)

    def _partitioned(self, layer: str, table: str) -> BatchPartitionedTable:
        path = self.silver_path(table) if layer == "silver" else f"{self.root}/{layer}/{table}"
        return BatchPartitionedTable(self.spark, path, self.table_name(layer, table))

    # -------------------------------------------------------------- silver
    def silver_users(self, trigger: str | None = None) -> StreamingQuery:
        """Users: upper-cased names, first row ever landed per ``user_id``."""
        return flows.first_seen_flow(
            self.bronze_stream(tables.USERS), layers.clean_users, ["user_id"],
            layers.LANDED_AT, self._partitioned("silver", "users"),
            self.checkpoint("silver_users"), trigger)

    def silver_user_versions(self, trigger: str | None = None) -> StreamingQuery:
        """Users keeping every version: first row per ``(user_id, updated_at)``."""
        return flows.first_seen_flow(
            self.bronze_stream(tables.USERS), layers.clean_users, ["user_id", "updated_at"],
            layers.LANDED_AT, self._partitioned("silver", "user_versions"),
            self.checkpoint("silver_user_versions"), trigger)

    def silver_artists(self, trigger: str | None = None) -> StreamingQuery:
        return flows.first_seen_flow(
            self.bronze_stream(tables.ARTISTS), layers.clean_artists, ["artist_id"],
            layers.LANDED_AT, self._partitioned("silver", "artists"),
            self.checkpoint("silver_artists"), trigger)

    def first_seen_streams(self, trigger: str | None = None) -> StreamingQuery:
        """Listening events: first landed row per ``stream_id``."""
        return flows.first_seen_flow(
            self.bronze_stream(tables.STREAMS), layers.clean_streams, ["stream_id"],
            layers.LANDED_AT, self._partitioned("silver", "streams_first_seen"),
            self.checkpoint("silver_streams_first_seen"), trigger)

    def silver(self, table: str, trigger: str | None = None) -> StreamingQuery:
        """All landed rows of a source table, cleaned; what did not fit a column is in ``_rescued_data``."""
        short, clean, _ = CHAINS[table]
        store = schemas.SchemaStore(self.spark, f"{self.root}/schemas/silver_{short}")
        query = flows.fitted_flow(
            self.spark, self.bronze(table), store, lambda rows: layers.with_rescued(rows, clean),
            self._partitioned("silver", short), self.checkpoint(f"silver_{short}"), trigger)
        self._add_new_columns("silver", short)
        return query

    def silver_tracks(self, trigger: str | None = None) -> StreamingQuery:
        """Tracks: duration band added, hyphens in titles replaced; nothing dropped."""
        return self.silver(tables.TRACKS, trigger)

    def silver_dates(self, trigger: str | None = None) -> StreamingQuery:
        return self.silver(tables.DATES, trigger)

    def silver_streams(self, trigger: str | None = None) -> StreamingQuery:
        return self.silver(tables.STREAMS, trigger)

    def _add_new_columns(self, layer: str, short: str) -> None:
        """Let the catalog table show columns that later runs added to its files."""
        name = self.table_name(layer, short)
        if not name or not self.spark.catalog.tableExists(name):
            return
        on_disk = self.read_copied(short).schema
        known = {f.name for f in self.spark.table(name).schema.fields}
        new = [f for f in on_disk.fields if f.name not in known]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")

    # ------------------------------------------------------------- staging
    def staging_path(self, short: str) -> str:
        return f"{self.root}/staging/{short}"

    def stage(self, short: str, rules: quality.Rules, trigger: str | None = None) -> StreamingQuery:
        """Check the new rows of a silver table; rows that break a rule stay in staging."""
        return flows.rules_flow(self._copied_stream(short), rules, self.staging_path(short),
                                self.checkpoint(f"staging_{short}"), trigger)

    def staging_users(self, trigger: str | None = None) -> StreamingQuery:
        """Silver users passing the key rule."""
        return self.stage("users", layers.USER_RULES, trigger)

    # ---------------------------------------------------------------- gold
    def keyed(self, spec) -> KeyedTable:
        return KeyedTable(self.spark, self.gold_path(spec.name), spec, self.buckets,
                          self.table_name("gold", spec.name))

    def merge(self, short: str, spec, trigger: str | None = None) -> StreamingQuery:
        """Apply the staged rows of a table that break no rule to a gold table."""
        path = self.staging_path(short)
        staged = flows.staged_rows(flows.table_stream(self.spark, path, self._schema(path)))
        return flows.change_flow(staged, flows.identity, self.keyed(spec),
                                 self.checkpoint(f"{spec.name}_from_{short}"), None, trigger)

    def _gold(self, table: str, source: str, trigger: str | None) -> StreamingQuery:
        """A gold table straight from bronze runs or from silver; drops are counted per batch."""
        short, clean, spec = CHAINS[table]
        stream = self.bronze_stream(table) if source == "bronze" else self._copied_stream(short)
        return flows.change_flow(stream, clean, self.keyed(spec), self.checkpoint(f"{spec.name}_from_{source}"),
                                 self.metrics(spec.name) if spec.rules else None, trigger)

    def gold_streams(self, trigger: str | None = None, source: str = "silver") -> StreamingQuery:
        """Type 1 fact: latest version per ``stream_id`` from the silver copy (or bronze)."""
        return self._gold(tables.STREAMS, source, trigger)

    def gold_users(self, trigger: str | None = None) -> StreamingQuery:
        """Type 2 users from bronze runs."""
        return self._gold(tables.USERS, "bronze", trigger)

    def gold_tracks(self, trigger: str | None = None) -> StreamingQuery:
        """Type 2 tracks from bronze runs, cleaned as silver cleans them."""
        return self._gold(tables.TRACKS, "bronze", trigger)

    def gold_artists(self, trigger: str | None = None) -> StreamingQuery:
        """Type 2 artists from bronze runs."""
        return self._gold(tables.ARTISTS, "bronze", trigger)

    def gold_dates(self, trigger: str | None = None) -> StreamingQuery:
        """Type 2 calendar rows keyed by ``date_key``, sequenced by ``date``."""
        return self._gold(tables.DATES, "bronze", trigger)

    def refresh(self, parallel: bool = True) -> dict[str, int]:
        """Pass what has landed through silver, staging and gold, one layer after the other.

        Flows of one layer are independent, so with ``parallel`` they run as concurrent
        streaming queries (one driver thread each) and share the cluster. Tables whose
        bronze folder is still empty are skipped. Returns the number of input rows each
        flow processed in this refresh.
        """
        ready = [table for table in CHAINS if schemas.run_folders(self.spark, self.bronze(table))]
        steps = {
            "silver": self.silver,
            "staging": lambda table: self.stage(CHAINS[table][0], changes.applicable(CHAINS[table][2])),
            "gold": lambda table: self.merge(CHAINS[table][0], CHAINS[table][2]),
        }
        processed: dict[str, int] = {}
        for layer, run in steps.items():
            def go(table, layer=layer, run=run):
                return f"{layer}_{CHAINS[table][0]}", sum(p.get("numInputRows", 0) for p in run(table).recentProgress)

            if parallel and len(ready) > 1:
                with ThreadPoolExecutor(max_workers=len(ready)) as pool:
                    processed.update(pool.map(go, ready))
            else:
                processed.update(map(go, ready))
        return processed

    def repair(self, table: str, source: DataFrame) -> DataFrame:
        """Land source rows that earlier loads have missed, as a run of their own; marks stay.

        Returns the keys that the type 1 gold table lacked or held in an older version (see
        :func:`~tessera.operators.reconcile.behind`). The next flows over bronze mend gold.
        """
        spec = CHAINS[table][2]
        run = f"{self.bronze(table)}/{table}_repair_{extract.run_stamp()}"
        landed = self.spark.read.schema(self.bronze_schema(table)).option("recursiveFileLookup", "true").parquet(self.bronze(table))
        gold = self.read_gold(spec)
        # Rows older than the stored version cannot change gold; those as old may win a tie.
        newer = (reconcile.missed_rows(source, landed, spec).alias("r")
                 .join(gold.select(*spec.keys, F.col(spec.sequence).alias("_stored")), list(spec.keys), "left")
                 .where(F.col("_stored").isNull() | (F.col(spec.sequence) >= F.col("_stored")))
                 .select(*source.columns, "_stored").persist())
        report = f"{self.root}/repairs/{table}/{run.rsplit('_', 1)[-1]}"
        try:
            extract.land(newer.select(*source.columns), run)
            known = newer.where("_stored IS NOT NULL").select(*spec.keys, F.col("_stored").alias(spec.sequence)).distinct()
            reconcile.behind(newer, known, spec).write.parquet(report)
        finally:
            newer.unpersist()
        found = self.spark.read.parquet(report)
        if self.spark.read.schema(source.schema).parquet(run).isEmpty():
            files.remove_own(self.spark, run)
        return found

    def check_history(self, spec) -> DataFrame:
        """Check the stored periods of a type 2 table and set keys with broken ones apart.

        Returns the rules that each such key breaks (see :func:`~tessera.operators.changes.broken_periods`).
        """
        report = f"{self.root}/broken/{spec.name}/{extract.run_stamp()}"
        changes.broken_periods(self.read_gold(spec), spec).write.parquet(report)
        found = self.spark.read.parquet(report)
        self.keyed(spec).quarantine(found)
        return found

    def _schema(self, path: str) -> T.StructType:
        return self.spark.read.option("mergeSchema", "true").parquet(path).schema

    def _copied_stream(self, short: str) -> DataFrame:
        path = self.silver_path(short)
        schema = T.StructType([f for f in self._schema(path) if f.name != BATCH_COL])
        return flows.table_stream(self.spark, path, schema)

    # ---------------------------------------------------------------- reads
    def read_copied(self, short: str) -> DataFrame:
        """A silver table that holds all landed rows."""
        return self._partitioned("silver", short).read()

    def read_first_seen(self, short: str) -> DataFrame:
        return self._partitioned("silver", short).read()

    def _staged(self, short: str) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.staging_path(short))

    def read_staging(self, short: str) -> DataFrame:
        return flows.staged_rows(self._staged(short))

    def staging_counts(self, short: str, rules: quality.Rules, table_name: str) -> DataFrame:
        """Rows that passed and failed each rule in staging."""
        return flows.staged_counts(self._staged(short), rules, table_name)

    def read_gold(self, spec) -> DataFrame:
        return self.keyed(spec).read()

    def read_metrics(self, flow: str) -> DataFrame:
        return self.metrics(flow).read_all()


class StoredGold(layers.Gold):
    """The gold tables a :class:`Lakehouse` keeps current, for reports to read.

    It offers the same properties as the batch-built :class:`~tessera.plans.layers.Gold`,
    so every report in :mod:`tessera.plans.reports` runs unchanged over the stored
    tables instead of re-deriving gold from the landed rows.
    """

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse.spark, lakehouse.root)
        self.lakehouse = lakehouse

    @property
    def users(self) -> DataFrame:
        return self.lakehouse.read_gold(layers.USER_HISTORY)

    @property
    def artists(self) -> DataFrame:
        return self.lakehouse.read_gold(layers.ARTIST_HISTORY)

    @property
    def tracks(self) -> DataFrame:
        return self.lakehouse.read_gold(layers.TRACK_HISTORY)

    @property
    def dates(self) -> DataFrame:
        return self.lakehouse.read_gold(layers.DATE_HISTORY)

    @property
    def streams(self) -> DataFrame:
        return self.lakehouse.read_gold(layers.STREAM_LATEST)
