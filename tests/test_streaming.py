from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import changes, reconcile
from tessera.sources.schema import SchemaStore
from tessera.streaming import flows, sinks
from tessera.streaming.sinks import BUCKET_COL, BatchPartitionedTable, KeyedTable, key_bucket

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType()),
                       T.StructField("landed", T.IntegerType())])


def _land(spark, bronze, name, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{bronze}/{name}")


def test_first_seen_across_runs_and_restarts(spark, scratch):
    bronze, target = f"{scratch}/bronze", BatchPartitionedTable(spark, f"{scratch}/silver")
    ckpt = f"{scratch}/ckpt"

    def run():
        flows.first_seen_flow(flows.file_stream(spark, bronze, SCHEMA), flows.identity, ["k"],
                              "landed", target, ckpt)

    _land(spark, bronze, "run1", [(1, "a", 1), (None, "n1", 1)])
    run()
    _land(spark, bronze, "run2", [(1, "b", 2), (2, "c", 2), (None, "n3", 2)])
    run()
    run()
    got = sorted((tuple(r) for r in target.read().select("k", "v").collect()), key=repr)
    assert got == sorted([(1, "a"), (None, "n1"), (2, "c")], key=repr)


def test_copy_flow_is_exactly_once_over_restarts(spark, scratch):
    bronze, out, ckpt = f"{scratch}/bronze", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, bronze, "run1", [(1, "a", 1), (1, "a", 1)])
    for _ in range(2):
        flows.copy_flow(flows.file_stream(spark, bronze, SCHEMA), flows.identity, out, ckpt)
    _land(spark, bronze, "run2", [(2, "b", 2)])
    flows.copy_flow(flows.file_stream(spark, bronze, SCHEMA), flows.identity, out, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [
        (1, "a", 1), (1, "a", 1), (2, "b", 2)]


def test_type2_flow_absorbs_late_and_replayed_runs(spark, scratch):
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"))
    bronze, ckpt = f"{scratch}/bronze", f"{scratch}/ckpt"
    target = KeyedTable(spark, f"{scratch}/gold", spec, buckets=4)

    def run():
        flows.change_flow(flows.file_stream(spark, bronze, SCHEMA), flows.identity, target, ckpt)

    _land(spark, bronze, "run1", [(1, "a", 10), (1, "c", 30)])
    run()
    _land(spark, bronze, "run2", [(1, "b", 20)])
    run()
    _land(spark, bronze, "run3", [(1, "b", 20)])
    run()
    got = sorted((tuple(r) for r in target.read().collect()), key=repr)
    assert got == sorted([(1, "a", 10, 10, 20), (1, "b", 20, 20, 30), (1, "c", 30, 30, None)],
                         key=repr)


def test_staging_sets_broken_rows_apart_and_counts_them(spark, scratch):
    bronze, staged, ckpt = f"{scratch}/bronze", f"{scratch}/staged", f"{scratch}/ckpt"
    rules = {"key": "k IS NOT NULL", "value": "v != 'b'"}
    _land(spark, bronze, "run1", [(1, "a", 1), (None, "x", 1), (2, "b", 1), (3, None, 1)])
    for _ in range(2):
        flows.rules_flow(flows.file_stream(spark, bronze, SCHEMA), rules, staged, ckpt)
    table = spark.read.parquet(staged)
    assert [tuple(r) for r in flows.staged_rows(table).collect()] == [(1, "a", 1)]
    assert {tuple(r)[1:] for r in flows.staged_counts(table, rules, "t").collect()} == {("key", 3, 1), ("value", 2, 2)}


def test_replayed_first_seen_batch_reaches_next_hop_once(spark, scratch):
    bronze, target = f"{scratch}/bronze", BatchPartitionedTable(spark, f"{scratch}/silver")
    _land(spark, bronze, "run1", [(1, "a", 1), (2, "b", 1)])

    def run(checkpoint):
        flows.first_seen_flow(flows.file_stream(spark, bronze, SCHEMA), flows.identity, ["k"], "landed", target, checkpoint)
        flows.rules_flow(flows.table_stream(spark, target.path, SCHEMA), {}, f"{scratch}/staged", f"{scratch}/next")

    run(f"{scratch}/ckpt")
    run(f"{scratch}/lost")  # a fresh checkpoint processes batch 0 again
    assert sorted(r.k for r in spark.read.parquet(f"{scratch}/staged").collect()) == [1, 2]


def test_first_seen_keeps_running_when_a_column_is_added(spark, scratch):
    bronze, target = f"{scratch}/bronze", BatchPartitionedTable(spark, f"{scratch}/silver")
    _land(spark, bronze, "run1", [(1, "a", 1)])
    wider = T.StructType([*SCHEMA.fields, T.StructField("w", T.DoubleType())])
    for schema in (SCHEMA, wider):
        flows.first_seen_flow(flows.file_stream(spark, bronze, schema), flows.identity, ["k"], "landed", target, f"{scratch}/ckpt")
        spark.createDataFrame([(1, "b", 2, 0.5), (2, "c", 2, 0.1)], wider).write.mode("overwrite").parquet(f"{bronze}/run2")
    assert {tuple(r) for r in target.read().select("k", "v", "landed", "w").collect()} == {(1, "a", 1, None), (2, "c", 2, 0.1)}


def test_reports_over_stored_gold_equal_batch_gold(spark, scratch):
    import datetime as dt

    from tessera.plans import layers, reports
    from tessera.streaming.lakehouse import Lakehouse, StoredGold

    ts = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 2, 1)
    landed = dt.datetime(2024, 2, 2)
    # Small made-up catalogue with a late re-send and a changed track.
    facts = spark.createDataFrame(
        [(1, 7, 10, 20240101, 30, ts, landed), (1, 7, 11, 20240101, 40, later, landed),
         (2, 8, 10, 20240101, 50, ts, landed), (3, None, None, None, None, None, landed)],
        "stream_id long, user_id long, track_id long, date_key int, listen_duration int, "
        "stream_timestamp timestamp_ntz, landed_at timestamp_ntz")
    tracks = spark.createDataFrame(
        [(10, "a-b", 100, 120, None, None, ts, landed), (10, "a-c", 100, 320, None, None, later, landed),
         (11, "x", 101, None, None, None, ts, landed)],
        "track_id long, track_name string, artist_id long, duration_sec int, release_date date, "
        "explicit boolean, updated_at timestamp_ntz, landed_at timestamp_ntz")
    artists = spark.createDataFrame(
        [(100, "A", "Pop", "Chile", ts, landed), (101, "B", "Rock", None, ts, landed)],
        "artist_id long, artist_name string, genre string, country string, "
        "updated_at timestamp_ntz, landed_at timestamp_ntz")
    lh = Lakehouse(spark, f"{scratch}/lake", buckets=4)
    for name, df in (("fact_streams", facts), ("dim_tracks", tracks), ("dim_artists", artists)):
        df.write.parquet(f"{lh.bronze(name)}/run1")
    lh.gold_streams(source="bronze")
    lh.gold_tracks()
    lh.gold_artists()
    stored = StoredGold(lh)
    got = reports.top_artists(stored.streams, stored.current_tracks, stored.current_artists)
    want = reports.top_artists(layers.gold_stream_latest(facts),
                               layers.gold_track_history(tracks).where("end_date IS NULL"),
                               layers.gold_artist_history(artists).where("end_date IS NULL"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    assert [tuple(r) for r in got.collect()] == [(1, 100, "A", 1), (2, 101, "B", 1)]


def test_state_store_dedup_keeps_keys_across_restarts(spark, scratch):
    bronze, out, ckpt = f"{scratch}/bronze", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        flows.dedup_flow(flows.file_stream(spark, bronze, SCHEMA), flows.identity, ["k"],
                         out, ckpt)

    _land(spark, bronze, "run1", [(1, "a", 1), (1, "a", 1), (None, "n1", 1)])
    run()
    _land(spark, bronze, "run2", [(1, "b", 2), (2, "c", 2), (None, "n3", 2)])
    run()
    run()
    got = sorted((tuple(r) for r in spark.read.parquet(out).select("k", "v").collect()), key=repr)
    assert got == sorted([(1, "a"), (None, "n1"), (2, "c")], key=repr)


def test_keyed_upsert_carries_untouched_keys_over(spark, scratch):
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"),
                              scd_type=1)
    target = KeyedTable(spark, f"{scratch}/gold", spec, buckets=2)
    target.upsert(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], SCHEMA), 0)
    target.upsert(spark.createDataFrame([(2, "B", 2), (2, "old", 0)], SCHEMA), 1)
    target.upsert(spark.createDataFrame([(2, "B", 2)], SCHEMA), 1)
    got = sorted(tuple(r) for r in target.read().collect())
    assert got == [(1, "a", 1), (2, "B", 2), (3, "c", 1)]


def test_stop_while_publishing_loses_no_key(spark, scratch, monkeypatch):
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"), scd_type=1)
    target = KeyedTable(spark, f"{scratch}/gold", spec, buckets=1)
    target.upsert(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA), 0)

    def stopped(self, staged):
        """Old buckets are deleted, new ones not yet moved in."""
        for bucket in Path(self.path).glob("key_bucket=*"):
            bucket.rename(f"{scratch}/gone")
        raise RuntimeError("stopped")

    batch = spark.createDataFrame([(2, "B", 2), (3, "c", 2)], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_publish", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            target.upsert(batch, 1)
    again = KeyedTable(spark, f"{scratch}/gold", spec, buckets=1)
    again.upsert(batch, 1)
    assert sorted(tuple(r) for r in again.read().collect()) == [(1, "a", 1), (2, "B", 2), (3, "c", 2)]


def test_batch_is_written_once_and_replaces_what_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "SMALL_BATCH", 2)
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"), scd_type=1)
    target, writes, write = KeyedTable(spark, f"{scratch}/gold", spec, buckets=2), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kw: (writes.append(path), write(self, path, *args, **kw))[1])
    target.upsert(spark.createDataFrame([(k, "a", 1) for k in range(20)], SCHEMA), 0)
    target.upsert(spark.createDataFrame([(k, "b", k % 3) for k in range(10)], SCHEMA), 1)  # a large batch
    target.upsert(spark.createDataFrame([(19, "c", 2), (None, "d", 2)], SCHEMA), 2)  # a small one
    assert len(writes) == 3
    expected = {(k, "b" if k < 10 and k % 3 else "a", max(1, k % 3) if k < 10 else 1) for k in range(19)} | {(19, "c", 2)}
    assert sorted(tuple(r) for r in target.read().collect()) == sorted(expected)
    stored = [f for f in Path(scratch).glob("gold*/**/*.parquet")]
    assert sum(spark.read.parquet(str(f)).count() for f in stored) == 20


def test_batch_without_news_writes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "SMALL_BATCH", 5)
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"), scd_type=1)
    target, writes, write = KeyedTable(spark, f"{scratch}/gold", spec, buckets=2), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kw: (writes.append(path), write(self, path, *args, **kw))[1])
    first = spark.createDataFrame([(k, "a" if k else None, 1) for k in range(12)], SCHEMA)
    target.upsert(first.unionByName(spark.createDataFrame([(k, "b", 1) for k in range(12, 120)], SCHEMA)), 0)
    target.upsert(first, 1)  # more keys than are looked up at once
    target.upsert(spark.createDataFrame([(3, "z", 0), (4, None, 1), (None, "n", 9)], SCHEMA), 2)  # older, lesser and without a key
    assert len(writes) == 1
    target.upsert(first.withColumn("landed", F.expr("landed + IF(k < 7, 1, -1)").cast("int")), 3)
    assert len(writes) == 2
    assert {tuple(r) for r in target.read().where("k < 12").collect()} == {(k, "a" if k else None, 2 if k < 7 else 1) for k in range(12)}
    assert target.read().count() == 120


def test_large_merge_sends_only_the_columns_of_the_table(spark, scratch):
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"), scd_type=1)
    target = KeyedTable(spark, f"{scratch}/gold", spec, buckets=2)
    merged = target._latest(spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], SCHEMA))
    before, *sent = merged._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert BUCKET_COL in before and len(sent) == 1 and BUCKET_COL not in sent[0] and "_part" not in sent[0]
    assert {tuple(r)[:3] for r in merged.collect()} == {(1, "b", 2), (2, "c", 1)}


def test_changed_column_stops_no_start_and_is_rescued(spark, scratch):
    bronze, target = f"{scratch}/bronze", BatchPartitionedTable(spark, f"{scratch}/silver")
    store = SchemaStore(spark, f"{scratch}/schema")
    runs = [("k int, v int", [(1, 10)]), ("k int, v int, w string", [(2, 20, "new")]), ("k long, v string", [(3, "30"), (4, "4:05")])]
    for together in (False, True):
        for i, (schema, rows) in enumerate(runs):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{bronze}/{together}{i}")
            if not together or i == 2:
                for _ in range(2):
                    flows.fitted_flow(spark, bronze, store, flows.identity, target, f"{scratch}/ckpt")
    got = sorted(tuple(r) for r in target.read().select("k", "v", "w", "_rescued_data").collect())
    assert [r[:2] for r in got] == [(k, v) for k, v in [(1, 10), (2, 20), (3, 30), (4, None)] for _ in range(2)]
    assert got[-1] == (4, None, None, '{"v":"4:05"}') and got[2] == (2, 20, "new", None)


def test_only_missed_rows_are_landed_again(spark):
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="at", columns=("k", "v", "at"), scd_type=1)
    rows = spark.range(2000).selectExpr("id AS k", "CAST(id % 7 AS string) AS v", "timestamp_ntz'2024-01-01' + make_dt_interval(id % 50) AS at", "1 AS run")
    source = rows.unionByName(rows.where("k < 3")).unionByName(rows.where("k = 5").withColumns({"k": F.lit(None).cast("long")}))
    landed = rows.where("k NOT IN (1, 77, 1500)").unionByName(rows.where("k = 9"))
    missed = reconcile.missed_rows(source, landed, spec)
    assert sorted(r.k for r in missed.collect()) == [1, 1, 77, 1500]
    gold = landed.where("k != 77").unionByName(rows.where("k = 1").withColumn("at", F.expr("at - INTERVAL 1 DAY")))
    assert {(r.k, r.problem) for r in reconcile.behind(missed, gold, spec).collect()} == {(1, "stale"), (77, "missing"), (1500, "missing")}
    assert reconcile.missed_rows(source, source, spec).isEmpty()


def test_broken_histories_leave_the_table_and_lose_no_row(spark, scratch):
    spec = changes.ChangeSpec(name="t", keys=("k",), sequence="landed", columns=("k", "v", "landed"))
    target = KeyedTable(spark, f"{scratch}/gold", spec, buckets=3)
    target.upsert(spark.createDataFrame([(k, "a", at) for k in range(6) for at in (10, 20, 30)], SCHEMA), 0)
    # Periods made wrong for the test: 1 overlaps, 2 has a gap, 3 has two open ones.
    end = F.expr("CASE WHEN k = 1 THEN end_date + 5 WHEN k = 2 THEN end_date - 5 WHEN k = 3 AND landed = 10 THEN NULL ELSE end_date END")
    rows = target.read().withColumn("end_date", end).cache()
    wrong = KeyedTable(spark, f"{scratch}/wrong", spec, buckets=3)
    rows.withColumn(BUCKET_COL, key_bucket(spec.keys, 3)).write.partitionBy(BUCKET_COL).parquet(wrong.path)
    broken = changes.broken_periods(wrong.read(), spec)
    assert {tuple(r) for r in broken.collect()} == {
        (1, "no overlap", 3), (2, "no gap", 3), (3, "one current version", 3), (3, "no overlap", 3)}
    wrong.quarantine(spark.createDataFrame(broken.collect()))
    assert {r.k for r in wrong.read().collect()} == {0, 4, 5} and changes.broken_periods(wrong.read(), spec).isEmpty()
    both = wrong.read().unionByName(wrong.read_quarantine())
    assert sorted(map(repr, both.collect())) == sorted(map(repr, rows.collect()))
    wrong.quarantine(spark.createDataFrame([(k,) for k in (0, 4, 5)], "k int"))  # every bucket is emptied
    assert wrong.read().isEmpty() and wrong.read_quarantine().count() == 18
