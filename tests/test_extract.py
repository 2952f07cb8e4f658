import os

import pytest
from pyspark.sql import functions as F

from tessera.sources import extract, files
from tessera.sources.marks import MarkStore

SCHEMA = "id int, v int"


def _source(spark):
    return spark.createDataFrame([(1, 9), (2, 10), (3, 11), (4, None)], SCHEMA)


def test_strictly_above_mark_and_mark_moves(spark, scratch):
    marks = MarkStore(spark, f"{scratch}/control")
    marks.put("t", "10")
    r = extract.load_table(spark, _source(spark), extract.LoadSpec("t", "v"), marks,
                           f"{scratch}/bronze")
    assert r.rows_landed == 1 and marks.get("t") == "11"
    assert [row.v for row in spark.read.parquet(r.run_path).collect()] == [11]


def test_from_date_overrides_for_one_run_and_mark_never_lowers(spark, scratch):
    marks = MarkStore(spark, f"{scratch}/control")
    marks.put("t", "11")
    r = extract.load_table(spark, _source(spark), extract.LoadSpec("t", "v", from_date="9"),
                           marks, f"{scratch}/bronze")
    assert r.rows_landed == 2 and marks.get("t") == "11"


def test_nothing_above_mark_leaves_no_run_and_same_mark(spark, scratch):
    marks = MarkStore(spark, f"{scratch}/control")
    marks.put("t", "11")
    r = extract.load_table(spark, _source(spark), extract.LoadSpec("t", "v"), marks,
                           f"{scratch}/bronze")
    assert r.rows_landed == 0 and r.run_path is None and marks.get("t") == "11"
    assert files.list_names(spark, f"{scratch}/bronze/t") == []


def test_no_mark_means_full_load(spark, scratch):
    marks = MarkStore(spark, f"{scratch}/control")
    r = extract.load_table(spark, _source(spark), extract.LoadSpec("t", "v"), marks,
                           f"{scratch}/bronze")
    assert r.rows_landed == 4 and r.old_mark is None and marks.get("t") == "11"
    assert os.path.basename(r.run_path).startswith("t_")


def test_timestamp_marks_keep_microseconds_and_filter_is_pushed(spark, scratch):
    df = spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ'2025-01-01 00:00:00.000001' AS ts")
    path = f"{scratch}/src"
    df.write.parquet(path)
    src = spark.read.parquet(path)
    changed = extract.changed_rows(src, "ts", "2025-01-01 00:00:00")
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan
    marks = MarkStore(spark, f"{scratch}/control")
    marks.put("s", "2025-01-01 00:00:00")
    extract.load_table(spark, src, extract.LoadSpec("s", "ts"), marks, f"{scratch}/bronze")
    assert marks.get("s") == "2025-01-01 00:00:00.000001"


def test_conform_casts_to_sink_schema(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("7", True, "x")], "a string, b boolean, c string")
    target = T.StructType([T.StructField("b", T.BooleanType()), T.StructField("a", T.IntegerType()),
                           T.StructField("d", T.DateType())])
    row = extract.conform(df, target).first()
    assert tuple(row) == (True, 7, None)
    bad = spark.createDataFrame([("x",)], "a string")
    assert extract.conform(bad, target).first().a is None


def test_loop_rerun_lands_nothing_and_keeps_marks(spark, scratch):
    sources = {"a": _source(spark), "b": spark.createDataFrame([(1, 5)], SCHEMA)}
    specs = [extract.LoadSpec("a", "v"), extract.LoadSpec("b", "v")]
    marks = MarkStore(spark, f"{scratch}/control")
    first = extract.load_tables(spark, specs, lambda s, t: sources[t], marks, f"{scratch}/bronze")
    assert [(r.source_table, r.rows_landed, r.new_mark) for r in first] == [("a", 4, "11"), ("b", 1, "5")]
    again = extract.load_tables(spark, specs, lambda s, t: sources[t], marks, f"{scratch}/bronze")
    assert [(r.rows_landed, r.old_mark, r.new_mark) for r in again] == [(0, "11", "11"), (0, "5", "5")]
    assert len(files.list_names(spark, f"{scratch}/bronze/a")) == 1


def test_jdbc_options_partition_only_when_complete():
    import pytest
    from tessera.sources.jdbc import jdbc_options
    opts = jdbc_options("jdbc:x://h/db", "dbo", "dim_users")
    assert opts["dbtable"] == "dbo.dim_users" and "partitionColumn" not in opts
    ranged = jdbc_options("jdbc:x://h/db", "dbo", "fact_streams", partition_column="stream_id",
                          lower_bound="0", upper_bound="1000", num_partitions=8)
    assert ranged["numPartitions"] == "8" and ranged["partitionColumn"] == "stream_id"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", "dbo", "t", partition_column="id")


def test_landing_conforms_to_a_sink_schema(spark, scratch):
    from pyspark.sql import types as T
    marks = MarkStore(spark, f"{scratch}/control")
    sink = T.StructType([T.StructField("v", T.LongType()), T.StructField("id", T.StringType())])
    r = extract.load_table(spark, _source(spark), extract.LoadSpec("t", "v"), marks,
                           f"{scratch}/bronze", sink_schema=sink)
    landed = spark.read.parquet(r.run_path)
    assert landed.dtypes == [("v", "bigint"), ("id", "string")] and r.rows_landed == 4


def test_catalog_table_scan_sees_appended_rows(spark, scratch):
    from tessera.sources.tables import table_scan
    path = f"{scratch}/t"
    spark.range(2).write.parquet(path)
    spark.catalog.createTable("scan_t", path=path, source="parquet")
    spark.range(3).write.mode("append").parquet(path)
    assert table_scan(spark, "scan_t").count() == 5


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_ranges_over_skewed_keys_are_even_and_cover_every_row(spark, parts):
    from tessera.sources import ranges
    # Keys in two far-apart blocks, one key with a tenth of all rows, and rows without a key.
    keys = F.expr("CASE WHEN id % 10 = 0 THEN 7 WHEN id % 50 = 1 THEN NULL WHEN id % 3 = 0 THEN id ELSE 1000000000000 + id * id END")
    rows = spark.range(20000).select(keys.alias("k"), F.col("id").alias("v"))
    bounds = ranges.even_bounds(rows, "k", parts)
    held = [rows.where(c).count() for c in ranges.conditions("k", bounds)]
    assert sum(held) == 20000 and len(held) <= parts and max(held) <= 1.2 * 20000 / parts + 2000
    assert ranges.read_ranges(rows, "k", bounds).exceptAll(rows).isEmpty()
    numbered = {r[0]: r[1] for r in rows.groupBy(ranges.range_number("k", bounds)).count().collect()}
    assert [numbered.get(i, 0) for i in range(len(held))] == held
    assert ranges.even_bounds(rows.limit(0), "k") == []
