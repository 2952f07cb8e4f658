from pathlib import Path

from tessera.sources import schema as schemas


def _runs(spark, root):
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{root}/run_1")
    spark.createDataFrame([(2, 5, "b")], "k int, z int, v string").write.parquet(f"{root}/run_2")


def test_add_columns_mode_takes_new_columns_in_source_order(spark, scratch):
    bronze = f"{scratch}/bronze"
    _runs(spark, bronze)
    store = schemas.SchemaStore(spark, f"{scratch}/schema")
    df = schemas.evolving_read(spark, bronze, store)
    assert df.columns == ["k", "z", "v"]
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(
        [(1, None, "a"), (2, 5, "b")], key=repr)
    assert store.get().fieldNames() == ["k", "z", "v"]


def test_rescue_mode_keeps_stored_schema(spark, scratch):
    bronze = f"{scratch}/bronze"
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{bronze}/run_1")
    store = schemas.SchemaStore(spark, f"{scratch}/schema")
    schemas.resolve(spark, bronze, store, schemas.RESCUE)
    spark.createDataFrame([(2, 5, "b"), (3, None, "c")], "k int, z int, v string").write.parquet(
        f"{bronze}/run_2")
    df = schemas.rescue_read(spark, bronze, store)
    assert df.columns == ["k", "v", "_rescued_data"]
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([(1, "a", None), (2, "b", '{"z":5}'), (3, "c", None)], key=repr)


def test_late_run_under_an_older_name_adds_its_columns(spark, scratch):
    bronze = f"{scratch}/bronze"
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{bronze}/run_2")
    store = schemas.SchemaStore(spark, f"{scratch}/schema")
    schemas.resolve(spark, bronze, store)
    spark.createDataFrame([(2, "b", 5)], "k int, v string, late int").write.parquet(f"{bronze}/run_1")
    df = schemas.evolving_read(spark, bronze, store)
    assert sorted((tuple(r) for r in df.collect()), key=repr) == [(1, "a", None), (2, "b", 5)]


def test_run_folder_without_files_is_left_for_later(spark, scratch):
    bronze = f"{scratch}/bronze"
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{bronze}/run_1")
    (Path(bronze) / "run_2").mkdir()
    store = schemas.SchemaStore(spark, f"{scratch}/schema")
    assert schemas.resolve(spark, bronze, store).fieldNames() == ["k", "v"]
    assert schemas.resolve(spark, bronze, store).fieldNames() == ["k", "v"]
    spark.createDataFrame([(2, 5)], "k int, z int").write.mode("append").parquet(f"{bronze}/run_2")
    assert set(schemas.resolve(spark, bronze, store).fieldNames()) == {"k", "v", "z"}


def test_values_of_a_changed_type_are_fitted_or_rescued(spark, scratch):
    bronze = f"{scratch}/bronze"
    store = schemas.SchemaStore(spark, f"{scratch}/schema")
    spark.createDataFrame([(1, 7)], "k int, v int").write.parquet(f"{bronze}/run_1")
    spark.createDataFrame([(2, "8"), (3, "5:07"), (4, None)], "k int, v string").write.parquet(f"{bronze}/run_2")
    spark.createDataFrame([(5, 9.0, "x"), (6, 9.5, None)], "k int, v double, more string").write.parquet(f"{bronze}/run_3")
    df = schemas.rescue_read(spark, bronze, store)
    assert df.schema["v"].dataType.simpleString() == "int"
    assert sorted(map(tuple, df.collect())) == [
        (1, 7, None), (2, 8, None), (3, None, '{"v":"5:07"}'), (4, None, None), (5, 9, '{"more":"x"}'), (6, None, '{"v":9.5}')]
