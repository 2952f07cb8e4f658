from pyspark.sql import functions as F

from tessera.functions import columns as C


def test_duration_bands_edges_and_null(spark):
    df = spark.createDataFrame([(149,), (150,), (299,), (300,), (None,), (0,)], "d int")
    got = [r[0] for r in df.select(C.duration_flag("d")).collect()]
    assert got == ["low", "medium", "medium", "high", "high", "low"]


def test_hyphens_become_single_spaces(spark):
    df = spark.createDataFrame([("a-b--c",), ("-x-",), (None,), ("em—dash-x",)], "t string")
    got = [r[0] for r in df.select(C.replace_hyphens("t")).collect()]
    assert got == ["a b  c", " x ", None, "em—dash x"]


def test_full_unicode_upper_case(spark):
    df = spark.createDataFrame([("straße",), ("ılık",), ("мир",), (None,), ("\tab ",)], "n string")
    got = [r[0] for r in df.select(C.upper_name("n")).collect()]
    assert got == ["STRASSE", "ILIK", "МИР", None, "\tAB "]


def test_email_pattern_with_final_line_feed(spark):
    # Made-up addresses for the test.
    values = ["a@b.co", "a@b.c", None, "a@b.co\n", "a@b.co\r\n", " a@b.co", "ab.co", "A@B.CO"]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [r[0] for r in df.select(C.is_valid_email("e")).collect()]
    assert got == [True, False, False, True, False, False, False, True]


def test_fill_numeric_nulls_only(spark):
    df = spark.createDataFrame([(None, None, None, None)], "a int, s string, d date, b boolean")
    row = C.fill_numeric_nulls(df).first()
    assert (row.a, row.s, row.d, row.b) == (0, None, None, None)


def test_drop_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert C.drop_columns(df, ["b", "_rescued_data"]).columns == ["a"]


def test_release_year(spark):
    df = spark.createDataFrame([("2020-04-07",), (None,)], "d string").select(
        F.col("d").cast("date").alias("d"))
    assert [r[0] for r in df.select(C.release_year("d")).collect()] == [2020, None]
