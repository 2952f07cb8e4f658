import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import reports


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "total_streams long")
    assert reports.exact_median(df, "total_streams").first()[0] == 2.5


def test_approx_median_rank_error(spark):
    df = spark.range(0, 10001).select((F.col("id") % 997).alias("x"))
    m = reports.approx_median(df, "x").first()[0]
    n = 10001
    below = df.where(F.col("x") < m).count()
    at_most = df.where(F.col("x") <= m).count()
    assert below <= 0.501 * n and at_most >= 0.499 * n


def test_top_artists_count_only_current_versions(spark):
    ts = dt.datetime(2024, 1, 1)
    facts = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12), (5, None)],
                                  "stream_id long, track_id long")
    tracks = spark.createDataFrame([(10, 1, None), (11, 2, None), (12, 3, ts)],
                                   "track_id long, artist_id long, end_date timestamp_ntz")
    artists = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "artist_id long, artist_name string")
    cur = tracks.where(F.col("end_date").isNull())
    got = [tuple(r) for r in reports.top_artists(facts, cur, artists, 3).collect()]
    assert got == [(1, 1, "A", 2), (2, 2, "B", 1)]
