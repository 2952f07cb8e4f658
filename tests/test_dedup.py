from tessera.operators import dedup

SCHEMA = "k int, v string, landed int"


def test_first_seen_takes_smallest_stamp_and_null_is_one_key(spark):
    df = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 1), (None, "n3", 2), (None, "n1", 1), (2, "c", 2)], SCHEMA)
    got = [tuple(r) for r in dedup.first_seen(df, ["k"], "landed").collect()]
    assert sorted(got, key=repr) == sorted([(1, "a", 1), (None, "n1", 1), (2, "c", 2)], key=repr)
