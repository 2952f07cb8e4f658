from tessera.operators import quality

RULES = {"has key": "k is NOT NULL", "positive": "v > 0"}


def test_rows_failing_any_rule_are_dropped(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (2, None), (3, -1)], "k int, v int")
    kept = quality.expect_all_or_drop(df, RULES).collect()
    assert [(r.k, r.v) for r in kept] == [(1, 5)]


def test_metrics_count_null_as_failed(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (2, None), (3, -1)], "k int, v int")
    rows = {r.rule_name: (r.passed, r.failed)
            for r in quality.rule_metrics(df, RULES, "t").collect()}
    assert rows == {"has key": (3, 1), "positive": (2, 2)}
    assert all(p + f == 4 for p, f in rows.values())


def test_observed_failure_counts(spark):
    from pyspark.sql import Observation
    df = spark.createDataFrame([(1, 5), (None, 5), (2, None)], "k int, v int")
    obs = Observation("rules")
    observed = df.observe(obs, *quality.failure_counters(RULES))
    observed.count()
    assert obs.get == {"rows": 3, "failed:has key": 1, "failed:positive": 1}
