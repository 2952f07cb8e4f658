import pytest

from tessera.plans import adhoc, reports


def test_sql_path_answers_like_the_report(spark, sf001):
    got = adhoc.sql_over_gold(spark, sf001).first()
    want = reports.average_duration_by_genre(spark, sf001).first()
    assert (got.track_count, round(got.avg_duration_sec, 9)) == (
        want.track_count, round(want.avg_duration_sec, 9))


def test_statements_other_than_queries_are_rejected(spark):
    spark.range(3).createOrReplaceTempView("adhoc_t")
    with pytest.raises(Exception):
        adhoc.execute_query(spark, "DROP VIEW adhoc_t")
    assert spark.catalog.tableExists("adhoc_t")
    cte = "WITH x AS (SELECT id FROM adhoc_t) SELECT count(*) AS n FROM x;"
    assert adhoc.execute_query(spark, cte).first().n == 3
