"""Plan shape: pushed filters, pruned scans, no Python evaluation in the jobs."""

from tessera.plans import layers, loads, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (reports.top_artists_by_streams, reports.streams_per_artist,
                reports.daily_listening_job, reports.star_view_from_spec,
                layers.gold_dim_user_history, layers.validate_emails):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mark_filter_reaches_the_scan(spark, sf001):
    plan = _plan(loads.extract_above_mark(spark, sf001))
    assert "PushedFilters: [IsNotNull(stream_timestamp), GreaterThan(stream_timestamp," in plan


def test_fact_scan_is_pruned_for_per_track_counts(spark, sf001):
    plan = _plan(reports.streams_per_track_job(spark, sf001))
    assert "ReadSchema: struct<stream_id:bigint,user_id:bigint,track_id:bigint," in plan
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]
