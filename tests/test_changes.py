import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import changes

SPEC2 = changes.ChangeSpec(name="t", keys=("k",), sequence="seq", columns=("k", "v", "seq"))
SPEC1 = changes.ChangeSpec(name="t", keys=("k",), sequence="seq", columns=("k", "v", "seq"),
                           scd_type=1)
SCHEMA = "k int, v string, seq int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_type1_keeps_greatest_sequence_even_when_it_arrived_first(spark):
    df = spark.createDataFrame([(1, "b", 20), (1, "a", 10)], SCHEMA)
    assert rows(changes.latest_per_key(df, SPEC1)) == [(1, "b", 20)]


def test_type1_tie_takes_greatest_other_value(spark):
    for order in ([(1, "a", 10), (1, "b", 10)], [(1, "b", 10), (1, "a", 10)]):
        df = spark.createDataFrame(order, SCHEMA)
        assert rows(changes.latest_per_key(df, SPEC1)) == [(1, "b", 10)]


def test_null_keys_and_sequences_are_dropped(spark):
    df = spark.createDataFrame([(None, "a", 1), (1, "b", None), (2, None, 3)], SCHEMA)
    assert rows(changes.latest_per_key(df, SPEC1)) == [(2, None, 3)]


def test_type2_late_change_splits_period(spark):
    first = spark.createDataFrame([(1, "a", 10), (1, "c", 30)], SCHEMA)
    late = spark.createDataFrame([(1, "b", 20)], SCHEMA)
    stored = changes.history(first, SPEC2)
    merged = changes.merge_changes(stored, late, SPEC2)
    again = changes.merge_changes(merged, late, SPEC2)
    want = sorted([(1, "a", 10, 10, 20), (1, "b", 20, 20, 30), (1, "c", 30, 30, None)], key=repr)
    assert rows(merged) == want
    assert rows(again) == want


change = st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "c", None]),
                   st.sampled_from([0, 1, 2, 999, 1000, 1001, 2500, 7000]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=st.lists(change, max_size=12), cut=st.integers(0, 12), replay=st.booleans())
def test_any_split_order_or_replay_gives_the_batch_result(spark, feed, cut, replay):
    whole = spark.createDataFrame(feed, SCHEMA)
    for spec in (SPEC1, SPEC2):
        expected = rows(changes.apply_changes(whole, spec))
        a = spark.createDataFrame(feed[cut:], SCHEMA)
        b = spark.createDataFrame(feed[:cut], SCHEMA)
        stored = changes.apply_changes(a, spec)
        stored = changes.merge_changes(stored, b, spec)
        if replay:
            stored = changes.merge_changes(stored, b, spec)
        assert rows(stored) == expected
        if spec is SPEC2:
            by_key = {}
            for k, _, seq, start, end in rows(stored):
                by_key.setdefault(k, []).append((start, end))
            for periods in by_key.values():
                periods.sort(key=lambda p: p[0])
                assert sum(1 for _, e in periods if e is None) == 1
                for (s1, e1), (s2, _) in zip(periods, periods[1:]):
                    assert e1 == s2 and s1 < s2


def test_history_bridges_days(spark):
    rows = [(1, "a", dt.datetime(2024, 1, 1, 10)), (1, "b", dt.datetime(2024, 1, 1, 12)),
            (1, "c", dt.datetime(2024, 1, 5, 9)), (2, "x", dt.datetime(2024, 1, 3))]
    df = spark.createDataFrame(rows, "k int, v string, seq timestamp_ntz")
    got = {(r.k, r.v): r.end_date for r in changes.history(df, SPEC2).collect()}
    assert got == {(1, "a"): dt.datetime(2024, 1, 1, 12), (1, "b"): dt.datetime(2024, 1, 5, 9),
                   (1, "c"): None, (2, "x"): None}


def test_history_typed_like_sequence(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1))], "k int, v string, seq date")
    out = changes.history(df, SPEC2)
    assert dict(out.dtypes)["start_date"] == "date"
    assert dict(out.dtypes)["end_date"] == "date"
