from tessera.operators.views import Period, ViewTable, build_view


def test_left_joins_in_spec_order_with_dimension_keys(spark):
    facts = spark.createDataFrame([(1, 10, 100), (2, 99, 100), (3, None, None)],
                                  "stream_id int, user_id int, track_id int")
    users = spark.createDataFrame([(10, "A")], "user_id int, user_name string")
    tracks = spark.createDataFrame([(100, "x"), (100, "y")], "track_id int, track_name string")
    view = build_view([
        ViewTable("f", facts, ("stream_id",)),
        ViewTable("u", users, ("user_id", "user_name"), "f.user_id = u.user_id"),
        ViewTable("t", tracks, ("track_id", "track_name"), "f.track_id = t.track_id"),
    ])
    assert view.columns == ["stream_id", "user_id", "user_name", "track_id", "track_name"]
    got = sorted((tuple(r) for r in view.collect()), key=repr)
    want = [(1, 10, "A", 100, "x"), (1, 10, "A", 100, "y"), (2, None, None, 100, "x"),
            (2, None, None, 100, "y"), (3, None, None, None, None)]
    assert got == sorted(want, key=repr)


def test_view_from_plain_metadata_records(spark):
    data = {
        "facts": spark.createDataFrame([(1, 10)], "stream_id int, user_id int"),
        "users": spark.createDataFrame([(10, "A")], "user_id int, user_name string"),
    }
    spec = [
        {"table": "facts", "alias": "f", "cols": "f.stream_id"},
        {"table": "users", "alias": "u", "cols": "u.user_id, u.user_name",
         "condition": "f.user_id = u.user_id"},
    ]
    from tessera.operators.views import view_from_metadata
    view = view_from_metadata(spec, data.__getitem__)
    assert view.columns == ["stream_id", "user_id", "user_name"]
    assert [tuple(r) for r in view.collect()] == [(1, 10, "A")]


def test_periods_alone_join_without_comparing_all_pairs(spark):
    minute = "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, CAST({} AS int))"
    events = spark.range(500).selectExpr("id", f"IF(id % 50 = 0, NULL, {minute.format('id * 7919 % 10000')}) AS at")
    offers = spark.range(80).selectExpr(
        "id AS offer", f"{minute.format('id * 131 % 9000 - 500')} AS start_date",
        f"IF(id % 9 = 0, NULL, {minute.format('id * 131 % 9000 - 500 + id * id % 700')}) AS end_date")
    view = build_view([ViewTable("e", events, ("id",)), ViewTable("o", offers, ("offer",), period=Period("e.at"))])
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    held = [(o.offer, o.start_date, o.end_date) for o in offers.collect()]
    want = []
    for e in events.collect():
        found = [o for o, start, end in held if e.at and start <= e.at and (end is None or e.at < end)]
        want += [(e.id, o) for o in found or [None]]
    assert sorted(map(repr, map(tuple, view.collect()))) == sorted(map(repr, want))
    assert build_view([ViewTable("e", events.limit(0), ("id",)), ViewTable("o", offers, ("offer",), period=Period("e.at"))]).isEmpty()
