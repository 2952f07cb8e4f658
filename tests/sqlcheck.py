"""Multiset comparison of a Spark result with DuckDB SQL over a table folder."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (float, decimal.Decimal)):
        return (1, round(float(v), 6))
    return (1, v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols
    got = normalized(df.collect())
    want = normalized(want)
    assert len(got) == len(want)
    assert got == want
