"""Run reference SQL in DuckDB over the raw tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("log_records", "ip_ranges", "country_codes", "forecast_requests",
          "forecast_responses", "dashboard_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, root: str, sql: str, ordered: bool = False, ignore=()):
    cols, expected = run_sql(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    expected = [tuple(r[i] for i in keep) for r in expected]
    got, expected = normalise(got), normalise(expected)
    if ordered:
        assert got == expected
    else:
        diff_a = Counter(got) - Counter(expected)
        diff_b = Counter(expected) - Counter(got)
        assert not diff_a and not diff_b, (list(diff_a.items())[:5], list(diff_b.items())[:5])
