"""Approximate queries against exact answers computed in DuckDB."""

from __future__ import annotations

import os

import pytest

from oracle import run_sql
from usagelens.operators.rollups import ROLLUPS_CTE
from usagelens.plans import from_tables as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _exact(root, sql):
    return {r[:-1]: r[-1] for r in run_sql(root, sql)[1]}


def test_approx_daily_users_within_five_percent(spark, root):
    exact = _exact(root, "WITH " + ROLLUPS_CTE + """
        SELECT date, country, count(DISTINCT client_id) FROM usage GROUP BY 1, 2""")
    got = {(r.date, r.country): r.users_estimate for r in Q.approx_daily_users(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_distinct_clients_by_country_within_five_percent(spark, root):
    exact = _exact(root, "WITH " + ROLLUPS_CTE + """
        SELECT country, count(DISTINCT client_id) FROM usage GROUP BY 1""")
    got = {(r.country,): r.clients_estimate for r in Q.approx_distinct_clients_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_top_languages_support_and_error(spark, root):
    exact = _exact(root, "WITH " + ROLLUPS_CTE + """
        SELECT language, count(*) FROM usage WHERE usage_type = 'fileOpen' GROUP BY 1""")
    n = sum(exact.values())
    got = {(r.language,): r.usage_count_estimate for r in Q.approx_top_languages(spark, root).collect()}
    for k, v in exact.items():
        if v >= 0.01 * n:
            assert k in got
        if v < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * n
