"""The batch answer of each dashboard request equals the single-request query."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from usagelens.functions.labels import ALL
from usagelens.operators import batch as B
from usagelens.operators import dashboard as D
from usagelens.operators import forecast as FC
from usagelens.plans import from_tables as Q
from usagelens.sources.log_table import read_table


def _bound(text, default):
    text = (text or "").strip()
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return default


@pytest.fixture(scope="module")
def batch(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    return root, [r.asDict() for r in Q.dashboard_request_batch(spark, root).collect()]


def test_every_route_matches_single_queries(spark, batch):
    root, rows = batch
    users = Q.daily_users(spark, root).cache()
    returned = Q.daily_returned_users(spark, root).cache()
    metrics = Q.daily_event_metrics(spark, root).cache()
    preds = FC.forecast_all_segments(users).cache()
    codes = read_table(spark, root, "country_codes")
    requests = read_table(spark, root, "dashboard_requests").collect()
    assert requests
    for r in requests:
        start = _bound(r.start_date, D.DEFAULT_START)
        end = _bound(r.end_date, D.DEFAULT_END)
        country = None if r.country == "" else r.country
        platform = None if r.platform in (None, "") else r.platform
        mine = [x for x in rows if x["request_id"] == r.request_id]
        if r.route == "active_users":
            want = [(x.date, float(x.users)) for x in D.active_users_per_day(users, start, end, country, platform).collect()]
            got = sorted((x["date"], x["value"]) for x in mine)
        elif r.route == "returning_users":
            want = [(x.date, float(x.returned_users_count))
                    for x in D.returning_users_per_day(returned, start, end, country, platform).collect()]
            got = sorted((x["date"], x["value"]) for x in mine)
        elif r.route == "users_by_platform":
            want = [(x.platform, float(x.users)) for x in D.users_by_platform(users, start, end, country).collect()]
            got = [(x["label"], x["value"]) for x in sorted(mine, key=lambda x: x["rank"])]
        elif r.route == "top_countries":
            want = [(x.country, float(x.users)) for x in D.top_countries(users, start, end, country, platform).collect()]
            got = [(x["label"], x["value"]) for x in sorted(mine, key=lambda x: x["rank"])]
        elif r.route == "country_map":
            want = [(x.country, x.code, float(x.users))
                    for x in D.users_by_country_map(users, codes, start, end, country, platform).collect()]
            got = [(x["label"], x["code"], x["value"]) for x in sorted(mine, key=lambda x: x["rank"])]
        elif r.route == "action_totals":
            want = [(x.usage_type, float(x.usage_count)) for x in D.action_totals(metrics, start, end, country).collect()]
            got = [(x["label"], x["value"]) for x in sorted(mine, key=lambda x: x["rank"])]
        elif r.route == "top_languages":
            want = [(x.language, float(x.usage_count)) for x in D.top_languages(metrics, start, end, country).collect()]
            got = [(x["label"], x["value"]) for x in sorted(mine, key=lambda x: x["rank"])]
        elif r.route == "preview_countries":
            want = [(x.country, float(x.usage_count))
                    for x in D.top_preview_countries(metrics, start, end, country).collect()]
            got = [(x["label"], x["value"]) for x in sorted(mine, key=lambda x: x["rank"])]
        elif r.route == "user_predictions":
            c = ALL if country is None else country
            p = ALL if platform is None else platform
            want = sorted((x.date, x.type, float(x.users), round(x.prediction, 6))
                          for x in FC.forecast_series(preds, start, end, c, p).collect())
            got = sorted((x["date"], x["type"], x["value"], round(x["prediction"], 6)) for x in mine)
        else:
            continue
        assert got == want, (r.route, r.request_id)


def test_requests_spread_over_their_dates_are_not_broadcast(spark):
    many = spark.range(10**9).selectExpr(
        "date_from_unix_date(int(id % 9999)) date", "string(id) platform", "string(id) country", "string(id) usage_type",
        "string(id) language", "id n",
    )
    rollups = [many.withColumnRenamed("n", measure) for measure in ("users", "returned_count", "usage_count")]
    requests = spark.createDataFrame(
        [(1, "active_users", "", "", "", "")], "request_id long, route string, start_date string, end_date string, country string, platform string"
    )
    codes = spark.createDataFrame([("FR", "France")], "code string, country string")
    plan = B.answer_requests(requests, *rollups, codes)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1  # only the country codes
