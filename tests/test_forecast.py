"""Forecast numerics, segment labels and the prediction store, on rows the test builds."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from usagelens.operators import forecast as FC
from usagelens.sources import predictions as PR
from usagelens.streaming import forecast_worker

ORIGIN = dt.date(2021, 9, 1)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "date date, platform string, country string, users bigint")


def _exact_fit(days, ys):
    """Least-squares quartic by exact rational elimination on the normal equations."""
    n = 5
    a = [[sum(Fraction(d) ** (i + j) for d in days) for j in range(n)] for i in range(n)]
    b = [sum(Fraction(y) * Fraction(d) ** i for d, y in zip(days, ys)) for i in range(n)]
    for c in range(n):
        p = next(r for r in range(c, n) if a[r][c] != 0)
        a[c], a[p], b[c], b[p] = a[p], a[c], b[p], b[c]
        for r in range(n):
            if r != c and a[r][c] != 0:
                f = a[r][c] / a[c][c]
                a[r] = [x - f * y for x, y in zip(a[r], a[c])]
                b[r] -= f * b[c]
    return [b[i] / a[i][i] for i in range(n)]


def test_fit_matches_exact_least_squares(spark):
    base = dt.date(2022, 3, 1)
    ys = [17, 3, 40, 22, 9, 31, 5, 28, 14, 36, 2, 25]  # made-up daily counts for the test
    rows = [(base + dt.timedelta(days=i * 3), "win", "Japan", y) for i, y in enumerate(ys)]
    preds = FC.forecast_all_segments(_daily(spark, rows), horizon_days=7).collect()
    coef = _exact_fit([(r[0] - ORIGIN).days for r in rows], ys)
    big = max(abs(p.prediction) for p in preds)
    for p in preds:
        exact = sum(float(c) * p.day ** k for k, c in enumerate(coef))
        assert abs(p.prediction - exact) <= 1e-6 * big
    win_japan = [p for p in preds if (p.platform, p.country) == ("win", "Japan")]
    assert sum(p.type == "train" for p in win_japan) == len(ys)
    assert sum(p.type == "test" for p in win_japan) == 8
    assert min(p.date for p in win_japan if p.type == "test") == rows[-1][0]


def test_recovers_a_known_quartic(spark):
    base = dt.date(2022, 1, 1)

    def q(d):
        return 5 + 2 * d + (d - 150) ** 2

    rows = [(base + dt.timedelta(days=i), None, "", q((base + dt.timedelta(days=i) - ORIGIN).days))
            for i in range(40)]
    preds = FC.forecast_all_segments(_daily(spark, rows), horizon_days=0).where("type = 'train'").collect()
    for p in preds:
        assert abs(p.prediction - p.users) < 1e-6 * max(1, p.users)
    labels = {(p.platform, p.country) for p in preds}
    assert labels == {("None", "None"), ("None", ""), ("null", "None"), ("null", "")}


def test_short_and_constant_series(spark):
    base = dt.date(2022, 5, 1)
    rows = [(base + dt.timedelta(days=i), "mac", "Chile", 7) for i in range(6)]
    rows += [(base + dt.timedelta(days=i), "linux", "Peru", 3 + i) for i in range(4)]
    daily = _daily(spark, rows)
    preds = FC.forecast_all_segments(daily, horizon_days=1)
    segs = {(r.platform, r.country) for r in preds.select("platform", "country").distinct().collect()}
    assert ("linux", "Peru") not in segs and ("linux", "None") not in segs
    r2 = {(r.platform, r.country): r.train_r2 for r in FC.train_r2(preds).collect()}
    assert r2[("mac", "Chile")] is None
    status = {(r.platform, r.country): r.status for r in FC.segment_status(FC.training_series(daily)).collect()}
    assert status[("linux", "Peru")] == "InsufficientData"
    assert status[("mac", "Chile")] == "Success"


def test_prediction_store_keeps_labels_and_other_segments(spark, tmp_path):
    root = str(tmp_path / "predictions")
    # made up for the test: one prediction row per label pair and type
    rows = [(dt.date(2022, 6, 1), 273, 4, 4.5, p, c, t)
            for p, c in [("None", "None"), ("null", ""), ("win", "United States")] for t in ("train", "test")]
    df = spark.createDataFrame(rows, "date date, day int, users bigint, prediction double, platform string, "
                                     "country string, type string")
    PR.write_predictions(df, root)
    again = spark.createDataFrame([(dt.date(2022, 6, 2), 274, 9, 1.0, "null", "", "train")], df.schema)
    PR.write_predictions(again, root)
    got = {(r.platform, r.country, r.type, r.users) for r in PR.read_predictions(spark, root).collect()}
    assert ("null", "", "train", 9) in got and ("null", "", "train", 4) not in got
    assert ("win", "United States", "test", 4) in got and ("None", "None", "train", 4) in got
    PR.register_predictions_table(spark, "predictions_labels_test", root)
    PR.refresh_partitions(spark, "predictions_labels_test")
    listed = {tuple(r) for r in PR.listed_partitions(spark, "predictions_labels_test").collect()}
    assert ("null", "", "train") in listed and len(listed) == 6


def test_backtest_scores_only_the_held_out_days(spark):
    base = dt.date(2022, 3, 1)
    ys = [17, 3, 40, 22, 9, 31, 5, 28, 12, 19]  # made-up daily counts for the test
    rows = [(base + dt.timedelta(days=i * 9), "win", "Japan", y) for i, y in enumerate(ys)]
    got = {(r.platform, r.country): r for r in FC.backtest(_daily(spark, rows)).collect()}[("win", "Japan")]
    days = [(r[0] - ORIGIN).days for r in rows]
    coef = _exact_fit(days[:6], ys[:6])  # the last four dates lie within 28 days of the end
    errors = [sum(c * d**k for k, c in enumerate(coef)) - y for d, y in zip(days[6:], ys[6:])]
    mean = Fraction(sum(ys[6:]), 4)
    assert (got.n_train, got.n_test) == (6, 4)
    assert got.mae == pytest.approx(float(sum(map(abs, errors)) / 4), abs=1e-6)
    assert got.rmse == pytest.approx(float(sum(e * e for e in errors) / 4) ** 0.5, abs=1e-6)
    assert got.test_r2 == pytest.approx(float(1 - sum(e * e for e in errors) / sum((y - mean) ** 2 for y in ys[6:])), abs=1e-6)


def test_backtest_of_an_empty_table_is_empty(spark):
    assert FC.backtest(_daily(spark, [])).collect() == []


def test_request_stream_reads_a_file_and_a_folder(spark, tmp_path):
    table = spark.createDataFrame([("m1", "{}"), ("m2", "{}")], "message_id string, body string")  # made up for the test
    table.repartition(2).write.parquet(f"{tmp_path}/folder/forecast_requests.parquet")
    table.toPandas().to_parquet(tmp_path / "forecast_requests.parquet")
    for root in (tmp_path, tmp_path / "folder"):
        seen = []
        stream = forecast_worker.request_stream(spark, str(root)).writeStream
        query = stream.foreachBatch(lambda rows, _: seen.extend(r.message_id for r in rows.collect()))
        query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        assert sorted(seen) == ["m1", "m2"]
