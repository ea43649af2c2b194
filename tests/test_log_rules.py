"""Rules of log elements, archives, counts and the request worker, on made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from usagelens.functions import json as J
from usagelens.operators import elements as E
from usagelens.operators import forecast as FC
from usagelens.operators import geo, insights
from usagelens.plans import forecast_job
from usagelens.sources import archives
from usagelens.streaming import forecast_worker

# Deliberately damaged and unusual JSON texts, made up for the test.
TEXTS = [
    '{"a":1}', ' {"a": [1, {"b": null}]} ', "{}", "[]", "null", "0", '""', "true", "-1.5e3", '"x\\"y"',
    "", "  ", '{"a":1} x', '{"a":1}}', "[1] x", '{"a":NaN}', "{'a':1}", '{"a":1', "1],[2", "1,2", '"x', "{a:1}", "01", "nul",
]


def strict(text: str) -> bool:
    try:
        json.loads(text, parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return False
    return True


def test_only_whole_json_values_are_valid(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", J.is_json(J.in_array(F.col("t"))).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == {t: strict(t) for t in TEXTS}


def test_weekly_clients_keep_groups_without_client_ids(spark):
    day = dt.date(2022, 3, 2)
    usage = spark.createDataFrame(
        [(day, "Japan", None), (day, "Japan", None), (day, "Peru", "a"), (day, "Peru", "a"), (day, "Peru", None)],
        "date date, country string, client_id string",
    )
    assert {(r.country, r.clients) for r in insights.weekly_active_clients(usage).collect()} == {("Japan", 0), ("Peru", 1)}
    estimates = {r.country: r.users_estimate for r in insights.approx_daily_users(usage).collect()}
    assert estimates == {"Japan": 0.0, "Peru": 1.0}


def test_no_element_keeps_a_client_ip(spark):
    texts = ['{"clientIP": "1.2.3.4", "a": 1}', '{"clientIP": null, "a": 2}', '{"a": 3}', "[]"]
    logs = spark.createDataFrame([("f", 1, i, t) for i, t in enumerate(texts)], "file_name string, server_ms long, pos int, record string")
    place = "struct<names: struct<en: string>>"
    ranges = spark.createDataFrame(
        [(1, 16909056, 16909311, (("Asia",),), (("Japan",),), None)],
        f"range_id long, ip_from long, ip_to long, continent {place}, country {place}, city {place}",
    )
    rows = {r.pos: r for r in geo.anonymise(E.distinct_elements(logs), ranges).collect()}
    assert [rows[i].located for i in range(4)] == [True, True, False, False]
    assert all("clientIP" not in r.record for r in rows.values())
    assert json.loads(rows[0].record)["geolocation"] == {"continent": "Asia", "country": "Japan", "city": ""}
    assert json.loads(rows[1].record) == {"a": 2, "geolocation": {"continent": "", "country": "", "city": ""}}
    assert rows[2].record == texts[2]


def test_damaged_archive_gives_a_report_and_no_members(spark, tmp_path):
    def archive(name: str) -> bytes:
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as out:
            for i in range(3):
                out.writestr(f"{name}{i}.json", json.dumps({"unixTimestampUTCAtServer": i, "clientAnalytics": [{}]}))
        return data.getvalue()

    (tmp_path / "good.zip").write_bytes(archive("good"))
    # one byte of the second member is changed on purpose, so that its checksum fails
    (tmp_path / "bad.zip").write_bytes(archive("bad").replace(b'"unixTimestampUTCAtServer": 1', b'"unixTimestampUTCAtServer": 7'))
    members = archives.read_log_archives(spark, str(tmp_path)).where("is_document").collect()
    assert sorted(r.member for r in members) == ["good0.json", "good1.json", "good2.json"]
    (problem,) = archives.archive_report(spark, str(tmp_path)).collect()
    assert problem.archive.endswith("bad.zip") and "damaged" in problem.problem


def test_forecast_of_a_short_flat_series_stays_flat(spark):
    days = [(dt.date(2021, 11, 1) + dt.timedelta(days=i), "win", "Japan", 1) for i in range(5)]
    daily = spark.createDataFrame(days, "date date, platform string, country string, users long")
    predictions = [r.prediction for r in FC.forecast_all_segments(daily).collect()]
    assert len(predictions) > 366 and set(predictions) == {1.0}


def test_worker_repeats_no_completion_and_stops_on_storage_errors(spark, tmp_path):
    body = json.dumps({"Country": "Japan", "Platform": "win", "JobId": "7"})
    requests = spark.createDataFrame([("m1", dt.datetime(2022, 12, 1), body)], "message_id string, sent_at timestamp, body string")
    training, done = str(tmp_path / "training"), str(tmp_path / "done")
    handle = forecast_worker._handler(spark, training, str(tmp_path / "predictions"), done)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        handle(requests, 0)
    days = [(dt.date(2022, 11, 1) + dt.timedelta(days=i), "win", "Japan", i) for i in range(9)]
    spark.createDataFrame(days, "date date, platform string, country string, users long").write.parquet(training)
    for epoch in (0, 0, 1):  # the batch, its replay and a later delivery of the same message
        handle(requests, epoch)
    assert [(r.message_id, r.job_id, r.status) for r in spark.read.parquet(done).collect()] == [("m1", "7", "Success")]


def test_a_segment_that_cannot_be_fitted_leaves_others_served(spark, tmp_path):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    rows = [(d, p, "Japan", None if p == "mac" and i == 3 else 5 + i) for p in ("win", "mac") for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "date date, platform string, country string, users long")
    asked = spark.createDataFrame([("win", "Japan"), ("mac", "Japan"), ("linux", "Peru")], "platform string, country string")
    status = forecast_job.fit_and_store(spark, daily, asked, str(tmp_path / "predictions"))
    assert {r.platform: r.status for r in status.collect()} == {"win": "Success", "mac": "Failed", "linux": "InsufficientData"}
    stored = spark.read.parquet(str(tmp_path / "predictions"))
    assert {r.platform for r in stored.select("platform").distinct().collect()} == {"win"}


def test_only_whole_objects_are_object_texts(spark):
    texts = [*TEXTS, '{"a": 1}, {}', '{"a": [1', '{"a": NaN}', '{"a": "\\x"}', ' {"end of text": 5} ', "[1]", '"{"']  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.is_object_text(F.col("t")).alias("ok")).collect()
    assert {r.t: bool(r.ok) for r in rows} == {t: strict(t) and t.lstrip().startswith("{") for t in texts}
