"""The run from archives to dashboard tables: stopped runs, repeated files and damaged archives."""

from __future__ import annotations

import json
import zipfile

import pytest
from pyspark.sql import functions as F

from usagelens.plans import archive_job as AJ
from usagelens.session import new_output_dir
from usagelens.sources.tables import write_rollup

RANGE_DDL = (
    "range_id bigint, ip_from bigint, ip_to bigint, continent struct<names: struct<en: string>>, "
    "country struct<names: struct<en: string>>, city struct<names: struct<en: string>>"
)
DAY = 1650000000000  # 2022-04-15


def _document(client, address, server_ms=DAY):
    """A log document made up for the test: one client with an address, who opened a file."""
    record = {"uuid": client, "clientIP": address, "events": {"usage": {"fileSave": {}}, "PLATFORM": {"os": {"win": 1}}}}
    return json.dumps({"unixTimestampUTCAtServer": server_ms, "clientAnalytics": [record, {}]})


def _pack(folder, name, members):
    with zipfile.ZipFile(folder / name, "w") as archive:
        for member, text in members.items():
            archive.writestr(member, text)


@pytest.fixture
def ranges(spark):
    rows = [(1, 16909056, 16909311, (("Europe",),), (("France",),), None)]  # 1.2.3.0 to 1.2.3.255
    return spark.createDataFrame(rows, RANGE_DDL)


def _users(spark, paths):
    return {(str(r.date), r.platform, r.country): r.users for r in spark.read.parquet(paths["users"]).collect()}


def test_archives_become_tables_and_new_ones_are_added(spark, ranges, tmp_path):
    _pack(tmp_path, "a [1].zip", {"one.json": _document("x", "1.2.3.4"), "two.json": _document("y", "8.8.8.8"), "bad.json": "{"})
    _pack(tmp_path, "later.zip", {"next day.json": _document("x", "1.2.3.4", DAY + 86_400_000)})
    _pack(tmp_path, "empty.zip", {})
    (tmp_path / "damaged.zip").write_bytes(b"PK\x03\x04 cut short")
    root = new_output_dir(spark, "archive-job")
    paths = AJ.run_archives(spark, str(tmp_path), ranges, root, archives_per_step=2)
    next_day = {("2022-04-16", "win", "France"): 1}
    assert _users(spark, paths) == next_day | {("2022-04-15", "win", "France"): 1, ("2022-04-15", "win", ""): 1}
    problems = {(r.archive.rsplit("/", 1)[1], r.file_name, r.problem.split(":")[0]) for r in AJ.skipped(spark, root).collect()}
    assert problems == {("a [1].zip", "bad.json", "not a log document"), ("damaged.zip", None, "damaged archive")}
    for name in ("returned_users", "event_metrics", "theme", "usage", "summary"):
        assert spark.read.parquet(paths[name]).count() > 0, name

    # The file uploaded again replaces its earlier document; earlier archives are not read again.
    _pack(tmp_path, "b.zip", {"two.json": _document("z", "1.2.3.5"), "three.json": _document("y", None, server_ms=None)})
    assert AJ.take_in_new(spark, str(tmp_path), ranges, root) == 1
    assert AJ.take_in_new(spark, str(tmp_path), ranges, root) == 0
    paths = AJ.run_archives(spark, str(tmp_path), ranges, root)
    assert _users(spark, paths) == next_day | {("2022-04-15", "win", "France"): 2}
    assert not any("clientIP" in r.document for r in spark.read.parquet(f"{root}/documents").collect())


def test_a_stopped_step_is_taken_in_again(spark, ranges, tmp_path, monkeypatch):
    _pack(tmp_path, "a.zip", {"one.json": _document("x", "1.2.3.4")})
    _pack(tmp_path, "b.zip", {"two.json": _document("y", "1.2.3.4")})
    root = new_output_dir(spark, "archive-job")
    with monkeypatch.context() as patch:
        seen = []

        def failing(parsed):
            seen.append(1)
            if len(seen) == 2:
                raise RuntimeError("stopped for the test")
            return report(parsed)

        report = AJ.unreadable_documents
        patch.setattr(AJ, "unreadable_documents", failing)
        with pytest.raises(RuntimeError):
            AJ.take_in_new(spark, str(tmp_path), ranges, root, archives_per_step=1)
    assert [r.file_name for r in AJ.stored_documents(spark, root).collect()] == ["one.json"]
    assert AJ.take_in_new(spark, str(tmp_path), ranges, root) == 1
    assert sorted(r.file_name for r in AJ.stored_documents(spark, root).collect()) == ["one.json", "two.json"]


def test_themes_are_stored_by_count(spark):
    rows = [("2022-04-15", f"theme {n}", n) for n in (3, 9, 1, 7)] + [("2022-04-16", "theme", n) for n in (2, 5)]
    counts = spark.createDataFrame(rows, "date string, theme string, theme_count bigint").repartition(3)
    path = write_rollup(counts, new_output_dir(spark, "themes"), "theme_count")
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.collect_list("theme_count").alias("stored")).collect()
    assert sorted(n for r in files for n in r.stored) == [1, 2, 3, 5, 7, 9]
    assert all(r.stored == sorted(r.stored, reverse=True) for r in files)
