"""Merging batches of log rows, and the single pass over the raw log, on rows the test builds."""

from __future__ import annotations

from usagelens.operators import elements as E
from usagelens.plans import from_tables as Q
from usagelens.sources.tables import write_rollup

DDL = "file_name string, server_ms long, pos int, record string"
DAY = 86_400_000
MARCH = 1_646_092_800_000  # 2022-03-01 00:00 UTC


def _record(client, *actions):
    """A made-up client record for the test."""
    usage = ", ".join(f'"{a}": 1' for a in actions)
    return f'{{"uuid": "{client}", "events": {{"usage": {{{usage}}}}}}}'


def test_server_time_of_a_file_is_its_largest(spark):
    rows = [("f", None, 0, "{}"), ("f", 5, 1, "{}"), ("f", 9, 1, "{}"), ("g", None, 0, "{}")]
    got = {(r.file_name, r.pos): r.server_ms for r in E.distinct_elements(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {("f", 0): 9, ("f", 1): 9, ("g", 0): None}


def test_daily_users_reads_the_raw_log_once(spark, data_root):
    plan = Q.daily_users(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
