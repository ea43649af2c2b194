"""Ingestion and rollup jobs: modes, sinks, laws of the rollups and plan shape."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from usagelens.operators import rollups as R
from usagelens.plans import rollup_job
from usagelens.plans.facts import active_days_from_log_records, facts_from_log_records
from usagelens.session import new_output_dir
from usagelens.sources.log_table import read_log_records


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rollup_job_writes_four_folders_and_refuses_to_overwrite(spark, root):
    facts = facts_from_log_records(read_log_records(spark, root))
    out = new_output_dir(spark, "rollups")
    written = rollup_job.run_rollups(spark, facts, out)
    assert sorted(os.path.basename(p) for p in written.values()) == ["live_preview", "return", "theme", "users"]
    with pytest.raises(Exception):
        rollup_job.run_rollups(spark, facts, out)


def test_rollup_laws(spark, root):
    lr = read_log_records(spark, root)
    days = active_days_from_log_records(lr)
    users = R.daily_users(days)
    returned = R.daily_returned_users(days)
    r, u = returned.alias("r"), users.alias("u")
    same_cell = (
        (F.col("r.date") == F.col("u.date"))
        & (F.col("r.country") == F.col("u.country"))
        & F.col("r.platform").eqNullSafe(F.col("u.platform"))
    )
    cells = r.join(u, same_cell, "left")
    assert cells.where(F.col("users").isNull() | (F.col("returned_count") > F.col("users"))).count() == 0
    first = R.client_first_seen(days)
    on_first = R.returning_days(days).join(first, "client_id").where(F.col("date") <= F.col("first_date"))
    assert on_first.count() == 0
    facts = facts_from_log_records(lr)
    assert R.daily_event_metrics(facts.usage).agg(F.sum("usage_count")).first()[0] == facts.usage.count()
    doubled = active_days_from_log_records(lr.unionByName(lr))
    assert Counter(map(tuple, R.daily_users(doubled).collect())) == Counter(map(tuple, users.collect()))
    assert Counter(map(tuple, R.daily_returned_users(doubled).collect())) == Counter(map(tuple, returned.collect()))


def test_plans_stay_in_the_jvm_and_prune_partitions(spark, root):
    from usagelens.operators import dashboard as D

    facts = facts_from_log_records(read_log_records(spark, root))
    plan = facts.usage._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    out = new_output_dir(spark, "pruning")
    rollup_job.run_rollups(spark, facts, out)
    users = spark.read.parquet(f"{out}/users")
    q = D.active_users_per_day(users, "2022-03-01", "2022-03-31", "Japan", "win")
    physical = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in physical
    assert "PushedFilters" in physical
