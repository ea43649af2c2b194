"""Rollup job: the four daily rollups from the fact tables, in one run.

Folders follow the dashboard's table names: users, return (returning users),
live_preview (event metrics) and theme.  Each is partitioned by date and the
job fails when a folder already exists.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from usagelens.plans.facts import Facts, active_days_from_facts, rollups_from_facts
from usagelens.sources import tables

ROLLUP_FOLDERS = {
    "users": "users",
    "returned_users": "return",
    "event_metrics": "live_preview",
    "theme": "theme",
}
HIGHEST_FIRST = {"theme": "theme_count"}


def run_rollups(spark: SparkSession, facts: Facts, output_uri: str) -> dict[str, str]:
    """Write the four rollups under `output_uri` (a path or object-store URI).

    The active client-days feed both user rollups, so they are computed once
    and kept for the second write."""
    active_days = active_days_from_facts(facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        r = rollups_from_facts(facts, active_days)
        out = {}
        for name, folder in ROLLUP_FOLDERS.items():
            out[name] = tables.write_rollup(getattr(r, name), f"{output_uri.rstrip('/')}/{folder}", HIGHEST_FIRST.get(name))
        return out
    finally:
        active_days.unpersist()


def read_facts(spark: SparkSession, root: str) -> Facts:
    """Fact tables written by the ingestion job."""
    return Facts(
        usage=tables.read_partitioned(spark, f"{root}/usage"),
        summary=tables.read_partitioned(spark, f"{root}/summary"),
    )
