"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from usagelens.operators import facts as FX
from usagelens.plans import from_tables as Q

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingestion_job_matches_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(Q.log_usage_facts(spark, root), root, FX.LOG_USAGE_FACTS_SQL)
    assert_same(Q.log_summary_facts(spark, root), root, FX.LOG_SUMMARY_FACTS_SQL)
