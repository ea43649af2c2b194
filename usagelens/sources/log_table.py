"""Scan of the raw log table: one row per element of an uploaded log file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_COLUMNS = ("file_name", "server_ms", "pos", "record")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet table `name` under `root` (a folder or a single file named NAME.parquet)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw log elements (file_name, server_ms, pos, record) of a data folder."""
    return read_table(spark, root, "log_records").select(*LOG_COLUMNS)
