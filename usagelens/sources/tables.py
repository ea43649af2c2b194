"""Parquet sinks and readers for facts, rollups, training data and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_facts(df: DataFrame, path: str) -> str:
    """Date-partitioned fact table replacing the whole earlier table.

    The rebalance hint lets adaptive execution size the write tasks per date
    and split a large date into several files."""
    (
        df.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("date")
        .parquet(path)
    )
    return path


def spread_small(df: DataFrame, *columns: str) -> DataFrame:
    """`df` gathered by columns with many values of few rows each.

    Writing such a table takes its time for opening a file per value, not for its
    bytes; so its tasks are as many as a shuffle has, however small the table."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def write_rollup(df: DataFrame, path: str, highest_first: str | None = None) -> str:
    """Date-partitioned rollup; fails when the folder already exists.

    With `highest_first`, each file holds its date's rows in falling order of that column."""
    spread = spread_small(df, "date")
    if highest_first:
        spread = spread.sortWithinPartitions("date", F.desc(highest_first))
    spread.write.mode("errorifexists").partitionBy("date").parquet(path)
    return path


def write_report(df: DataFrame, path: str) -> str:
    """Unpartitioned report table replacing earlier contents; its few rows are gathered from all tasks first."""
    df.hint("rebalance").write.mode("overwrite").parquet(path)
    return path


def write_training_table(df: DataFrame, path: str) -> str:
    """One unpartitioned table holding date as a column."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with its folder partitions as columns."""
    return spark.read.parquet(path)
