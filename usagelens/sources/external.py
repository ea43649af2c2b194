"""External wide-column stores through Spark's data source API.

The store format and its options are parameters (for Cassandra the format
is org.apache.spark.sql.cassandra with keyspace and table options); any
data source that supports append works, which is how these paths are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_external(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Append rows to an external table; nothing already stored is replaced."""
    df.write.format(fmt).options(**options).mode("append").save()


def read_external(spark: SparkSession, fmt: str, options: dict[str, str], schema=None) -> DataFrame:
    """The whole external table."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def preview(df: DataFrame, n: int = 20) -> list:
    """The first n rows, for inspection."""
    return df.take(n)
