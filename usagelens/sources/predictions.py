"""The predictions table: Parquet partitioned by platform, country and type.

Rewrites use dynamic partition overwrite, so writing some segments replaces
only their folders.  An empty label cannot be a partition value (it would
read back as NULL), so it is stored as a reserved token and decoded on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.sources.tables import spread_small

EMPTY_LABEL_TOKEN = "__empty__"
PARTITION_COLUMNS = ["platform", "country", "type"]

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("users", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)


def _encode(c: str):
    return F.when(F.col(c) == "", F.lit(EMPTY_LABEL_TOKEN)).otherwise(F.col(c)).alias(c)


def _decode(c: str):
    return F.when(F.col(c) == EMPTY_LABEL_TOKEN, F.lit("")).otherwise(F.col(c)).alias(c)


def write_predictions(df: DataFrame, root: str) -> str:
    """Write prediction rows, replacing only the (platform, country, type) folders present."""
    encoded = df.select("date", "day", "users", "prediction", *[_encode(c) for c in PARTITION_COLUMNS])
    (
        spread_small(encoded, *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )
    return root


def create_predictions(spark: SparkSession, root: str) -> None:
    """An empty predictions table where none exists yet; an existing one stays as it is."""
    spark.createDataFrame([], PREDICTIONS_SCHEMA).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(root)


def clear_segments(spark: SparkSession, root: str, segments: list[tuple[str, str]]) -> None:
    """Remove all rows of the given (platform, country) segments, through a temporary external table."""

    def literal(label: str) -> str:
        text = (label or EMPTY_LABEL_TOKEN).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"

    name = f"clear_{uuid.uuid4().hex[:12]}"
    register_predictions_table(spark, name, root)
    try:
        refresh_partitions(spark, name)
        for platform, country in segments:
            for kind in ("train", "test"):
                spark.sql(
                    f"INSERT OVERWRITE TABLE {name} "
                    f"PARTITION (platform = {literal(platform)}, country = {literal(country)}, type = '{kind}') "
                    "SELECT CAST(NULL AS DATE), CAST(NULL AS INT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE) FROM (SELECT 1) WHERE false"
                )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def decode_labels(df: DataFrame) -> DataFrame:
    others = [c for c in df.columns if c not in PARTITION_COLUMNS]
    return df.select(*others, *[_decode(c) for c in PARTITION_COLUMNS if c in df.columns])


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All stored predictions with labels read back exactly (no type inference)."""
    df = spark.read.schema(PREDICTIONS_SCHEMA).parquet(root)
    return decode_labels(df).select(*[f.name for f in PREDICTIONS_SCHEMA.fields])


def register_predictions_table(spark: SparkSession, name: str, root: str) -> None:
    """Declare the predictions folder as a partitioned catalog table (once)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} "
        "(date DATE, day INT, users BIGINT, prediction DOUBLE, platform STRING, country STRING, type STRING) "
        f"USING parquet PARTITIONED BY (platform, country, type) LOCATION '{root}'"
    )


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Register partitions written outside the catalogue (MSCK REPAIR TABLE)."""
    spark.catalog.recoverPartitions(name)


def listed_partitions(spark: SparkSession, name: str) -> DataFrame:
    """(platform, country, type) of every catalogued partition holding rows."""
    return decode_labels(spark.table(name).select(*PARTITION_COLUMNS).distinct())
