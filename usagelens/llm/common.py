"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.session import new_output_dir

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NON_SPACE = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the cluster's shared folder and read it back.

    Later steps then read files that every executor sees, so a lost executor
    costs only its running tasks, and values that depend on how rows were
    dealt out (row ids) stay as they are."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """`df` with `position`: each row's 0-based place in its group by `order`.

    Rows are dealt out by ranges of (groups, order), so a group that holds
    most rows spreads over many tasks; only the row counts of each task and
    group meet in a window."""
    keys = [*groups, *order]
    dealt = stored(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row_at", F.monotonically_increasing_id()),
        name,
    ).withColumn("part", F.shiftright("row_at", 33))
    parts = dealt.groupBy(*groups, "part").agg(F.min("row_at").alias("first_at"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *[F.col(g).alias(f"start_{g}") for g in groups],
        F.col("part").alias("start_part"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_at")).alias("shift"),
    )
    same: Column = dealt["part"] == starts["start_part"]
    for g in groups:
        same = same & dealt[g].eqNullSafe(starts[f"start_{g}"])
    return dealt.join(starts, same).select(
        *df.columns, (F.col("row_at") + F.col("shift")).alias("position")
    )


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
