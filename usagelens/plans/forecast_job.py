"""Forecast jobs: fit segments from the training table and store predictions.

The training table is the daily users rollup written unpartitioned.  Writes
replace only the folders of the segments fitted in the run, record a status
per segment (Success, InsufficientData or Failed) and refresh the catalogued
partitions so readers see the new segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import forecast as FC
from usagelens.session import new_output_dir
from usagelens.sources import predictions as PR

STATUS_FOLDER = "_segment_status"


def fit_and_store(spark: SparkSession, daily_users: DataFrame, segments: DataFrame | None,
                  predictions_root: str, table: str | None = None, **kw) -> DataFrame:
    """Fit the requested segments (all when `segments` is None) and store them.

    Returns the per-segment status rows (platform, country, n_days, status),
    including requested pairs without any data (n_days 0).  A segment that
    can't be fitted has the status Failed; the others are stored all the same."""
    series = FC.training_series(daily_users)
    if segments is not None:
        series = series.join(segments.select("platform", "country").distinct(), ["platform", "country"], "left_semi")
    preds = FC.forecast_segments(series, FC.last_date(daily_users), report_failures=True, **kw).persist()
    try:
        PR.write_predictions(preds.where("type != 'failed'"), predictions_root)
        failed = preds.where("type = 'failed'").select("platform", "country").collect()  # at most one row a segment
    finally:
        preds.unpersist()
    status = FC.segment_status(series)
    if failed:
        fault = spark.createDataFrame(failed, "platform string, country string").withColumn("fault", F.lit("Failed"))
        status = status.join(F.broadcast(fault), ["platform", "country"], "left")
        status = status.withColumn("status", F.coalesce("fault", "status")).drop("fault")
    if segments is not None:
        status = (
            segments.select("platform", "country").distinct()
            .join(status, ["platform", "country"], "left")
            .select("platform", "country",
                    F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
                    F.coalesce("status", F.lit("InsufficientData")).alias("status"))
        )
    if table is not None:
        PR.register_predictions_table(spark, table, predictions_root)
        PR.refresh_partitions(spark, table)
    return status


def stale_segments(daily_users: DataFrame, stored: DataFrame) -> DataFrame:
    """(platform, country, gone): segments whose stored predictions no longer follow from the daily users.

    Their series changed, their horizon starts on another date, or they are
    gone: too few dates are left to fit.  A series has one entry per day."""
    segment, entry = ["platform", "country"], F.struct("date", "users")
    now = FC.training_series(daily_users).groupBy(*segment).agg(F.sort_array(F.collect_list(entry)).alias("now"))
    had = stored.groupBy(*segment).agg(
        F.sort_array(F.collect_list(F.when(F.col("type") == "train", entry))).alias("had"),
        F.min(F.when(F.col("type") == "test", F.col("date"))).alias("start"),
    )
    both = now.where(F.size("now") > FC.DEGREE).join(had, segment, "full")
    current = F.col("now").eqNullSafe(F.col("had")) & F.col("start").eqNullSafe(F.lit(FC.last_date(daily_users)).cast("date"))
    return both.where(~current).select(*segment, F.col("now").isNull().alias("gone"))


def update_predictions(spark: SparkSession, daily_users: DataFrame, predictions_root: str, table: str | None = None) -> int:
    """Fit only the segments whose stored predictions are stale, and empty those that are gone.

    Returns their number; with none, nothing is written."""
    PR.create_predictions(spark, predictions_root)
    # Written first: the comparison must not run again once predictions change.
    found = new_output_dir(spark, "stale-segments")
    stale_segments(daily_users, PR.read_predictions(spark, predictions_root)).write.parquet(found)
    stale = spark.read.parquet(found)
    gone = [(r.platform, r.country) for r in stale.where("gone").collect()]  # at most one row a segment
    if gone:
        PR.clear_segments(spark, predictions_root, gone)
    changed = stale.where("not gone")
    n_changed = changed.count()
    if n_changed:
        fit_and_store(spark, daily_users, changed, predictions_root, table)
    return len(gone) + n_changed


def run_segment(spark: SparkSession, training_path: str, predictions_root: str,
                platform: str, country: str, table: str | None = None) -> float | None:
    """Fit one segment from the training table, store it and return its in-sample R²."""
    daily_users = spark.read.parquet(training_path)
    seg = spark.createDataFrame([(platform, country)], "platform string, country string")
    fit_and_store(spark, daily_users, seg, predictions_root, table)
    stored = PR.read_predictions(spark, predictions_root).where(
        (F.col("platform") == platform) & (F.col("country") == country)
    )
    row = FC.train_r2(stored).first()
    return None if row is None else row["train_r2"]


def run_all_segments(spark: SparkSession, daily_users: DataFrame, predictions_root: str,
                     table: str | None = None) -> str:
    """Fit every segment, store predictions and the status table; returns the status path."""
    status = fit_and_store(spark, daily_users, None, predictions_root, table)
    path = f"{predictions_root.rstrip('/')}/{STATUS_FOLDER}"
    status.write.mode("overwrite").parquet(path)
    return path
