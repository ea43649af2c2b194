"""Forecast request worker as a Structured Streaming query.

Requests arrive as rows (message_id, sent_at, body).  Each micro-batch
normalises its requests, refits the distinct requested segments from the
training table, replaces only those segments' prediction folders and writes
one completion per request (Success, InsufficientData or Failed, echoing its
JobId): a segment that can't be fitted does not keep others waiting.

A batch's completions fill a folder of their own, which a repeated batch
replaces, and a message completed in an earlier batch gets no second one.  A
storage error, such as a missing training table, stops the stream before the batch
counts as done, so a restart serves its requests again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import requests as RQ
from usagelens.plans import forecast_job

COMPLETION_DDL = "message_id string, job_id string, platform string, country string, status string, epoch long"


def _handler(spark: SparkSession, training_path: str, predictions_root: str, completions_path: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        reqs = RQ.normalised_requests(batch).persist()
        try:
            segments = reqs.select("platform", "country").distinct()
            status = forecast_job.fit_and_store(spark, spark.read.parquet(training_path), segments, predictions_root)
            done = reqs.join(status.select("platform", "country", "status"), ["platform", "country"], "left")
            if epoch_id:
                earlier = spark.read.schema(COMPLETION_DDL).option("ignoreMissingFiles", True).parquet(completions_path)
                done = done.join(earlier.where(F.col("epoch") < epoch_id).select("message_id"), "message_id", "left_anti")
            (
                done.select("message_id", "job_id", "platform", "country", F.coalesce("status", F.lit("InsufficientData")).alias("status"))
                .dropDuplicates(["message_id"])
                .write.mode("overwrite").parquet(f"{completions_path.rstrip('/')}/epoch={epoch_id}")
            )
        finally:
            reqs.unpersist()

    return handle


def start_worker(spark: SparkSession, requests: DataFrame, training_path: str, predictions_root: str,
                 completions_path: str, checkpoint: str, available_now: bool = True):
    """Start the worker over a streaming DataFrame of request messages."""
    writer = (
        requests.writeStream.foreachBatch(_handler(spark, training_path, predictions_root, completions_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def request_stream(spark: SparkSession, folder: str, table_file: str = "forecast_requests.parquet") -> DataFrame:
    """The request table of a data folder, a single file or a folder of files, as a file stream."""
    schema = spark.read.parquet(f"{folder}/{table_file}").schema
    # A stream takes a plain path for a folder; a pattern may also match a file.
    return spark.readStream.schema(schema).parquet(f"{folder}/{{{table_file}}}")


def completions(spark: SparkSession, completions_path: str) -> DataFrame:
    """One completion per request message."""
    return spark.read.schema(COMPLETION_DDL).parquet(completions_path).drop("epoch")


def run_once(spark: SparkSession, training_path: str, predictions_root: str, platform: str, country: str):
    """Handle one given segment without the queue."""
    return forecast_job.run_segment(spark, training_path, predictions_root, platform, country)
