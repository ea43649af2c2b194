"""Continuous fact ingestion as a Structured Streaming query.

Log rows (file_name, server_ms, pos, record) may arrive in any order and a
file's rows may be split across micro-batches.  Whether a file is damaged is
only known once all its rows are in, so each micro-batch:

1. appends its rows to an element store bucketed by file name;
2. judges again only the files it touched, from all their rows received so
   far, and replaces their facts and reject reports.  No row is parsed twice.

So a late row (a damaged element, a repeated position) corrects its own file
and leaves the others alone.  The checkpoint makes restarts lose and repeat
nothing; replaying a batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import facts as FX
from usagelens.plans.incremental import merge_batch


def _handler(spark: SparkSession, store: str, out_root: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, batch, store, out_root, batch=epoch_id, whole_files=False)

    return handle


def start_ingest(spark: SparkSession, log_rows: DataFrame, store: str, out_root: str, checkpoint: str,
                 available_now: bool = True):
    """Start continuous ingestion of a streaming DataFrame of log rows."""
    writer = log_rows.writeStream.foreachBatch(_handler(spark, store, out_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of log rows arriving in a folder, as a stream."""
    reader = spark.readStream.schema("file_name string, server_ms bigint, pos int, record string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_usage(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(FX.USAGE_SCHEMA).parquet(f"{out_root}/usage").select(*FX.USAGE_COLUMNS)
