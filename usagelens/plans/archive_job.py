"""From uploaded log archives to the dashboard tables, in one run that can be stopped and continued.

Archives are taken in step by step: unpacked, anonymised and written as
documents.  A step counts once its archives are listed in the table
`finished`, which is written last and as one file.  A run that starts again
takes in only archives that are not listed, and readers ignore what a stopped
step left behind.  Facts and dashboard tables go to a new folder each time, so
earlier ones stay readable.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.operators.document_privacy import anonymise_documents, unreadable_documents
from usagelens.plans import etl, incremental, rollup_job
from usagelens.sources.archives import archive_members
from usagelens.sources.documents import document_elements, parse_documents

ARCHIVES_PER_STEP = 10_000
FINISHED_DDL = "archive string, step string"
DOCUMENTS_DDL = "archive string, file_name string, server_ms bigint, n_elements int, n_replaced int, document string, step string"
SKIPPED_DDL = "archive string, file_name string, problem string, step string"


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """(archive, step) of all archives taken in; none before the first step."""
    spark.createDataFrame([], FINISHED_DDL).write.mode("append").parquet(f"{root}/finished")
    return spark.read.schema(FINISHED_DDL).parquet(f"{root}/finished")


def _of_finished_steps(spark: SparkSession, root: str, table: str, ddl: str) -> DataFrame:
    steps = [r.step for r in _finished(spark, root).select("step").distinct().collect()]  # one for 10,000 archives
    spark.createDataFrame([], ddl).write.mode("append").partitionBy("step").parquet(f"{root}/{table}")
    return spark.read.schema(ddl).parquet(f"{root}/{table}").where(F.col("step").isin(steps)).drop("step")


def take_in(spark: SparkSession, archives: list[str], ip_ranges: DataFrame, root: str) -> None:
    """One step: write the anonymised documents of these archives and a report of what was skipped."""
    step = uuid.uuid4().hex
    # The reader takes names as patterns, so their special characters are escaped.
    members = archive_members(spark, [re.sub(r"([\[\]{}*?\\])", r"\\\1", a) for a in archives])
    members = members.withColumn("doc_id", F.struct("archive", "member")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = parse_documents(members.where("error IS NULL"))
        documents = anonymise_documents(parsed, ip_ranges).select(
            "doc_id.archive", F.col("doc_id.member").alias("file_name"),
            "server_ms", "n_elements", "n_replaced", "document", F.lit(step).alias("step"),
        )
        documents.write.mode("append").partitionBy("step").parquet(f"{root}/documents")
        damaged = members.where("error IS NOT NULL").select("doc_id", F.concat(F.lit("damaged archive: "), "error").alias("problem"))
        skipped = damaged.unionByName(unreadable_documents(parsed)).select(
            "doc_id.archive", F.col("doc_id.member").alias("file_name"), "problem", F.lit(step).alias("step")
        )
        skipped.write.mode("append").partitionBy("step").parquet(f"{root}/skipped")
    finally:
        members.unpersist()
    spark.createDataFrame([(a, step) for a in archives], FINISHED_DDL).coalesce(1).write.mode("append").parquet(f"{root}/finished")


def take_in_new(spark: SparkSession, archives: str, ip_ranges: DataFrame, root: str,
                archives_per_step: int = ARCHIVES_PER_STEP) -> int:
    """Take in the archives of a folder that no earlier run finished; returns their number.

    Only names pass through the session, which lists them to read them anyway."""
    listed = spark.read.format("binaryFile").load(archives).select(F.col("path").alias("archive"))
    new = sorted(r.archive for r in listed.join(_finished(spark, root), "archive", "left_anti").collect())
    for start in range(0, len(new), archives_per_step):
        take_in(spark, new[start:start + archives_per_step], ip_ranges, root)
    return len(new)


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The anonymised documents of all finished steps, one for each file name.

    A file packed several times counts as in the last of its archives by name.
    Such files are few; only their documents are compared.

    Columns: archive, file_name, server_ms, n_elements, n_replaced, document."""
    found = _of_finished_steps(spark, root, "documents", DOCUMENTS_DDL)
    repeated = found.groupBy("file_name").count().where("count > 1").select("file_name")
    last = Window.partitionBy("file_name").orderBy(F.desc("archive"), "document")
    chosen = found.join(repeated, "file_name", "left_semi").withColumn("n", F.row_number().over(last)).where("n = 1")
    return found.join(repeated, "file_name", "left_anti").unionByName(chosen.drop("n"))


def skipped(spark: SparkSession, root: str) -> DataFrame:
    """(archive, file_name, problem): damaged archives, and members that are no log documents."""
    return _of_finished_steps(spark, root, "skipped", SKIPPED_DDL)


def run_archives(spark: SparkSession, archives: str, ip_ranges: DataFrame, root: str,
                 archives_per_step: int = ARCHIVES_PER_STEP) -> dict[str, str]:
    """Take in new archives, then build facts and dashboard tables from all documents taken in so far.

    Returns the path of each table: usage, summary, rejects, quarantine, users,
    returned_users, event_metrics and theme."""
    take_in_new(spark, archives, ip_ranges, root, archives_per_step)
    documents = stored_documents(spark, root).select(F.col("file_name").alias("doc_id"), F.col("document").alias("value"))
    tables = f"{root}/tables-{uuid.uuid4().hex[:12]}"
    paths = etl.write_fact_tables(document_elements(parse_documents(documents)), tables)
    return paths | rollup_job.run_rollups(spark, incremental.read_merged_facts(spark, tables), f"{tables}/dashboard")
