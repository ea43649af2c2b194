"""Log documents packed in zip and tar.gz archives.

Archives are read as binary files and unpacked on the executors, one archive
per row, so the work spreads over the cluster and no archive passes through
the driver.  An archive is read to its end before any member leaves it: a
damaged one yields a report row and no members, and never fails the job.
Members leave in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources.documents import parse_documents

MEMBER_DDL = "archive string, member string, value string, error string"


def _unpacker():
    """A self-contained batch function (standard library and pandas only)."""

    def unpack(batches):
        import io
        import tarfile
        import zipfile

        import pandas as pd

        def members(data):
            """(name, bytes) of every file in the archive, in order."""
            if zipfile.is_zipfile(io.BytesIO(data)):
                with zipfile.ZipFile(io.BytesIO(data)) as archive:
                    for info in archive.infolist():
                        if not info.is_dir():
                            yield info.filename, archive.read(info)
            else:
                with tarfile.open(fileobj=io.BytesIO(data), mode="r:*") as archive:
                    for info in archive:
                        if info.isfile():
                            yield info.name, archive.extractfile(info).read()

        def frame(rows):
            return pd.DataFrame(rows, columns=["archive", "member", "value", "error"])

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                data = bytes(content)
                try:
                    for _ in members(data):
                        pass
                except Exception as exc:  # a damaged archive is reported, not fatal
                    yield frame([(path, None, None, f"{type(exc).__name__}: {exc}")])
                    continue
                rows, held = [], 0
                for name, text in members(data):
                    rows.append((path, name, text.decode("utf-8", "replace"), None))
                    held += len(text)
                    if held > 8_000_000:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    return unpack


def archive_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive member (archive, member, value), or per damaged archive (error)."""
    raw = spark.read.format("binaryFile").load(path).select("path", "content")
    return raw.mapInPandas(_unpacker(), MEMBER_DDL)


def read_log_archives(spark: SparkSession, path: str) -> DataFrame:
    """Members parsed as log documents: archive, member, value, error, doc, is_document."""
    members = archive_members(spark, path)
    parsed = parse_documents(members.where(F.col("error").isNull()))
    return parsed


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """(archive, member, problem): damaged archives and members that are not documents."""
    members = archive_members(spark, path)
    damaged = members.where(F.col("error").isNotNull()).select(
        "archive", "member", F.concat(F.lit("damaged archive: "), F.col("error")).alias("problem")
    )
    bad = parse_documents(members.where(F.col("error").isNull())).where(~F.col("is_document")).select(
        "archive", "member", F.lit("not a log document").alias("problem")
    )
    return damaged.unionByName(bad)
