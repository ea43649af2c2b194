"""Session settings and shared output locations.

Jobs that must materialise data write under the shared folder that the
cluster names in `spark.checkpoint.dir`; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: spark.checkpoint.dir, else the
    folder given to SparkContext.setCheckpointDir.

    Without either, a session in a single process gets a temporary folder; on
    a cluster the setting is required, as executors see no local folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        base = tempfile.mkdtemp(prefix="usagelens-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that materialise data need it")
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run's output under the shared folder."""
    return f"{shared_dir(spark)}/usagelens/{name}-{uuid.uuid4().hex[:12]}"
