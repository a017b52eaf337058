"""Session-level helpers: where jobs keep their checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...).
    When it is unset and Spark runs in local mode, a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    base = tempfile.mkdtemp(prefix="switchboard-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/switchboard/{job}/{uuid.uuid4().hex}"
