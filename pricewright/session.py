"""Where jobs keep the tables they write between stages.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it is read from the
session, never invented. Only a local session without that setting gets a fresh scratch folder of
its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Only a local session with neither gets a fresh scratch folder, registered as its checkpoint
    folder; a cluster session without a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricewright-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job under the work folder."""
    return "/".join([work_dir(spark), "pricewright", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work folder, for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder where a publishing job keeps the tables it makes from one input folder."""
    return job_dir(spark, job, hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12])
