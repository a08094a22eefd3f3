"""Session helpers: where jobs keep the tables they write.

Jobs that store tables (fact table, reports, landing, streaming
checkpoints) put them under the shared folder the cluster names in
`spark.checkpoint.dir`.  On a local master with no such setting a fresh
temporary folder is registered instead, which is what tests use; on a
cluster the setting is required, because a machine-local folder would
not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_SUBDIR = "airlake"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airlake-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{_ROOT_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"
