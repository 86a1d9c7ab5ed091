"""Session settings and shared-storage locations for alignsort jobs.

Jobs that pin an intermediate result, or that write sorted parts and read them
back, need a folder every executor can reach.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the sort jobs rely on.  Adaptive execution re-plans joins whose build
# side turns out small (broadcast at run time), splits skewed join partitions and
# coalesces small hash-shuffle partitions.  Explicitly sized range shuffles keep
# their partition count, which the part layouts depend on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the adaptive-execution and ANSI settings the jobs are written for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    On a cluster it must be set: a job that writes intermediate data has no safe
    place otherwise, and a machine-local folder would be lost with its executor.
    A local-mode session runs every task in one process, so when the setting is
    unset there, a fresh temporary folder is created and set as the session's
    checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="alignsort-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The path is not created; writers create it.  Each call returns a new path, so
    concurrent or repeated runs never collide.
    """
    return f"{shared_dir(spark)}/alignsort-{name}-{uuid.uuid4().hex[:12]}"
