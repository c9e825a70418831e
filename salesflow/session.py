"""Session-level helpers: where jobs may write their own working data.

Jobs that must write something before they can answer (a CSV export read
back, an embedded test database, a ledger, a stream checkpoint) write under
the session's checkpoint directory, which on a cluster is the shared folder
named by ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one only for a local session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its working data"
        )
    root = tempfile.mkdtemp(prefix="salesflow-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesflow-work/{name}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder that Spark writes was written to the end, which leaves a ``_SUCCESS`` file."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to non-Hadoop code (such as Derby)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def embedded_database_url(spark: SparkSession, name: str = "db") -> str:
    """A JDBC URL of a new embedded Derby database under the checkpoint root.

    Embedded Derby lives inside one JVM, so it serves a local session only
    (its tasks run in the driver's JVM); a cluster job passes the URL of a
    real database server instead.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("an embedded database serves local sessions only; pass a JDBC URL")
    path = local_path(work_dir(spark, name))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return f"jdbc:derby:{path};create=true"
