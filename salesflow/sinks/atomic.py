"""Making a file or folder appear under its final name once, whoever else tries."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from salesflow.session import local_path


def move_once(spark: SparkSession, source: str, target: str) -> bool:
    """Move a finished file or folder to ``target`` if nothing is there yet; returns whether it was moved.

    Of several that try at the same time, one succeeds.  The others' sources stay as they are; a store that moves a
    folder into an existing one leaves it there under its own, hidden name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    new, final = path(source), path(target)
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return False
    if fs.getUri().getScheme() != "file":
        return fs.rename(new, final)
    here, there = local_path(source), local_path(target)
    try:
        os.rename(here, there) if os.path.isdir(here) else os.link(here, there)  # renaming a local file would replace the other
    except OSError:
        if not os.path.exists(there):
            raise
        return False
    return True
