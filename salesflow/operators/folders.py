"""What changed between two listings of a landing area, found by the hashes of its folders.

A folder's hash combines the paths and modification times of the files directly in it.  Only files of folders whose hash
differs are compared one by one, so two listings of a very large area that differ in few places cost two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = "x", "y"


def folder_hashes(listing: DataFrame) -> DataFrame:
    """Each folder that holds files directly: (folder, n_files, size_bytes, x, y).

    ``listing`` holds ``path``, ``modified`` and ``size_bytes``, each path once.  A file without a ``/`` lies in the folder ''.
    """
    return with_folder(listing).groupBy("folder").agg(
        F.count("*").alias("n_files"), F.sum("size_bytes").alias("size_bytes"),
        F.bit_xor(F.xxhash64("path", "modified")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "modified", "path")).alias("y"),
    )


def with_folder(listing: DataFrame) -> DataFrame:
    return listing.withColumn("folder", F.regexp_extract("path", "(?s)^(.*)/", 1))


def changed_files(earlier: DataFrame, later: DataFrame, folders: DataFrame) -> DataFrame:
    """The files of the given folders that are new, removed or rewritten: (folder, path, status)."""
    old, new = (with_folder(files).join(folders, "folder", "left_semi").select("folder", "path", F.col("modified").alias(name))
                for files, name in ((earlier, "old"), (later, "new")))
    status = F.expr("CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'removed' WHEN old <> new THEN 'rewritten' END")
    return old.join(new, ["folder", "path"], "full").select("folder", "path", status.alias("status")).where("status IS NOT NULL")


def folder_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row for every folder at every level: its files in the later listing, and how many changed below it.

    The paths that changed are listed, in order, for the folder they lie in directly.  A file counts as rewritten if its
    modification time differs, whichever is later.
    """
    before = folder_hashes(earlier).select("folder", *(F.col(c).alias(f"old_{c}") for c in HASHES))
    folders = folder_hashes(later).join(before, "folder", "full")
    same = F.lit(True)
    for c in HASHES:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    files = changed_files(earlier, later, folders.where(~same).select("folder"))
    changes = files.groupBy("folder").agg(
        *(F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("new", "removed", "rewritten")), F.array_sort(F.collect_list("path")).alias("changed_paths")
    )
    sums = "n_files", "size_bytes", "n_new", "n_removed", "n_rewritten"
    direct = folders.join(changes, "folder", "left").select("folder", *(F.coalesce(c, F.lit(0)).alias(c) for c in sums), "changed_paths")
    above = F.expr("array_distinct(array_append(transform(sequence(1, size(split(folder, '/'))), n -> array_join(slice(split(folder, '/'), 1, n), '/')), ''))")
    direct = direct.withColumn("above", F.explode(above))
    own = F.when(F.col("above") == F.col("folder"), F.col("changed_paths"))
    return direct.groupBy(F.col("above").alias("folder")).agg(
        *(F.sum(c).alias(c) for c in sums), F.coalesce(F.any_value(own, F.lit(True)), F.array().cast("array<string>")).alias("changed_paths")
    )
