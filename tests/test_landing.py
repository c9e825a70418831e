"""Changes of a landing area against SQL and made-up listings; JSON types against a plain count."""

from __future__ import annotations

import json

import pytest
from result_compare import assert_same_rows

from salesflow.operators.folders import folder_changes


def test_folders_of_odd_paths(spark):
    columns = "path string, modified timestamp, size_bytes long"
    earlier = spark.sql("SELECT * FROM VALUES ('top', 1), ('/a/x', 1), ('/a/y', 1), ('b//z', 1), ('gone/1/2', 1) t(path, at)")
    later = spark.sql("SELECT * FROM VALUES ('top', 2), ('/a/x', 1), ('/a/y', 0), ('b//z', 1), ('/new', 1) t(path, at)")
    earlier, later = (df.selectExpr("path", "timestamp_seconds(at) AS modified", "10L AS size_bytes") for df in (earlier, later))
    found = {r.folder: tuple(r)[1:] for r in folder_changes(earlier, later).collect()}
    assert found == {
        "": (5, 50, 1, 1, 2, ["/new", "top"]), "/a": (2, 20, 0, 0, 1, ["/a/y"]), "b": (1, 10, 0, 0, 0, []), "b/": (1, 10, 0, 0, 0, []),
        "gone": (0, 0, 0, 1, 0, []), "gone/1": (0, 0, 0, 1, 0, ["gone/1/2"]),
    }
    assert folder_changes(spark.createDataFrame([], columns), spark.createDataFrame([], columns)).count() == 0
