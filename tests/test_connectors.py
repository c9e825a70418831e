"""Airport exports, topics and book messages: statements, round trips and decoding."""

from __future__ import annotations

import json

import pytest
from result_compare import assert_same_rows, duckdb_rows
from salesflow.plans.expansion import snapshot_tables
from salesflow.session import embedded_database_url
from salesflow.sources.jdbc import table_exists


OBJECTS_SQL = """
SELECT CAST(line AS JSON) AS obj FROM airport_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
UNION ALL
SELECT e FROM (SELECT unnest(CAST(line AS JSON[])) AS e FROM airport_lines
               WHERE json_valid(line) AND json_type(line) = 'ARRAY') WHERE json_type(e) = 'OBJECT'
"""


def canon(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def test_an_absent_table_is_known_by_its_sql_state(spark):
    url = embedded_database_url(spark, "absent")
    assert not table_exists(spark, url, "nowhere")
    spark.createDataFrame([(1,)], "a int").write.jdbc(url, "somewhere")
    assert table_exists(spark, url, "somewhere")


def test_an_interrupted_snapshot_is_made_again(spark, sf001, tmp_path):
    for name in ("products", "employees", "sale_archive"):
        (tmp_path / name / "_temporary").mkdir(parents=True)
    assert snapshot_tables(spark, sf001, str(tmp_path))["products"].count() > 0
