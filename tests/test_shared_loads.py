"""Loads that run at once, break off or are repeated, into database and Parquet tables, and their ledger."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from salesflow.session import embedded_database_url
from salesflow.sinks.jdbc import write_jdbc_once
from salesflow.sources.jdbc import scan_jdbc_table


def rows_of(spark, table, url):
    return sorted(map(tuple, scan_jdbc_table(spark, url, table).collect()))


def test_a_database_load_is_whole_or_absent(spark):
    url = embedded_database_url(spark)
    rows = spark.range(400).selectExpr("id AS Number", "concat('it''s ', id) AS text").repartition(4)
    fails = rows.withColumn("text", F.when(F.col("Number") == 399, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="made-up failure"):
        write_jdbc_once(fails, url, "target", "load '1'")
    assert rows_of(spark, "target", url) == []
    assert write_jdbc_once(rows, url, "target", "load '1'")
    assert not write_jdbc_once(rows, url, "target", "load '1'")
    assert write_jdbc_once(rows.limit(0), url, "target", "empty")
    assert rows_of(spark, "target", url) == [(i, f"it's {i}") for i in range(400)]
