"""Database tables read in ranges of their keys."""

from __future__ import annotations

from salesflow.session import embedded_database_url
from salesflow.sources.jdbc import key_ranges, scan_jdbc_parallel


def test_tasks_read_equal_shares_and_each_row_once(spark):
    """A made-up table: very uneven numbers, one day with half of all rows, and days without a value."""
    url = embedded_database_url(spark)
    rows = spark.range(4000).selectExpr(
        "id", "CAST(power(1.005, id) AS DECIMAL(30, 2)) AS \"Uneven\"".replace('"', "`"),
        "CASE WHEN id % 2 = 0 THEN DATE '2024-06-01' WHEN id % 40 > 1 THEN date_add(DATE '2024-01-01', CAST(id % 365 AS INT)) END AS `Day`",
    )
    rows.write.jdbc(url, "numbers")
    for keys in (["Uneven"], ["Day", "id"]):
        found = scan_jdbc_parallel(spark, url, "numbers", keys, rows_per_task=400)
        assert sorted(r.id for r in found.select("id").collect()) == list(range(4000))
        sizes = [len(part) for part in found.rdd.glom().collect()]
        assert 10 <= len(sizes) <= 16 and max(sizes) <= 800
    assert key_ranges(spark, url, "numbers", ["id"]) == []
    assert scan_jdbc_parallel(spark, url, "numbers", [], rows_per_task=400).count() == 4000
