"""Physical plans: broadcast dimension joins, filters pushed to the scan, pruned columns."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from salesflow.plans import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_of(text: str, table: str) -> str:
    blocks = re.split(r"\n\(\d+\) ", text)
    return next(b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b)


def test_enrichment_broadcasts_every_dimension(spark, sf001):
    text = plan_text(reports.enrich_sales_report(spark, sf001))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    tree = text.split("\n\n")[0]
    assert tree.split("Scan parquet")[0].count("BroadcastHashJoin") == 3  # above the scan of the sales lines
    fact = scan_of(text, "sale_records")
    assert "IsNotNull(Product_ID)" in fact and "IsNotNull(Employee_ID)" in fact


def test_scans_read_only_used_columns(spark, sf001):
    fact = scan_of(plan_text(reports.daily_counts(spark, sf001)), "sale_records")
    read_schema = re.search(r"ReadSchema: (struct<.*>)", fact).group(1)
    assert "Sale_Date" in read_schema
    for unused in ("Transaction_ID", "Customer_ID", "Sales_Revenue", "file_path"):
        assert unused not in read_schema
    bounds = plan_text(reports.repeated_sale_rows(spark, sf001))
    assert "HashAggregate" in bounds and "partial_count" in bounds
