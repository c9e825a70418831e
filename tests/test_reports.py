"""Report versions and report summaries against their DuckDB statements."""

from __future__ import annotations

import pytest
from result_compare import assert_same_rows

from salesflow.plans import reports

CASES = [
    ("enrich_sales_report", reports.enrich_sales_report, reports.ENRICH_SALES_REPORT_SQL, ("Processed_Time",)),
    ("enrich_sales_basic", reports.enrich_sales_basic, reports.ENRICH_SALES_BASIC_SQL, ()),
    ("enrich_sales_iso", reports.enrich_sales_iso, reports.ENRICH_SALES_ISO_SQL, ()),
    ("enrich_sales_lineage", reports.enrich_sales_lineage, reports.ENRICH_SALES_LINEAGE_SQL, ("Processed_Time",)),
    ("daily_counts", reports.daily_counts, reports.DAILY_COUNTS_SQL, ()),
    ("daily_branch_sales", reports.daily_branch_sales, reports.DAILY_BRANCH_SALES_SQL, ()),
    ("monthly_category_profit", reports.monthly_category_profit, reports.MONTHLY_CATEGORY_PROFIT_SQL, ()),
    ("channel_sales_by_year", reports.channel_sales_by_year, reports.CHANNEL_SALES_BY_YEAR_SQL, ()),
    ("region_iso_sales", reports.region_iso_sales, reports.REGION_ISO_SALES_SQL, ()),
    ("salesperson_sales", reports.salesperson_sales, reports.SALESPERSON_SALES_SQL, ()),
    ("loss_making_sales", reports.loss_making_sales, reports.LOSS_MAKING_SALES_SQL, ()),
    ("distinct_source_files", reports.distinct_source_files, reports.DISTINCT_SOURCE_FILES_SQL, ()),
    ("unmatched_sales", reports.unmatched_sales, reports.UNMATCHED_SALES_SQL, ()),
    ("repeated_sale_rows", reports.repeated_sale_rows, reports.REPEATED_SALE_ROWS_SQL, ()),
    ("transaction_id_collisions", reports.transaction_id_collisions, reports.TRANSACTION_ID_COLLISIONS_SQL, ()),
    ("late_rows_by_file", reports.late_rows_by_file, reports.LATE_ROWS_BY_FILE_SQL, ()),
    ("report_table_load", reports.report_table_load, reports.REPORT_TABLE_LOAD_SQL, ("Processed_Time",)),
]


@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_statement(spark, request, folder, name, job, sql, ignore):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), sql, root, ignore)


def test_daily_counts_are_in_date_order_with_null_first(spark, odd):
    rows = reports.daily_counts(spark, odd).collect()
    dates = [r["Sale_Date"] for r in rows]
    assert dates[0] is None or None not in dates
    rest = [d for d in dates if d is not None]
    assert rest == sorted(rest)
    assert sum(r["count"] for r in rows) == reports.enrich_sales_report(spark, odd).count()


def test_report_load_quarantines_what_the_table_cannot_take(spark, odd):
    import tempfile

    from salesflow.sinks.tables import TableRef

    base = tempfile.mkdtemp(prefix="salesflow-load-", dir="/tmp")
    counts = reports.run_report_load(spark, odd, TableRef(f"{base}/report"), f"{base}/quarantine")
    total = reports.enrich_sales_report(spark, odd).count()
    assert counts["loaded"] + counts["rejected"] == total
    assert counts["rejected"] == reports.check_report_contract(spark, odd).count()
    assert counts["unmatched"] == reports.unmatched_sales(spark, odd).count()
    assert "file_name" not in spark.read.parquet(f"{base}/report").columns
    assert reports.run_report_load(spark, odd, TableRef(f"{base}/report"), f"{base}/quarantine") == counts
    assert counts["loaded"] + counts["unmatched"] + counts["rejected"] >= spark.read.parquet(f"{odd}/sale_records.parquet").count()


def test_only_rows_that_may_repeat_are_grouped_as_a_whole(spark):
    from salesflow.operators.marks import sharing_rows
    from salesflow.operators.summaries import repeated_rows

    rows = [(None, "x"), (None, "x"), ("x", None), ("", "x"), ("7", "7")] + [(str(k), str(k)) for k in range(3000)]
    df = spark.createDataFrame(rows, "a string, b string")
    grouped = [tuple(r) for r in sharing_rows(df, df.columns).collect()]
    assert grouped.count((None, "x")) == grouped.count(("7", "7")) == 2 and len(grouped) < 20
    assert {tuple(r) for r in repeated_rows(df).collect()} == {(None, "x", 2), ("7", "7", 2)}
    assert "BroadcastHashJoin" in repeated_rows(df)._jdf.queryExecution().executedPlan().toString()


def test_salted_joins_give_the_broadcast_result(spark, odd):
    from salesflow.operators.enrich import FLAGSHIP, enrich_sales
    from salesflow.sources.tables import load_dimensions

    dims = load_dimensions(spark, odd)
    big = load_dimensions(spark, odd, max_broadcast_rows=0)
    assert not any(big.broadcast.values())
    sales = spark.read.parquet(f"{odd}/sale_records.parquet")
    cols = [c for c in enrich_sales(sales, dims, FLAGSHIP).columns if c != "Processed_Time"]
    fast = enrich_sales(sales, dims, FLAGSHIP).select(cols)
    salted = enrich_sales(sales, big, FLAGSHIP).select(cols)
    assert fast.count() == salted.count()
    assert fast.exceptAll(salted).count() == 0 and salted.exceptAll(fast).count() == 0
