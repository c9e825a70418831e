"""Sales expansion and per-day chunk files: exact counts, bounds, repeatability, file layout."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from result_compare import assert_same_rows, duckdb_rows

from salesflow.plans import archive, dimensions, expansion
from salesflow.sources.tables import read_table


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="salesflow-test-", dir="/tmp")


@pytest.fixture(scope="module")
def expanded(spark, sf001):
    return [r.asDict() for r in expansion.expand_sales(spark, sf001).collect()]


def test_expansion_has_exact_row_count(expanded):
    assert len(expanded) == 30 * 100 * 10
    days = Counter(r["Sale_Date"] for r in expanded)
    assert sorted(days) == [f"202406{d:02d}" for d in range(1, 31)]
    assert set(days.values()) == {1000}


def test_expansion_values_within_bounds(spark, sf001, expanded):
    bounds = {r["Prod_Cat_ID"]: r for r in archive.category_bounds(spark, sf001).collect()}
    products = {r["Product_ID"]: r["Prod_Cat_ID"] for r in read_table(spark, sf001, "products").collect()}
    employees = {r["Employee_ID"] for r in read_table(spark, sf001, "employees").collect()}
    pairs = {(r["Customer_ID"], r["Quantity_Sold"]) for r in read_table(spark, sf001, "sale_archive").collect()}
    codes = {r["Product_ID"]: r["product_code"] for r in dimensions.product_codes(spark, sf001).collect()}
    for r in expanded:
        b = bounds[products[r["Product_ID"]]]
        assert b["Cost_Price_Min"] <= r["Cost_Price_per_Unit"] <= b["Cost_Price_Max"]
        assert b["Selling_Expenses_Min"] <= r["Selling_Expenses"] <= b["Selling_Expenses_Max"]
        base = r["Cost_Price_per_Unit"] * r["Quantity_Sold"] + r["Selling_Expenses"]
        assert math.floor(0.8 * base) - 1 <= r["Sales_Revenue"] <= 2 * base
        assert r["Employee_ID"] in employees
        assert r["Channel_CD"] in {"F01", "F02", "F03"}
        assert (r["Customer_ID"], r["Quantity_Sold"]) in pairs
        tx = r["Transaction_ID"]
        assert tx.startswith("2024" + codes[r["Product_ID"]]) and tx[-5:].isdigit()
        assert len(tx) == 4 + len(codes[r["Product_ID"]]) + 5


def test_expansion_repeats_with_seed_and_ignores_partitioning(spark, sf001):
    arch = read_table(spark, sf001, "sale_archive")
    prods = read_table(spark, sf001, "products")
    emps = read_table(spark, sf001, "employees")
    bounds = archive.category_bounds_of(arch, prods)
    args = (dt.date(2024, 6, 1), dt.date(2024, 6, 3), 20, 4, 7)
    a = expansion.expand(spark, arch, prods, emps, bounds, *args).collect()
    b = expansion.expand(spark, arch.repartition(13), prods.repartition(3), emps.coalesce(1), bounds, *args).collect()
    assert len(a) == 3 * 20 * 4
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    other = expansion.expand(spark, arch, prods, emps, bounds, *args[:-1], 8).collect()
    assert Counter(map(tuple, a)) != Counter(map(tuple, other))


def test_slot_copies_share_customer_and_quantity(spark, sf001):
    arch = read_table(spark, sf001, "sale_archive")
    prods = read_table(spark, sf001, "products")
    rows = expansion.expand(
        spark, arch, prods, read_table(spark, sf001, "employees"), archive.category_bounds_of(arch, prods),
        dt.date(2024, 6, 1), dt.date(2024, 6, 1), 1, 25, 3,
    ).collect()
    assert len(rows) == 25
    assert len({(r["Customer_ID"], r["Quantity_Sold"]) for r in rows}) == 1


def files_per_day(path: str) -> dict[str, list[str]]:
    out = {}
    for d in os.listdir(path):
        if d.startswith("file_day="):
            out[d.split("=", 1)[1]] = [f for f in os.listdir(os.path.join(path, d)) if f.endswith(".csv")]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_chunk_files_match_statement_and_layout(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = fresh_dir() + "/chunks"
    back = expansion.write_daily_chunk_files(spark, root, out, records_per_file=100)
    assert_same_rows(back, expansion.WRITE_DAILY_CHUNK_FILES_SQL, root)
    _, rows = duckdb_rows(root, expansion.WRITE_DAILY_CHUNK_FILES_SQL)
    per_day = Counter(str(r[0]) for r in rows)
    layout = files_per_day(out)
    assert set(layout) == set(per_day)
    for day, n in per_day.items():
        assert len(layout[day]) == math.ceil(n / 100), day
    # Writing again replaces the days written instead of adding copies.
    again = expansion.write_daily_chunk_files(spark, root, out, records_per_file=100)
    assert again.count() == len(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_expansion_matches_its_statement_row_for_row(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(expansion.expand_sales(spark, root), expansion.EXPAND_SALES_SQL, root)


def test_expansion_can_append_to_a_database_table(spark, sf001):
    from salesflow.session import embedded_database_url
    from salesflow.sources.jdbc import scan_jdbc_table

    url = embedded_database_url(spark)
    out = fresh_dir()
    for _ in range(2):
        expansion.run_expansion(spark, sf001, out, dt.date(2024, 6, 1), dt.date(2024, 6, 2), 5, 3, jdbc_url=url)
    table = scan_jdbc_table(spark, url, "sales")
    assert table.count() == 2 * 2 * 5 * 3
    assert table.columns == expansion.OUTPUT_COLUMNS


def test_snapshots_are_reused_when_all_exist(spark, sf001):
    snap = fresh_dir() + "/snapshots"
    first = expansion.snapshot_tables(spark, sf001, snap)
    # With every snapshot present the source folder is not read at all, so a missing folder is fine.
    again = expansion.snapshot_tables(spark, "/nonexistent-source-folder", snap)
    for name in ("products", "employees", "sale_archive"):
        assert again[name].count() == first[name].count() == read_table(spark, sf001, name).count()


def test_parse_writes_the_date_quarantine(spark, odd):
    out = fresh_dir() + "/quarantine"
    parsed = archive.parse_archive_sales(spark, odd, quarantine_path=out)
    bad = spark.read.parquet(out)
    assert bad.count() == parsed.where("NOT date_ok").count() == archive.archive_date_quarantine(spark, odd).count()
    assert bad.columns == read_table(spark, odd, "sale_archive").columns
