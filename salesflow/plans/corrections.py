"""What a second delivery of sales files corrects, line by line and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.money import profit
from salesflow.operators.enrich import match_sales
from salesflow.operators.files import pending_files
from salesflow.operators.pairing import pair_lines
from salesflow.plans.incremental import load_name, load_together, rows_of_files
from salesflow.schemas import SALE_RECORD_SCHEMA
from salesflow.session import work_dir
from salesflow.sinks.ledger import RunLedger
from salesflow.sinks.tables import LOAD_COLUMN, TableRef
from salesflow.sources.tables import Dimensions, read_table, shared_dimensions


def delivery_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line of the files that the second delivery rewrote: same, corrected, added or removed."""
    before, after = read_table(spark, root, "landed_files"), read_table(spark, root, "later_files")
    rewritten = before.alias("a").join(after.alias("b"), "path").where("a.modified <> b.modified").select("path")
    old, new = (rows_of_files(read_table(spark, root, t), rewritten).select(*SALE_RECORD_SCHEMA.names) for t in ("sale_records", "later_records"))
    found = pair_lines(old, new, ["file_path", "Transaction_ID"], "Sales_Revenue")
    return found.withColumnsRenamed({"old_Sales_Revenue": "old_revenue", "new_Sales_Revenue": "new_revenue"})


# --- Daily totals kept up to date --------------------------------------------------------------------


def file_totals(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Lines, revenue and profit of each landed file and sale date, over the lines whose product and employee are known."""
    lines = match_sales(sales, dims).withColumn("profit", profit("Sales_Revenue", "Cost_Price_per_Unit", "Quantity_Sold", "Selling_Expenses"))
    return lines.groupBy("file_path", "Sale_Date").agg(
        F.count("*").alias("lines"), F.sum(F.col("Sales_Revenue").cast("long")).alias("revenue"), F.sum("profit").alias("profit")
    )


def daily_totals(totals: TableRef, ledger: RunLedger, last_run: int) -> DataFrame:
    """Daily totals as they were after a run: each file counts with what its latest run until then stored."""
    latest = ledger.read().where(F.col("run_id") <= last_run).groupBy("path").agg(F.max("run_id").alias("run_id"))
    latest = latest.select(F.col("path").alias("file_path"), F.concat(F.lit(load_name(ledger.path, "")), "run_id").alias(LOAD_COLUMN))
    stored = totals.read(ledger.spark, with_load=True).join(latest, ["file_path", LOAD_COLUMN], "left_semi")
    return stored.groupBy("Sale_Date").agg(*(F.sum(c).alias(c) for c in ("lines", "revenue", "profit")))


def restate_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales before and after the second delivery.

    Each delivery stores the totals of its files only; rows of unchanged files are not read again.
    """
    base, dims = work_dir(spark, "restate-daily-sales"), shared_dimensions(spark, root)
    totals, ledger, runs = TableRef(f"{base}/totals"), RunLedger(spark, f"{base}/ledger"), []
    for files, lines in (("landed_files", "sale_records"), ("later_files", "later_records")):
        listing, sales = read_table(spark, root, files), read_table(spark, root, lines)
        load_together(ledger, lambda known: pending_files(listing, known, mark=None), lambda taken: file_totals(rows_of_files(sales, taken), dims), totals)
        runs.append(ledger.last_run())
    if not runs[-1]:
        return spark.createDataFrame([], ", ".join(["Sale_Date date", *(f"{c}_{when} long" for when in ("before", "after") for c in ("lines", "revenue", "profit"))]))
    sides = [daily_totals(totals, ledger, run).select(F.lit(i).alias("side"), "*") for i, run in enumerate(runs)]
    return sides[0].unionByName(sides[1]).groupBy("Sale_Date").agg(*(
        F.coalesce(value, F.lit(0)).alias(f"{c}_{when}") if c == "lines" else value.alias(f"{c}_{when}")
        for i, when in enumerate(("before", "after")) for c in ("lines", "revenue", "profit")
        for value in [F.sum(F.when(F.col("side") == i, F.col(c)))]
    ))


_KNOWN_LINES = """
SELECT s.Sale_Date, s.Sales_Revenue AS revenue,
       s.Sales_Revenue - (s.Cost_Price_per_Unit * s.Quantity_Sold + s.Selling_Expenses) AS profit
FROM ({0}) s WHERE s.Product_ID IN (SELECT Product_ID FROM products) AND s.Employee_ID IN (SELECT Employee_ID FROM employees)
"""

RESTATE_DAILY_SALES_SQL = f"""
WITH changed AS (
  SELECT path FROM later_files EXCEPT
  SELECT a.path FROM later_files a JOIN landed_files b ON a.path = b.path AND a.modified = b.modified
), old AS (SELECT * FROM sale_records WHERE file_path IN (SELECT path FROM landed_files)),
new AS (
  SELECT * FROM old WHERE file_path NOT IN (SELECT path FROM changed)
  UNION ALL SELECT * FROM later_records WHERE file_path IN (SELECT path FROM changed)
), lines AS (SELECT 0 AS side, * FROM ({_KNOWN_LINES.format("SELECT * FROM old")}) UNION ALL SELECT 1, * FROM ({_KNOWN_LINES.format("SELECT * FROM new")}))
SELECT Sale_Date,
       count(*) FILTER (side = 0) AS lines_before, CAST(sum(revenue) FILTER (side = 0) AS BIGINT) AS revenue_before,
       CAST(sum(profit) FILTER (side = 0) AS BIGINT) AS profit_before,
       count(*) FILTER (side = 1) AS lines_after, CAST(sum(revenue) FILTER (side = 1) AS BIGINT) AS revenue_after,
       CAST(sum(profit) FILTER (side = 1) AS BIGINT) AS profit_after
FROM lines GROUP BY Sale_Date
"""
