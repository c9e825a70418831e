"""Summaries of the report table and checks on raw sales lines.

All are grouped aggregations.  Spark aggregates partially on the map side
before the shuffle, so a key that holds a large share of the rows (one hot
product, date or branch) still sends only one partial row per task to the
reducer.  Distinct counts use Spark's two-level distinct aggregation, which
shuffles by (group, value) first, so a hot group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import file_name, file_name_time, month_start
from salesflow.operators.marks import sharing_rows
from salesflow.sources.tables import Dimensions, join_keyed


def daily_counts(report: DataFrame) -> DataFrame:
    """Report rows per sale date, ascending, NULL date first."""
    return report.groupBy("Sale_Date").agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first("Sale_Date"))


def daily_branch_sales(report: DataFrame) -> DataFrame:
    return report.groupBy("Sale_Date", "Sales_Branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity_Sold").alias("quantity"),
        F.sum("Sales_Revenue").alias("revenue"),
        F.sum("Total_Selling_Cost").alias("total_selling_cost"),
        F.sum("Profit").alias("profit"),
    )


def monthly_category_profit(report: DataFrame) -> DataFrame:
    agg = report.groupBy(
        month_start("Sale_Date").alias("month"), "Product_Category", "Product_Subcategory"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Sales_Revenue").alias("revenue"),
        F.sum("Total_Selling_Cost").alias("total_selling_cost"),
        F.sum("Profit").alias("profit"),
    )
    margin = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return agg.withColumn("margin", margin)


def channel_sales_by_year(report: DataFrame) -> DataFrame:
    """Revenue per (year, channel) and its share of the year's revenue.

    The share needs the year's total; it is a window over the already
    aggregated rows (years × channels), never over the sales lines.
    """
    agg = report.groupBy("Sale_Year", "Sales_Channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("Sales_Revenue"), F.lit(0).cast("bigint")).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("Sale_Year"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return agg.withColumn("share", share)


def region_iso_sales(report: DataFrame) -> DataFrame:
    return report.groupBy("Sales_Region", "ISO_Code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Sales_Revenue").alias("revenue"),
        F.sum("Profit").alias("profit"),
        F.count_distinct("Customer_ID").alias("customers"),
    )


def salesperson_sales(report: DataFrame) -> DataFrame:
    return report.groupBy("Salesperson", "Sales_Branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Sales_Revenue").alias("revenue"),
        F.sum("Profit").alias("profit"),
        F.count_if(F.col("Profit") < 0).alias("loss_lines"),
    )


def loss_making_sales(report: DataFrame) -> DataFrame:
    return report.where(F.col("Profit") < 0).select(
        "Sale_Date",
        "Transaction_ID",
        "Product_ID",
        "Salesperson",
        "Sales_Channel",
        "Quantity_Sold",
        "Sales_Revenue",
        "Total_Selling_Cost",
        "Profit",
    )


def distinct_source_files(matched: DataFrame, path_column: str = "file_path") -> DataFrame:
    """One row: how many distinct file names lie behind the rows, and the names, sorted, joined by ``, ``.

    Names are made distinct with a distributed aggregation first; only the
    distinct names reach the final one-row aggregate that the output is.
    """
    names = matched.select(file_name(path_column).alias("name")).distinct()
    return names.agg(
        F.count("name").alias("n_files"),
        F.array_join(F.sort_array(F.collect_list("name")), ", ").alias("file_names"),
    )


def repeated_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows occurring at least twice (NULL equal to NULL), with ``copies``, their number of occurrences.

    Hashes of all rows are counted first; only rows whose hash occurs again are grouped as a whole, so a task needn't
    hold all of its rows in memory.
    """
    cols = columns or df.columns
    return sharing_rows(df, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def transaction_id_collisions(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Transaction ids shared by at least two distinct rows.

    Take the rows whose id occurs again, collapse exact repeats (grouping on
    every column, partial aggregation map-side), then count per id.  A hot id never has its rows gathered into
    one list; only counts travel.
    """
    cols = columns or sales.columns
    rows = sharing_rows(sales, ["Transaction_ID"]).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        rows.groupBy("Transaction_ID")
        .agg(
            F.sum("n").alias("lines"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("Product_ID").alias("products"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def late_rows_by_file(sales: DataFrame) -> DataFrame:
    """Per file, its lines, NULL-dated lines, lines dated before the file's stamp date, and the earliest date.

    Lines are first counted per (file, date), which the map-side partial
    aggregation shrinks to a few rows per file; the stamp is then parsed once
    per (file, date) group instead of once per line.
    """
    per_day = sales.groupBy("file_path", "Sale_Date").agg(F.count(F.lit(1)).alias("n"))
    stamp = F.to_date(file_name_time("file_path"))
    per_file = per_day.groupBy("file_path").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("Sale_Date").isNull(), F.col("n"))), F.lit(0).cast("bigint")).alias(
            "null_date_rows"
        ),
        F.coalesce(F.sum(F.when(F.col("Sale_Date") < stamp, F.col("n"))), F.lit(0).cast("bigint")).alias(
            "late_rows"
        ),
        F.min("Sale_Date").alias("min_sale_date"),
    )
    return per_file.select(
        "file_path",
        stamp.alias("stamp_date"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_date_rows").cast("bigint").alias("null_date_rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        "min_sale_date",
    )


def unmatched_sales(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales lines the report's inner joins drop, with ``reason`` product, employee or both."""
    products = dims.products.select(F.col("Product_ID").alias("__pk"), F.lit(True).alias("__p_ok"))
    employees = dims.employees.select(F.col("Employee_ID").alias("__ek"), F.lit(True).alias("__e_ok"))
    df = join_keyed(sales, products, F.col("Product_ID"), "__pk", dims.broadcast["products"])
    df = join_keyed(df, employees, F.col("Employee_ID"), "__ek", dims.broadcast["employees"])
    p_ok = F.col("__p_ok").isNotNull()
    e_ok = F.col("__e_ok").isNotNull()
    reason = F.when(p_ok, F.lit("employee")).when(e_ok, F.lit("product")).otherwise(F.lit("both"))
    cols = [c for c in sales.columns]
    return df.where(~(p_ok & e_ok)).select(*cols, reason.alias("reason"))
