"""Jobs over the database form of the sales table: parsing and per-subcategory bounds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.dates import parse_text_date
from salesflow.schemas import CATEGORY_BOUNDS_SCHEMA, SALES_COLUMNS
from salesflow.sinks.files import read_csv, write_csv
from salesflow.session import work_dir
from salesflow.sources.tables import read_table

log = logging.getLogger(__name__)

WIDENED = ["Quantity_Sold", "Sales_Revenue", "Cost_Price_per_Unit", "Selling_Expenses", "Employee_ID"]


def parse_archive(archive: DataFrame) -> DataFrame:
    """Archive rows in the stream schema, plus ``date_ok``.

    Text dates in ``yyyyMMdd`` or ``yyyy-MM-dd`` become DATE; anything else
    becomes NULL with ``date_ok`` false, never an error.  Measures widen to 64 bits.
    """
    cols = []
    for c in SALES_COLUMNS:
        if c == "Sale_Date":
            cols.append(parse_text_date("Sale_Date").alias("Sale_Date"))
        elif c in WIDENED:
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    return archive.select(*cols).withColumn("date_ok", F.col("Sale_Date").isNotNull())


def parse_archive_sales(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """The archive in the stream schema; rows whose date cannot be read are also written to a quarantine.

    The quarantine (by default a new folder under the checkpoint root) keeps
    the original text columns, so a bad date can be inspected as it was
    stored.  A bad date never fails the job.
    """
    archive = read_table(spark, root, "sale_archive")
    path = quarantine_path or work_dir(spark, "archive-date-quarantine")
    archive.where(parse_text_date("Sale_Date").isNull()).write.mode("overwrite").parquet(path)
    log.info("rows with unreadable dates quarantined in %s", path)
    return parse_archive(archive)


def category_bounds_of(archive: DataFrame, products: DataFrame) -> DataFrame:
    """Per subcategory with matched sales: min and max revenue, unit cost and expenses, as BIGINT.

    The sales are first reduced to one row per product, map-side before the shuffle, so neither a product nor a
    subcategory that holds a large share of the sales is a straggler, however large the product table.
    """
    names = {"Sales_Revenue": "Sales_Revenue", "Cost_Price": "Cost_Price_per_Unit", "Selling_Expenses": "Selling_Expenses"}
    ends = {f"{name}_{end}": (f, column) for name, column in names.items() for end, f in (("Min", F.min), ("Max", F.max))}
    per_product = archive.groupBy("Product_ID").agg(*(f(column).alias(name) for name, (f, column) in ends.items()))
    categories = products.select("Product_ID", "Prod_Cat_ID").dropDuplicates(["Product_ID"])
    return (
        per_product.join(categories, "Product_ID")
        .groupBy("Prod_Cat_ID")
        .agg(*(f(name).cast("bigint").alias(name) for name, (f, _) in ends.items()))
    )


def category_bounds(spark: SparkSession, root: str, snapshot_path: str | None = None) -> DataFrame:
    """Per-subcategory bounds of the archive, saved as a CSV snapshot with header and read back.

    The snapshot goes to ``snapshot_path`` (by default a new folder under the
    checkpoint root); the expansion reads its bounds from such a snapshot.
    """
    bounds = category_bounds_of(read_table(spark, root, "sale_archive"), read_table(spark, root, "products"))
    path = snapshot_path or work_dir(spark, "category-bounds")
    write_csv(bounds, path)
    return read_bounds_snapshot(spark, path)


def read_bounds_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CATEGORY_BOUNDS_SCHEMA)


_ALL = (
    "Transaction_ID, Product_ID, Customer_ID, CAST(Quantity_Sold AS BIGINT) AS Quantity_Sold, "
    "CAST(Sales_Revenue AS BIGINT) AS Sales_Revenue, CAST(Cost_Price_per_Unit AS BIGINT) AS Cost_Price_per_Unit, "
    "CAST(Selling_Expenses AS BIGINT) AS Selling_Expenses, CAST(Employee_ID AS BIGINT) AS Employee_ID, Channel_CD"
)

# A date is read from exactly 8 digits (yyyyMMdd) or exactly yyyy-MM-dd naming a real day.
PARSE_ARCHIVE_SALES_SQL = (
    r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(Sale_Date, '\d{8}') THEN CAST(try_strptime(Sale_Date, '%Y%m%d') AS DATE)
              WHEN regexp_full_match(Sale_Date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(Sale_Date, '%Y-%m-%d') AS DATE)
         END AS d, *
  FROM sale_archive
)
SELECT d AS Sale_Date, """
    + _ALL
    + """, d IS NOT NULL AS date_ok FROM p
"""
)

CATEGORY_BOUNDS_SQL = """
SELECT p.Prod_Cat_ID,
       CAST(min(a.Sales_Revenue) AS BIGINT) AS Sales_Revenue_Min, CAST(max(a.Sales_Revenue) AS BIGINT) AS Sales_Revenue_Max,
       CAST(min(a.Cost_Price_per_Unit) AS BIGINT) AS Cost_Price_Min, CAST(max(a.Cost_Price_per_Unit) AS BIGINT) AS Cost_Price_Max,
       CAST(min(a.Selling_Expenses) AS BIGINT) AS Selling_Expenses_Min,
       CAST(max(a.Selling_Expenses) AS BIGINT) AS Selling_Expenses_Max
FROM sale_archive a JOIN (SELECT DISTINCT Product_ID, Prod_Cat_ID FROM products) p ON a.Product_ID = p.Product_ID
GROUP BY p.Prod_Cat_ID
"""


def archive_date_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Original sales rows whose date cannot be read, as stored, for inspection and repair."""
    archive = read_table(spark, root, "sale_archive")
    return archive.where(parse_text_date("Sale_Date").isNull())


ARCHIVE_DATE_QUARANTINE_SQL = r"""
SELECT * FROM sale_archive
WHERE NOT coalesce(
  (regexp_full_match(Sale_Date, '\d{8}') AND try_strptime(Sale_Date, '%Y%m%d') IS NOT NULL)
  OR (regexp_full_match(Sale_Date, '\d{4}-\d{2}-\d{2}') AND try_strptime(Sale_Date, '%Y-%m-%d') IS NOT NULL), false)
"""
