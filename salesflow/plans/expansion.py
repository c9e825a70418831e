"""Sales expansion: grow the original sales table into a large, repeatable synthetic one.

For each day of a range, ``n`` slots each draw one original sale (with
replacement); each slot gives ``multiplier`` rows, which keep the drawn sale's
customer and quantity and redraw everything else: a product among those whose
subcategory has bounds, an employee, a channel, unit cost and expenses within
the subcategory's bounds, revenue as (cost × quantity + expenses) × U[0.8, 2),
and a transaction id of the year, the product's short code and five digits.

All draws are hashes of (seed, day, slot, copy, purpose), so the output depends
on the seed alone, not on partitioning or on which executor runs a task.  Rows
are generated from ``spark.range`` spread over many partitions; dimension
indexes are small, size-checked and broadcast.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.codes import product_code
from salesflow.functions.dates import format_row_date, parse_text_date
from salesflow.operators.sampling import BUCKET_ROWS, dense_index, index_ranges, pick_rows, uniform, uniform_int
from salesflow.plans.archive import category_bounds_of, read_bounds_snapshot
from salesflow.schemas import ARCHIVE_SCHEMA, CHANNEL_CODES, EMPLOYEE_SCHEMA, PRODUCT_SCHEMA
from salesflow.session import checkpoint_root, is_complete, work_dir
from salesflow.sinks.files import read_csv, write_csv, write_daily_chunks
from salesflow.sinks.jdbc import write_jdbc_append
from salesflow.sources.tables import fit_for_broadcast, read_table

log = logging.getLogger(__name__)

# Parameters of the example expansion: June 2024, 100 draws a day, each repeated 10 times.
EXAMPLE_START = dt.date(2024, 6, 1)
EXAMPLE_END = dt.date(2024, 6, 30)
EXAMPLE_DRAWS_PER_DAY = 100
EXAMPLE_MULTIPLIER = 10
EXAMPLE_SEED = 42

# Bytes of per-day chunk files that one task reads, and characters that the CSV parser sets aside for each file (a million by
# default, which is more than most chunk files hold).
CHUNK_READ_BYTES = 8 * 1024 * 1024
CHUNK_READ_BUFFER = 64 * 1024

EXPANDED_SCHEMA = T.StructType(
    [
        T.StructField("Sale_Date", T.StringType()),
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("Quantity_Sold", T.LongType()),
        T.StructField("Sales_Revenue", T.LongType()),
        T.StructField("Cost_Price_per_Unit", T.LongType()),
        T.StructField("Selling_Expenses", T.LongType()),
        T.StructField("Employee_ID", T.LongType()),
        T.StructField("Channel_CD", T.StringType()),
    ]
)

OUTPUT_COLUMNS = [
    "Sale_Date",
    "Transaction_ID",
    "Product_ID",
    "Customer_ID",
    "Quantity_Sold",
    "Sales_Revenue",
    "Cost_Price_per_Unit",
    "Selling_Expenses",
    "Employee_ID",
    "Channel_CD",
]


def expand(
    spark: SparkSession,
    archive: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    bounds: DataFrame,
    start: dt.date,
    end: dt.date,
    draws_per_day: int = EXAMPLE_DRAWS_PER_DAY,
    multiplier: int = EXAMPLE_MULTIPLIER,
    seed: int = EXAMPLE_SEED,
    channels: list[str] = CHANNEL_CODES,
    with_position: bool = False,
) -> DataFrame:
    """Exactly days × draws_per_day × multiplier synthetic sales rows; the same seed gives the same rows.

    With ``with_position`` each row also carries ``file_day`` (its date) and
    ``day_position``, its dense 0-based position within the day, which the
    per-day file writer uses instead of numbering rows itself.
    """
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError("the day range is empty")

    # Original sales: only customer and quantity survive, so they are all that is numbered.
    drawn_cols = archive.select("Customer_ID", F.col("Quantity_Sold").cast("bigint").alias("Quantity_Sold"))
    total = drawn_cols.count()
    if total == 0:
        raise ValueError("the original sales table is empty")
    ranges = index_ranges(drawn_cols, buckets=max(16, total // BUCKET_ROWS))

    def day_of(day_no):
        return F.date_add(F.lit(start), day_no.cast("int"))

    slots = spark.range(days * draws_per_day).select(
        (F.col("id") / draws_per_day).cast("bigint").alias("day_no"),
        (F.col("id") % draws_per_day).alias("slot"),
    )
    slots = slots.withColumn(
        "t",
        F.floor(uniform(seed, day_of(F.col("day_no")), F.col("slot"), "sample") * total).cast("bigint"),
    )
    # The drawn rows are few (days × draws) but depend on numbering the whole original table, so
    # they are checkpointed to the shared checkpoint folder: losing an executor later never sends
    # Spark back through that numbering.  The product and employee indexes below are small and
    # cheap to recompute, so they are only persisted.
    checkpoint_root(spark)
    picked = pick_rows(ranges, slots, total).select("day_no", "slot", "Customer_ID", "Quantity_Sold").checkpoint()

    # Products that have bounds, and employees, numbered 0..n-1 for uniform picks.
    eligible = (
        products.select("Product_ID", "Prod_Cat_ID")
        .dropDuplicates(["Product_ID"])
        .join(bounds.select("Prod_Cat_ID").distinct(), "Prod_Cat_ID", "left_semi")
    )
    staff = employees.select(F.col("Employee_ID").cast("bigint").alias("Employee_ID")).distinct()
    product_index = dense_index(eligible).persist()
    n_products = product_index.count()
    emp_index = dense_index(staff).persist()
    n_employees = emp_index.count()
    if n_products == 0 or n_employees == 0:
        raise ValueError("no product with bounds, or no employee, to draw from")

    rows = spark.range(days * draws_per_day * multiplier).select(
        (F.col("id") / (draws_per_day * multiplier)).cast("bigint").alias("day_no"),
        ((F.col("id") / multiplier).cast("bigint") % draws_per_day).alias("slot"),
        (F.col("id") % multiplier).alias("copy"),
        (F.col("id") % (draws_per_day * multiplier)).alias("day_position"),
    )
    day = day_of(F.col("day_no"))
    key = [day, F.col("slot"), F.col("copy")]
    rows = rows.select(
        "*",
        day.alias("day"),
        F.floor(uniform(seed, *key, "product") * n_products).cast("bigint").alias("__p"),
        F.floor(uniform(seed, *key, "employee") * n_employees).cast("bigint").alias("__e"),
        F.element_at(
            F.array(*[F.lit(c) for c in channels]),
            (F.floor(uniform(seed, *key, "channel") * len(channels)) + 1).cast("int"),
        ).alias("Channel_CD"),
        uniform(seed, *key, "cost").alias("__u_cost"),
        uniform(seed, *key, "expenses").alias("__u_exp"),
        uniform(seed, *key, "revenue").alias("__u_rev"),
        F.floor(uniform(seed, *key, "transaction") * 100000).cast("bigint").alias("__tx"),
    )
    sides = {
        "picked": picked,
        "products": product_index.select(F.col("idx").alias("__p"), "Product_ID", "Prod_Cat_ID"),
        "employees": emp_index.select(F.col("idx").alias("__e"), "Employee_ID"),
        "bounds": bounds,
    }
    small = fit_for_broadcast(sides)
    side = {k: F.broadcast(v) if small[k] else v for k, v in sides.items()}
    rows = (
        rows.join(side["picked"], ["day_no", "slot"])
        .join(side["products"], "__p")
        .join(side["employees"], "__e")
        .join(side["bounds"], "Prod_Cat_ID")
    )
    cost = uniform_int(F.col("__u_cost"), "Cost_Price_Min", "Cost_Price_Max")
    expenses = uniform_int(F.col("__u_exp"), "Selling_Expenses_Min", "Selling_Expenses_Max")
    rows = rows.withColumn("Cost_Price_per_Unit", cost).withColumn("Selling_Expenses", expenses)
    base = F.col("Cost_Price_per_Unit") * F.col("Quantity_Sold") + F.col("Selling_Expenses")
    revenue = F.floor(base.cast("double") * (F.lit(0.8) + F.lit(1.2) * F.col("__u_rev"))).cast("bigint")
    tx = F.concat(F.year("day").cast("string"), product_code("Product_ID"), F.lpad(F.col("__tx").cast("string"), 5, "0"))
    columns = [
        format_row_date("day").alias("Sale_Date"),
        tx.alias("Transaction_ID"),
        "Product_ID",
        "Customer_ID",
        "Quantity_Sold",
        revenue.alias("Sales_Revenue"),
        "Cost_Price_per_Unit",
        "Selling_Expenses",
        "Employee_ID",
        "Channel_CD",
    ]
    if with_position:
        columns += [F.col("day").alias("file_day"), "day_position"]
    return rows.select(*columns)


def snapshot_tables(spark: SparkSession, root: str, snapshot_dir: str) -> dict[str, DataFrame]:
    """Products, employees and original sales from CSV snapshots when all three are complete.

    Otherwise all three are read from the source tables and saved as
    snapshots first, so later runs do not touch the database again.
    """
    schemas = {"products": PRODUCT_SCHEMA, "employees": EMPLOYEE_SCHEMA, "sale_archive": ARCHIVE_SCHEMA}
    paths = {name: f"{snapshot_dir.rstrip('/')}/{name}" for name in schemas}
    if all(is_complete(spark, path) for path in paths.values()):
        return {name: read_csv(spark, paths[name], schemas[name]) for name in schemas}
    log.info("no complete snapshots in %s; reading the source tables", snapshot_dir)
    for name, schema in schemas.items():
        source = read_table(spark, root, name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        write_csv(source, paths[name])
    return {name: read_csv(spark, paths[name], schemas[name]) for name in schemas}


def run_expansion(
    spark: SparkSession,
    root: str,
    out_dir: str,
    start: dt.date = EXAMPLE_START,
    end: dt.date = EXAMPLE_END,
    draws_per_day: int = EXAMPLE_DRAWS_PER_DAY,
    multiplier: int = EXAMPLE_MULTIPLIER,
    seed: int = EXAMPLE_SEED,
    records_per_file: int = 100,
    jdbc_url: str | None = None,
    jdbc_table: str = "sales",
) -> DataFrame:
    """Bounds first (saved as a CSV snapshot), dimension snapshots, then generate and write.

    Rows go to per-day CSV files of at most ``records_per_file`` rows under
    ``out_dir/sales`` (one folder per day, replacing that day's earlier files),
    or, with ``jdbc_url``, are appended to the sales database table.  Returns
    the generated rows as written.
    """
    snaps = snapshot_tables(spark, root, f"{out_dir}/snapshots")
    bounds_path = f"{out_dir}/snapshots/category_bounds"
    write_csv(category_bounds_of(snaps["sale_archive"], snaps["products"]), bounds_path)
    bounds = read_bounds_snapshot(spark, bounds_path)
    rows = expand(
        spark, snaps["sale_archive"], snaps["products"], snaps["employees"], bounds,
        start, end, draws_per_day, multiplier, seed, with_position=True,
    )
    if jdbc_url is not None:
        write_jdbc_append(rows.drop("file_day", "day_position"), jdbc_url, jdbc_table)
        return rows.drop("file_day", "day_position")
    write_daily_chunks(rows, f"{out_dir}/sales", "file_day", records_per_file, index_column="day_position")
    return read_daily_chunks(spark, f"{out_dir}/sales", EXPANDED_SCHEMA).select(*OUTPUT_COLUMNS)


def read_daily_chunks(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of per-day chunk files with ``file_day``, the day whose folder holds them.

    Chunk files are small, and Spark plans tasks as if each were 4 MB larger, so a task would get only a few.  Here a task
    gets about ``CHUNK_READ_BYTES`` of them, however small they are.
    """
    df = read_csv(spark, path, schema, inputBufferSize=CHUNK_READ_BUFFER)
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    tasks = max(spark.sparkContext.defaultParallelism, size // CHUNK_READ_BYTES)
    return df.withColumn("file_day", F.col("file_day").cast("date")).coalesce(tasks)


def expand_sales(spark: SparkSession, root: str) -> DataFrame:
    """The example expansion (June 2024, 100 draws a day, ×10, seed 42), written as daily CSV files and read back."""
    return run_expansion(spark, root, work_dir(spark, "expand-sales"))


def write_daily_chunk_files(spark: SparkSession, root: str, out_path: str | None = None, records_per_file: int = 100) -> DataFrame:
    """Original sales with a readable date, written as per-day CSV files of at most n rows, read back."""
    archive = read_table(spark, root, "sale_archive")
    day = parse_text_date("Sale_Date")
    rows = archive.where(day.isNotNull()).withColumn("file_day", day)
    path = out_path or work_dir(spark, "daily-chunks")
    write_daily_chunks(rows, path, "file_day", records_per_file)
    back = read_daily_chunks(spark, path, ARCHIVE_SCHEMA)
    return back.select("file_day", *ARCHIVE_SCHEMA.fieldNames())


# Archive rows whose date parses, each with the day it is filed under.
WRITE_DAILY_CHUNK_FILES_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(Sale_Date, '\d{8}') THEN CAST(try_strptime(Sale_Date, '%Y%m%d') AS DATE)
              WHEN regexp_full_match(Sale_Date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(Sale_Date, '%Y-%m-%d') AS DATE)
         END AS file_day, *
  FROM sale_archive
)
SELECT file_day, Sale_Date, Transaction_ID, Product_ID, Customer_ID, Quantity_Sold, Sales_Revenue,
       Cost_Price_per_Unit, Selling_Expenses, Employee_ID, Channel_CD
FROM p WHERE file_day IS NOT NULL
"""


def _draw_sql(parts: str) -> str:
    """DuckDB text of a draw in [0, 1): the first 13 hex digits of md5('42|' || parts) / 2**52."""
    return (
        "CAST(CAST('0x' || substr(md5(concat_ws('|', '42', " + parts + ")), 1, 13) AS BIGINT) AS DOUBLE)"
        " / CAST(4503599627370496 AS DOUBLE)"
    )


_ROW = "CAST(r.day AS VARCHAR), CAST(r.slot AS VARCHAR), CAST(r.copy AS VARCHAR), "

# The example expansion stated row for row: June 2024, 100 draws a day, 10 copies, seed 42.  Original
# rows are numbered in md5 order of their JSON text, products and employees likewise; every draw is
# md5('42|day|slot[|copy]|purpose').
EXPAND_SALES_SQL = (
    """
WITH drawn AS (
  SELECT Customer_ID, CAST(Quantity_Sold AS BIGINT) AS Quantity_Sold, count(*) AS copies
  FROM sale_archive GROUP BY 1, 2
),
ranged AS (
  SELECT *, coalesce(sum(copies) OVER (ORDER BY h, Customer_ID, Quantity_Sold
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
         sum(copies) OVER () AS total
  FROM (SELECT *, md5('{"Customer_ID":' || to_json(Customer_ID) || ',"Quantity_Sold":'
                      || CAST(Quantity_Sold AS VARCHAR) || '}') AS h FROM drawn)
),
slots AS (
  SELECT CAST(DATE '2024-06-01' + CAST(d.day_no AS INTEGER) AS DATE) AS day, s.slot
  FROM range(30) d(day_no), range(100) s(slot)
),
picked AS (
  SELECT s.day, s.slot, r.Customer_ID, r.Quantity_Sold
  FROM (SELECT *, CAST(floor("""
    + _draw_sql("CAST(day AS VARCHAR), CAST(slot AS VARCHAR), 'sample'")
    + """ * (SELECT max(total) FROM ranged)) AS BIGINT) AS t FROM slots) s
  JOIN ranged r ON s.t >= r.start AND s.t < r.start + r.copies
),
bounds AS (
  SELECT p.Prod_Cat_ID,
         CAST(min(a.Cost_Price_per_Unit) AS BIGINT) AS Cost_Price_Min, CAST(max(a.Cost_Price_per_Unit) AS BIGINT) AS Cost_Price_Max,
         CAST(min(a.Selling_Expenses) AS BIGINT) AS Selling_Expenses_Min,
         CAST(max(a.Selling_Expenses) AS BIGINT) AS Selling_Expenses_Max
  FROM sale_archive a JOIN (SELECT DISTINCT Product_ID, Prod_Cat_ID FROM products) p ON a.Product_ID = p.Product_ID
  GROUP BY p.Prod_Cat_ID
),
eligible AS (
  SELECT Prod_Cat_ID, Product_ID,
         row_number() OVER (ORDER BY md5('{"Prod_Cat_ID":' || to_json(Prod_Cat_ID) || ',"Product_ID":'
                                         || to_json(Product_ID) || '}'), Prod_Cat_ID, Product_ID) - 1 AS idx
  FROM (SELECT DISTINCT Product_ID, Prod_Cat_ID FROM products)
  WHERE Prod_Cat_ID IN (SELECT Prod_Cat_ID FROM bounds)
),
staff AS (
  SELECT Employee_ID,
         row_number() OVER (ORDER BY md5('{"Employee_ID":' || CAST(Employee_ID AS VARCHAR) || '}'), Employee_ID) - 1 AS idx
  FROM (SELECT DISTINCT CAST(Employee_ID AS BIGINT) AS Employee_ID FROM employees)
),
rows AS (
  SELECT p.day, p.slot, c.copy, p.Customer_ID, p.Quantity_Sold FROM picked p, range(10) c(copy)
),
drawn_rows AS (
  SELECT r.*,
         CAST(floor("""
    + _draw_sql(_ROW + "'product'")
    + """ * (SELECT count(*) FROM eligible)) AS BIGINT) AS p_idx,
         CAST(floor("""
    + _draw_sql(_ROW + "'employee'")
    + """ * (SELECT count(*) FROM staff)) AS BIGINT) AS e_idx,
         ['F01', 'F02', 'F03'][CAST(floor("""
    + _draw_sql(_ROW + "'channel'")
    + """ * 3) AS BIGINT) + 1] AS Channel_CD,
         """
    + _draw_sql(_ROW + "'cost'")
    + """ AS u_cost,
         """
    + _draw_sql(_ROW + "'expenses'")
    + """ AS u_exp,
         """
    + _draw_sql(_ROW + "'revenue'")
    + """ AS u_rev,
         CAST(floor("""
    + _draw_sql(_ROW + "'transaction'")
    + """ * 100000) AS BIGINT) AS tx
  FROM rows r
),
priced AS (
  SELECT d.*, e.Product_ID, s.Employee_ID,
         b.Cost_Price_Min + CAST(floor(d.u_cost * CAST(b.Cost_Price_Max - b.Cost_Price_Min + 1 AS DOUBLE)) AS BIGINT) AS cost,
         b.Selling_Expenses_Min
           + CAST(floor(d.u_exp * CAST(b.Selling_Expenses_Max - b.Selling_Expenses_Min + 1 AS DOUBLE)) AS BIGINT) AS exp
  FROM drawn_rows d
  JOIN eligible e ON d.p_idx = e.idx
  JOIN staff s ON d.e_idx = s.idx
  JOIN bounds b ON e.Prod_Cat_ID = b.Prod_Cat_ID
)
SELECT strftime(day, '%Y%m%d') AS Sale_Date,
       CAST(year(day) AS VARCHAR)
         || CASE WHEN starts_with(Product_ID, 'B-MAX-CAN') THEN 'CAN'
                 WHEN starts_with(Product_ID, 'J-TECH-AirCL') THEN 'AirCL'
                 WHEN starts_with(Product_ID, 'T-B-COF') THEN 'COF'
                 ELSE coalesce(nullif(regexp_extract(Product_ID, '-(\\D+)', 1), ''), 'UNK') END
         || lpad(CAST(tx AS VARCHAR), 5, '0') AS Transaction_ID,
       Product_ID, Customer_ID, Quantity_Sold,
       CAST(floor(CAST(cost * Quantity_Sold + exp AS DOUBLE)
                  * (CAST(0.8 AS DOUBLE) + CAST(1.2 AS DOUBLE) * u_rev)) AS BIGINT) AS Sales_Revenue,
       cost AS Cost_Price_per_Unit, exp AS Selling_Expenses, Employee_ID, Channel_CD
FROM priced
"""
)
