"""Sales report jobs: the four report versions and the summaries read from the report.

The ``*_SQL`` constants state, in DuckDB SQL over the same tables registered
as views under their names, what each job returns.  The tests compare each
job with its statement.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import summaries
from salesflow.operators.checks import check_report_contract as check_contract
from salesflow.operators.checks import split_by_contract
from salesflow.operators.enrich import BASIC, FLAGSHIP, ISO, LINEAGE, ReportVersion, drop_lineage, enrich_sales, match_sales
from salesflow.session import work_dir
from salesflow.sinks.tables import TableRef
from salesflow.sources.tables import read_table, shared_dimensions

log = logging.getLogger(__name__)


def sale_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_records")


def report(spark: SparkSession, root: str, version: ReportVersion = FLAGSHIP, processed_time=None) -> DataFrame:
    """Report rows of one version over all sales lines of a data folder."""
    dims = shared_dimensions(spark, root)
    return enrich_sales(sale_records(spark, root), dims, version, processed_time)


def enrich_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: every code resolved to a name, full selling cost, ISO code, lineage."""
    return report(spark, root, FLAGSHIP)


def enrich_sales_basic(spark: SparkSession, root: str) -> DataFrame:
    """First report version: six lookups, codes kept for manufacturer, vendor and branch."""
    return report(spark, root, BASIC)


def enrich_sales_iso(spark: SparkSession, root: str, log_daily_counts: bool = True) -> DataFrame:
    """Second report version: the first plus the region's ISO subdivision code.

    With ``log_daily_counts`` the count of report rows per sale date is logged,
    as the batch load does before writing.
    """
    df = report(spark, root, ISO)
    if log_daily_counts:
        log_counts_per_date(df)
    return df


def enrich_sales_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Third report version: the ISO report plus processing time and source file name."""
    return report(spark, root, LINEAGE)


def run_report_load(
    spark: SparkSession,
    root: str,
    target: TableRef,
    quarantine_dir: str,
    processed_time=None,
) -> dict[str, int]:
    """Load the flagship report of a data folder into a report table, quarantining what it cannot take.

    Rows that break the table's column definitions go to ``quarantine_dir/rejected``
    (with their violations) instead of failing the write; sales lines that the
    product or employee join drops go to ``quarantine_dir/unmatched`` with the
    reason.  The table receives the report without the source file name.
    Returns the number of rows that this load wrote to each place.
    """
    dims = shared_dimensions(spark, root)
    rows = enrich_sales(sale_records(spark, root), dims, FLAGSHIP, processed_time)
    clean, rejected = split_by_contract(drop_lineage(rows))
    parts = {"loaded": clean, "rejected": rejected, "unmatched": summaries.unmatched_sales(sale_records(spark, root), dims)}
    seen = {name: Observation() for name in parts}  # rows are counted while they are written
    parts = {name: part.observe(seen[name], F.count(F.lit(1)).alias("n")) for name, part in parts.items()}
    target.append(parts["loaded"])
    for name in ("rejected", "unmatched"):
        parts[name].write.mode("append").parquet(f"{quarantine_dir}/{name}")
    counts = {name: observation.get.get("n", 0) for name, observation in seen.items()}
    log.info("report load: %s", counts)
    return counts


def log_counts_per_date(report_rows: DataFrame, logger: logging.Logger = log) -> int:
    """Log report rows per sale date and return their total.  One row per calendar day, so the output is small."""
    total = 0
    for row in summaries.daily_counts(report_rows).collect():
        logger.info("Sale_Date %s: %d rows", row["Sale_Date"], row["count"])
        total += row["count"]
    return total


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_counts(report(spark, root, FLAGSHIP))


def daily_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_branch_sales(report(spark, root, FLAGSHIP))


def monthly_category_profit(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_category_profit(report(spark, root, FLAGSHIP))


def channel_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.channel_sales_by_year(report(spark, root, FLAGSHIP))


def region_iso_sales(spark: SparkSession, root: str) -> DataFrame:
    return summaries.region_iso_sales(report(spark, root, FLAGSHIP))


def salesperson_sales(spark: SparkSession, root: str) -> DataFrame:
    return summaries.salesperson_sales(report(spark, root, FLAGSHIP))


def loss_making_sales(spark: SparkSession, root: str) -> DataFrame:
    return summaries.loss_making_sales(report(spark, root, FLAGSHIP))


def distinct_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Distinct file names behind the sales lines that survive the product and employee joins."""
    dims = shared_dimensions(spark, root)
    matched = match_sales(sale_records(spark, root).select("Product_ID", "Employee_ID", "file_path"), dims)
    return summaries.distinct_source_files(matched)


def unmatched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines the report drops, with the reason: unknown product, unknown employee, or both."""
    dims = shared_dimensions(spark, root)
    return summaries.unmatched_sales(sale_records(spark, root), dims)


def repeated_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines identical in every column that occur more than once."""
    return summaries.repeated_rows(sale_records(spark, root))


def transaction_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids carried by sales lines that differ: the id is not a key."""
    return summaries.transaction_id_collisions(sale_records(spark, root))


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the lines dated before the file's stamp, which a mark-based load loses."""
    return summaries.late_rows_by_file(sale_records(spark, root))


def check_report_contract(spark: SparkSession, root: str) -> DataFrame:
    """Report rows the report table would reject, each with its list of violations."""
    return check_contract(report(spark, root, FLAGSHIP).drop("Processed_Time", "file_name"))


# --- Statements of the results, in DuckDB SQL -------------------------------------------------

# The flagship report over all sales lines; the ISO join may give one row per matching subdivision.
ENRICH_SALES_REPORT_SQL = """
SELECT CAST(year(s.Sale_Date) AS INTEGER) AS Sale_Year, s.Sale_Date, s.Transaction_ID,
       cat.CDNM AS Product_Category, sub.CDNM AS Product_Subcategory, s.Product_ID,
       man.CDNM AS Manufacturer, ven.CDNM AS Vendor, s.Customer_ID,
       s.Sales_Revenue AS List_Price, s.Quantity_Sold, s.Sales_Revenue, s.Cost_Price_per_Unit,
       s.Cost_Price_per_Unit * s.Quantity_Sold AS Total_Cost_Price, s.Selling_Expenses,
       s.Cost_Price_per_Unit * s.Quantity_Sold + s.Selling_Expenses AS Total_Selling_Cost,
       s.Sales_Revenue - (s.Cost_Price_per_Unit * s.Quantity_Sold + s.Selling_Expenses) AS Profit,
       e.Employee_NM AS Salesperson, br.CDNM AS Sales_Branch, rg.CDNM AS Sales_Region,
       ch.CDNM AS Sales_Channel, iso.iso_code AS ISO_Code,
       CAST(now() AS TIMESTAMP) AS Processed_Time,
       regexp_extract(s.file_path, '[^/]*$') AS file_name
FROM sale_records s
JOIN (SELECT DISTINCT Product_ID, Prod_Cat_ID, Manufacturer_ID, Vendor_ID FROM products) p
  ON s.Product_ID = p.Product_ID
JOIN employees e ON s.Employee_ID = e.Employee_ID
LEFT JOIN codes cat ON substr(p.Prod_Cat_ID, 1, 3) = cat.Code
LEFT JOIN codes sub ON p.Prod_Cat_ID = sub.Code
LEFT JOIN codes man ON p.Manufacturer_ID = man.Code
LEFT JOIN codes ven ON p.Vendor_ID = ven.Code
LEFT JOIN codes br ON e.Branch_CD = br.Code
LEFT JOIN codes rg ON substr(e.Branch_CD, 1, 3) = rg.Code
LEFT JOIN codes ch ON s.Channel_CD = ch.Code
LEFT JOIN iso_subdivisions iso ON substr(e.Branch_CD, 1, 3) = iso.code
"""

# The first report version: codes kept for manufacturer, vendor and branch; cost excludes goods.
ENRICH_SALES_BASIC_SQL = """
SELECT CAST(year(s.Sale_Date) AS INTEGER) AS Sale_Year, s.Sale_Date, s.Transaction_ID,
       cat.CDNM AS Product_Category, sub.CDNM AS Product_Subcategory, s.Product_ID,
       p.Manufacturer_ID AS Manufacturer, p.Vendor_ID AS Vendor, s.Customer_ID,
       s.Sales_Revenue AS List_Price, s.Quantity_Sold, s.Sales_Revenue, s.Cost_Price_per_Unit,
       s.Cost_Price_per_Unit * s.Quantity_Sold AS Total_Cost_Price, s.Selling_Expenses,
       s.Selling_Expenses AS Total_Selling_Cost,
       s.Sales_Revenue - (s.Cost_Price_per_Unit * s.Quantity_Sold + s.Selling_Expenses) AS Profit,
       e.Employee_NM AS Salesperson, e.Branch_CD AS Sales_Branch, rg.CDNM AS Sales_Region,
       ch.CDNM AS Sales_Channel
FROM sale_records s
JOIN (SELECT DISTINCT Product_ID, Prod_Cat_ID, Manufacturer_ID, Vendor_ID FROM products) p
  ON s.Product_ID = p.Product_ID
JOIN employees e ON s.Employee_ID = e.Employee_ID
LEFT JOIN codes cat ON substr(p.Prod_Cat_ID, 1, 3) = cat.Code
LEFT JOIN codes sub ON p.Prod_Cat_ID = sub.Code
LEFT JOIN codes rg ON substr(e.Branch_CD, 1, 3) = rg.Code
LEFT JOIN codes ch ON s.Channel_CD = ch.Code
"""

# The basic version plus the ISO code of the salesperson's region (one row per matching subdivision).
ENRICH_SALES_ISO_SQL = """
SELECT CAST(year(s.Sale_Date) AS INTEGER) AS Sale_Year, s.Sale_Date, s.Transaction_ID,
       cat.CDNM AS Product_Category, sub.CDNM AS Product_Subcategory, s.Product_ID,
       p.Manufacturer_ID AS Manufacturer, p.Vendor_ID AS Vendor, s.Customer_ID,
       s.Sales_Revenue AS List_Price, s.Quantity_Sold, s.Sales_Revenue, s.Cost_Price_per_Unit,
       s.Cost_Price_per_Unit * s.Quantity_Sold AS Total_Cost_Price, s.Selling_Expenses,
       s.Selling_Expenses AS Total_Selling_Cost,
       s.Sales_Revenue - (s.Cost_Price_per_Unit * s.Quantity_Sold + s.Selling_Expenses) AS Profit,
       e.Employee_NM AS Salesperson, e.Branch_CD AS Sales_Branch, rg.CDNM AS Sales_Region,
       ch.CDNM AS Sales_Channel, iso.iso_code AS ISO_Code
FROM sale_records s
JOIN (SELECT DISTINCT Product_ID, Prod_Cat_ID, Manufacturer_ID, Vendor_ID FROM products) p
  ON s.Product_ID = p.Product_ID
JOIN employees e ON s.Employee_ID = e.Employee_ID
LEFT JOIN codes cat ON substr(p.Prod_Cat_ID, 1, 3) = cat.Code
LEFT JOIN codes sub ON p.Prod_Cat_ID = sub.Code
LEFT JOIN codes rg ON substr(e.Branch_CD, 1, 3) = rg.Code
LEFT JOIN codes ch ON s.Channel_CD = ch.Code
LEFT JOIN iso_subdivisions iso ON substr(e.Branch_CD, 1, 3) = iso.code
"""

# The ISO version plus processing time and the source file name.
ENRICH_SALES_LINEAGE_SQL = """
SELECT CAST(year(s.Sale_Date) AS INTEGER) AS Sale_Year, s.Sale_Date, s.Transaction_ID,
       cat.CDNM AS Product_Category, sub.CDNM AS Product_Subcategory, s.Product_ID,
       p.Manufacturer_ID AS Manufacturer, p.Vendor_ID AS Vendor, s.Customer_ID,
       s.Sales_Revenue AS List_Price, s.Quantity_Sold, s.Sales_Revenue, s.Cost_Price_per_Unit,
       s.Cost_Price_per_Unit * s.Quantity_Sold AS Total_Cost_Price, s.Selling_Expenses,
       s.Selling_Expenses AS Total_Selling_Cost,
       s.Sales_Revenue - (s.Cost_Price_per_Unit * s.Quantity_Sold + s.Selling_Expenses) AS Profit,
       e.Employee_NM AS Salesperson, e.Branch_CD AS Sales_Branch, rg.CDNM AS Sales_Region,
       ch.CDNM AS Sales_Channel, iso.iso_code AS ISO_Code,
       CAST(now() AS TIMESTAMP) AS Processed_Time,
       regexp_extract(s.file_path, '[^/]*$') AS file_name
FROM sale_records s
JOIN (SELECT DISTINCT Product_ID, Prod_Cat_ID, Manufacturer_ID, Vendor_ID FROM products) p
  ON s.Product_ID = p.Product_ID
JOIN employees e ON s.Employee_ID = e.Employee_ID
LEFT JOIN codes cat ON substr(p.Prod_Cat_ID, 1, 3) = cat.Code
LEFT JOIN codes sub ON p.Prod_Cat_ID = sub.Code
LEFT JOIN codes rg ON substr(e.Branch_CD, 1, 3) = rg.Code
LEFT JOIN codes ch ON s.Channel_CD = ch.Code
LEFT JOIN iso_subdivisions iso ON substr(e.Branch_CD, 1, 3) = iso.code
"""

_REPORT = f"WITH report AS ({ENRICH_SALES_REPORT_SQL})\n"

# Report rows per sale date, ascending with the NULL date first.
DAILY_COUNTS_SQL = _REPORT + """
SELECT Sale_Date, count(*) AS count FROM report GROUP BY Sale_Date ORDER BY Sale_Date ASC NULLS FIRST
"""

DAILY_BRANCH_SALES_SQL = _REPORT + """
SELECT Sale_Date, Sales_Branch, count(*) AS lines, CAST(sum(Quantity_Sold) AS BIGINT) AS quantity,
       CAST(sum(Sales_Revenue) AS BIGINT) AS revenue,
       CAST(sum(Total_Selling_Cost) AS BIGINT) AS total_selling_cost, CAST(sum(Profit) AS BIGINT) AS profit
FROM report GROUP BY Sale_Date, Sales_Branch
"""

MONTHLY_CATEGORY_PROFIT_SQL = _REPORT + """
SELECT month, Product_Category, Product_Subcategory, lines, revenue, total_selling_cost, profit,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM (
  SELECT CAST(date_trunc('month', Sale_Date) AS DATE) AS month, Product_Category, Product_Subcategory,
         count(*) AS lines, CAST(sum(Sales_Revenue) AS BIGINT) AS revenue,
         CAST(sum(Total_Selling_Cost) AS BIGINT) AS total_selling_cost, CAST(sum(Profit) AS BIGINT) AS profit
  FROM report GROUP BY 1, 2, 3
)
"""

CHANNEL_SALES_BY_YEAR_SQL = _REPORT + """
SELECT Sale_Year, Sales_Channel, lines, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY Sale_Year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY Sale_Year) AS DOUBLE) END AS share
FROM (
  SELECT Sale_Year, Sales_Channel, count(*) AS lines, CAST(coalesce(sum(Sales_Revenue), 0) AS BIGINT) AS revenue
  FROM report GROUP BY Sale_Year, Sales_Channel
)
"""

REGION_ISO_SALES_SQL = _REPORT + """
SELECT Sales_Region, ISO_Code, count(*) AS lines, CAST(sum(Sales_Revenue) AS BIGINT) AS revenue,
       CAST(sum(Profit) AS BIGINT) AS profit, count(DISTINCT Customer_ID) AS customers
FROM report GROUP BY Sales_Region, ISO_Code
"""

SALESPERSON_SALES_SQL = _REPORT + """
SELECT Salesperson, Sales_Branch, count(*) AS lines, CAST(sum(Sales_Revenue) AS BIGINT) AS revenue,
       CAST(sum(Profit) AS BIGINT) AS profit, count(*) FILTER (WHERE Profit < 0) AS loss_lines
FROM report GROUP BY Salesperson, Sales_Branch
"""

LOSS_MAKING_SALES_SQL = _REPORT + """
SELECT Sale_Date, Transaction_ID, Product_ID, Salesperson, Sales_Channel, Quantity_Sold, Sales_Revenue,
       Total_Selling_Cost, Profit
FROM report WHERE Profit < 0
"""

DISTINCT_SOURCE_FILES_SQL = """
WITH names AS (
  SELECT DISTINCT regexp_extract(s.file_path, '[^/]*$') AS name
  FROM sale_records s
  JOIN (SELECT DISTINCT Product_ID FROM products) p ON s.Product_ID = p.Product_ID
  JOIN employees e ON s.Employee_ID = e.Employee_ID
)
SELECT count(name) AS n_files, coalesce(string_agg(name, ', ' ORDER BY name), '') AS file_names FROM names
"""

UNMATCHED_SALES_SQL = """
SELECT s.*,
       CASE WHEN p.Product_ID IS NOT NULL THEN 'employee'
            WHEN e.Employee_ID IS NOT NULL THEN 'product' ELSE 'both' END AS reason
FROM sale_records s
LEFT JOIN (SELECT DISTINCT Product_ID FROM products) p ON s.Product_ID = p.Product_ID
LEFT JOIN (SELECT DISTINCT Employee_ID FROM employees) e ON s.Employee_ID = e.Employee_ID
WHERE p.Product_ID IS NULL OR e.Employee_ID IS NULL
"""

_ALL_SALE_COLUMNS = (
    "Sale_Date, Transaction_ID, Product_ID, Customer_ID, Quantity_Sold, Sales_Revenue, "
    "Cost_Price_per_Unit, Selling_Expenses, Employee_ID, Channel_CD, file_path"
)

REPEATED_SALE_ROWS_SQL = f"""
SELECT {_ALL_SALE_COLUMNS}, count(*) AS copies FROM sale_records
GROUP BY {_ALL_SALE_COLUMNS} HAVING count(*) >= 2
"""

TRANSACTION_ID_COLLISIONS_SQL = f"""
SELECT Transaction_ID, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_rows,
       count(DISTINCT Product_ID) AS products
FROM (SELECT {_ALL_SALE_COLUMNS}, count(*) AS n FROM sale_records GROUP BY {_ALL_SALE_COLUMNS})
GROUP BY Transaction_ID HAVING count(*) >= 2
"""

# The stamp is the first sales_YYYY-MM-DD_HHMMSS.parquet in the path; an invalid time gives NULL.
LATE_ROWS_BY_FILE_SQL = r"""
WITH f AS (
  SELECT file_path, Sale_Date,
         CAST(try_strptime(regexp_extract(file_path, 'sales_(\d{4}-\d{2}-\d{2}_\d{6})\.parquet', 1),
                           '%Y-%m-%d_%H%M%S') AS DATE) AS stamp_date
  FROM sale_records
)
SELECT file_path, any_value(stamp_date) AS stamp_date, count(*) AS rows,
       count(*) FILTER (WHERE Sale_Date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE Sale_Date < stamp_date) AS late_rows,
       min(Sale_Date) AS min_sale_date
FROM f GROUP BY file_path
"""


# A report row breaks the table definition when a NOT NULL column is NULL, text is too long, or an
# integer leaves 32 bits; violations are listed in column order.
CHECK_REPORT_CONTRACT_SQL = (
    "WITH report AS (" + ENRICH_SALES_REPORT_SQL + """),
checked AS (
  SELECT Sale_Year, Sale_Date, Transaction_ID, Product_Category, Product_Subcategory, Product_ID, Manufacturer, Vendor, Customer_ID, List_Price, Quantity_Sold, Sales_Revenue, Cost_Price_per_Unit, Total_Cost_Price, Selling_Expenses, Total_Selling_Cost, Profit, Salesperson, Sales_Branch, Sales_Region, Sales_Channel, ISO_Code,
  list_filter([
    CASE WHEN Sale_Year IS NULL THEN 'Sale_Year:null' WHEN Sale_Year NOT BETWEEN -2147483648 AND 2147483647 THEN 'Sale_Year:range' END,
    CASE WHEN Sale_Date IS NULL THEN 'Sale_Date:null' END,
    CASE WHEN Transaction_ID IS NULL THEN 'Transaction_ID:null' WHEN length(Transaction_ID) > 20 THEN 'Transaction_ID:length' END,
    CASE WHEN Product_Category IS NULL THEN 'Product_Category:null' WHEN length(Product_Category) > 50 THEN 'Product_Category:length' END,
    CASE WHEN Product_Subcategory IS NULL THEN 'Product_Subcategory:null' WHEN length(Product_Subcategory) > 50 THEN 'Product_Subcategory:length' END,
    CASE WHEN Product_ID IS NULL THEN 'Product_ID:null' WHEN length(Product_ID) > 50 THEN 'Product_ID:length' END,
    CASE WHEN Manufacturer IS NULL THEN 'Manufacturer:null' WHEN length(Manufacturer) > 50 THEN 'Manufacturer:length' END,
    CASE WHEN Vendor IS NULL THEN 'Vendor:null' WHEN length(Vendor) > 50 THEN 'Vendor:length' END,
    CASE WHEN Customer_ID IS NULL THEN 'Customer_ID:null' WHEN length(Customer_ID) > 20 THEN 'Customer_ID:length' END,
    CASE WHEN List_Price IS NULL THEN 'List_Price:null' WHEN List_Price NOT BETWEEN -2147483648 AND 2147483647 THEN 'List_Price:range' END,
    CASE WHEN Quantity_Sold IS NULL THEN 'Quantity_Sold:null' WHEN Quantity_Sold NOT BETWEEN -2147483648 AND 2147483647 THEN 'Quantity_Sold:range' END,
    CASE WHEN Sales_Revenue IS NULL THEN 'Sales_Revenue:null' WHEN Sales_Revenue NOT BETWEEN -2147483648 AND 2147483647 THEN 'Sales_Revenue:range' END,
    CASE WHEN Cost_Price_per_Unit IS NULL THEN 'Cost_Price_per_Unit:null' WHEN Cost_Price_per_Unit NOT BETWEEN -2147483648 AND 2147483647 THEN 'Cost_Price_per_Unit:range' END,
    CASE WHEN Total_Cost_Price IS NULL THEN 'Total_Cost_Price:null' WHEN Total_Cost_Price NOT BETWEEN -2147483648 AND 2147483647 THEN 'Total_Cost_Price:range' END,
    CASE WHEN Selling_Expenses IS NULL THEN 'Selling_Expenses:null' WHEN Selling_Expenses NOT BETWEEN -2147483648 AND 2147483647 THEN 'Selling_Expenses:range' END,
    CASE WHEN Total_Selling_Cost IS NULL THEN 'Total_Selling_Cost:null' WHEN Total_Selling_Cost NOT BETWEEN -2147483648 AND 2147483647 THEN 'Total_Selling_Cost:range' END,
    CASE WHEN Profit IS NULL THEN 'Profit:null' WHEN Profit NOT BETWEEN -2147483648 AND 2147483647 THEN 'Profit:range' END,
    CASE WHEN Salesperson IS NULL THEN 'Salesperson:null' WHEN length(Salesperson) > 50 THEN 'Salesperson:length' END,
    CASE WHEN Sales_Branch IS NULL THEN 'Sales_Branch:null' WHEN length(Sales_Branch) > 50 THEN 'Sales_Branch:length' END,
    CASE WHEN Sales_Region IS NULL THEN 'Sales_Region:null' WHEN length(Sales_Region) > 50 THEN 'Sales_Region:length' END,
    CASE WHEN Sales_Channel IS NULL THEN 'Sales_Channel:null' WHEN length(Sales_Channel) > 50 THEN 'Sales_Channel:length' END,
    CASE WHEN length(ISO_Code) > 10 THEN 'ISO_Code:length' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM report
)
SELECT * FROM checked WHERE len(violations) > 0
"""
)



# The rows the report table receives: flagship rows, without the file name, that break no column rule.
REPORT_TABLE_LOAD_SQL = CHECK_REPORT_CONTRACT_SQL.replace(
    "  SELECT Sale_Year, Sale_Date, Transaction_ID, Product_Category, Product_Subcategory, Product_ID, Manufacturer, Vendor, Customer_ID, List_Price, Quantity_Sold, Sales_Revenue, Cost_Price_per_Unit, Total_Cost_Price, Selling_Expenses, Total_Selling_Cost, Profit, Salesperson, Sales_Branch, Sales_Region, Sales_Channel, ISO_Code,\n  list_filter([",
    "  SELECT Sale_Year, Sale_Date, Transaction_ID, Product_Category, Product_Subcategory, Product_ID, Manufacturer, Vendor, Customer_ID, List_Price, Quantity_Sold, Sales_Revenue, Cost_Price_per_Unit, Total_Cost_Price, Selling_Expenses, Total_Selling_Cost, Profit, Salesperson, Sales_Branch, Sales_Region, Sales_Channel, ISO_Code, Processed_Time,\n  list_filter([",
).replace(
    "SELECT * FROM checked WHERE len(violations) > 0",
    "SELECT * EXCLUDE (violations) FROM checked WHERE len(violations) = 0",
)


def report_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the flagship report into a new report table (quarantining rejects) and return the table's rows."""
    base = work_dir(spark, "report-table-load")
    target = TableRef(f"{base}/report")
    run_report_load(spark, root, target, f"{base}/quarantine")
    return target.read(spark)
