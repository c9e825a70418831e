"""Dimension jobs: products and employees with every code resolved through the code hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.codes import product_code
from salesflow.sources.tables import add_branch_names, add_iso_code, add_product_names, read_table, shared_dimensions


def product_dimension_names(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category, subcategory, manufacturer and vendor names (NULL when unknown)."""
    dims = shared_dimensions(spark, root)
    df = read_table(spark, root, "products").select("Product_ID", "Prod_Cat_ID", "Manufacturer_ID", "Vendor_ID")
    df = add_product_names(df, dims.codes, dims.broadcast["codes"])
    return df.select("Product_ID", "Prod_Cat_ID", "Product_Category", "Product_Subcategory", "Manufacturer", "Vendor")


def employee_dimension_names(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with branch name, region name and the region's ISO code (one row per ISO match)."""
    dims = shared_dimensions(spark, root)
    df = read_table(spark, root, "employees").select(
        F.col("Employee_ID").cast("bigint").alias("Employee_ID"), "Employee_NM", "Branch_CD"
    )
    df = add_branch_names(df, dims.codes, dims.broadcast["codes"])
    df = add_iso_code(df, dims.iso, dims.broadcast["iso"])
    return df.select(
        "Employee_ID",
        F.col("Employee_NM").alias("Salesperson"),
        "Branch_CD",
        "Sales_Branch",
        "Sales_Region",
        "ISO_Code",
    )


def product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every product id with the short code used in generated transaction ids."""
    products = read_table(spark, root, "products")
    return products.select("Product_ID", product_code("Product_ID").alias("product_code"))


PRODUCT_DIMENSION_NAMES_SQL = """
SELECT p.Product_ID, p.Prod_Cat_ID, cat.CDNM AS Product_Category, sub.CDNM AS Product_Subcategory,
       man.CDNM AS Manufacturer, ven.CDNM AS Vendor
FROM products p
LEFT JOIN codes cat ON substr(p.Prod_Cat_ID, 1, 3) = cat.Code
LEFT JOIN codes sub ON p.Prod_Cat_ID = sub.Code
LEFT JOIN codes man ON p.Manufacturer_ID = man.Code
LEFT JOIN codes ven ON p.Vendor_ID = ven.Code
"""

EMPLOYEE_DIMENSION_NAMES_SQL = """
SELECT e.Employee_ID, e.Employee_NM AS Salesperson, e.Branch_CD, br.CDNM AS Sales_Branch,
       rg.CDNM AS Sales_Region, iso.iso_code AS ISO_Code
FROM employees e
LEFT JOIN codes br ON e.Branch_CD = br.Code
LEFT JOIN codes rg ON substr(e.Branch_CD, 1, 3) = rg.Code
LEFT JOIN iso_subdivisions iso ON substr(e.Branch_CD, 1, 3) = iso.code
"""

# Fixed codes for three prefixes, else the non-digit run after the first hyphen followed by one.
PRODUCT_CODE_SQL = r"""
SELECT Product_ID,
       CASE WHEN starts_with(Product_ID, 'B-MAX-CAN') THEN 'CAN'
            WHEN starts_with(Product_ID, 'J-TECH-AirCL') THEN 'AirCL'
            WHEN starts_with(Product_ID, 'T-B-COF') THEN 'COF'
            ELSE coalesce(nullif(regexp_extract(Product_ID, '-(\D+)', 1), ''), 'UNK') END AS product_code
FROM products
"""
