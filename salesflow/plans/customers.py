"""How many customers come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.operators.enrich import match_sales
from salesflow.plans.reports import sale_records
from salesflow.sources.tables import shared_dimensions


def retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months after it: the customers who buy, and their share.

    A customer's months are gathered as a set before the shuffle, so one customer with a third of all sales adds no
    more than a few values a task.
    """
    known = sales.where(F.col("Sale_Date").isNotNull() & F.col("Customer_ID").isNotNull())
    months = known.groupBy("Customer_ID").agg(F.collect_set(F.trunc("Sale_Date", "month")).alias("months"))
    visits = months.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    after = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    counts = visits.groupBy("first_month", after.cast("int").alias("months_after")).agg(F.count("*").alias("customers"))
    all_of_month = F.max("customers").over(Window.partitionBy("first_month"))  # everyone buys in the first month
    return counts.withColumn("share", F.col("customers") / all_of_month)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention over the sales lines that the report keeps."""
    sales = sale_records(spark, root).select("Product_ID", "Employee_ID", "Customer_ID", "Sale_Date")
    return retention(match_sales(sales, shared_dimensions(spark, root)))


CUSTOMER_RETENTION_SQL = """
WITH kept AS (
  SELECT DISTINCT Customer_ID, date_trunc('month', Sale_Date) AS m FROM sale_records
  WHERE Product_ID IN (SELECT Product_ID FROM products) AND Employee_ID IN (SELECT Employee_ID FROM employees)
    AND Customer_ID IS NOT NULL AND Sale_Date IS NOT NULL
), firsts AS (SELECT Customer_ID, min(m) AS f FROM kept GROUP BY Customer_ID)
SELECT CAST(f AS DATE) AS first_month, CAST(date_diff('month', f, m) AS INTEGER) AS months_after, count(*) AS customers,
       count(*) / (SELECT count(*) FROM firsts x WHERE x.f = firsts.f) AS share
FROM kept JOIN firsts USING (Customer_ID) GROUP BY f, m
"""
