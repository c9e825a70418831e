"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T

from salesflow.functions.codes import product_code
from salesflow.functions.dates import file_name, file_name_time, format_path_date, parse_text_date, to_sale_date
from salesflow.functions.money import profit, total_cost_price, total_selling_cost


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_text_dates_in_both_forms_and_bad_ones(spark):
    values = ["20240601", "2024-06-01", "20240230", "20241301", "2024061", "00000000", "", None, "2024-6-01", "2024/06/01"]
    got = [r[0] for r in one_column(spark, values).select(parse_text_date("v")).collect()]
    june = dt.date(2024, 6, 1)
    assert got == [june, june, None, None, None, None, None, None, None, None]


def test_file_stamps(spark):
    values = [
        "landing/sales/s00/2024/03/16/sales_2024-03-16_111823.parquet",
        "x/sales_2024-02-30_101010.parquet",
        "x/SALES_2024-03-16_111823.parquet",
        "x/sales_2024-03-16_251010.parquet",
        "x/sales_2024-03-16.parquet",
        "x/part-00000.parquet",
        "a/sales_2024-03-16_111823.parquet.bak",
        "sales_2024-01-02_030405.parquet/sales_2024-05-06_070809.parquet",
    ]
    rows = one_column(spark, values).select(file_name_time("v"), file_name("v")).collect()
    assert [r[0] for r in rows] == [
        dt.datetime(2024, 3, 16, 11, 18, 23), None, None, None, None, None,
        dt.datetime(2024, 3, 16, 11, 18, 23), dt.datetime(2024, 1, 2, 3, 4, 5),
    ]
    assert rows[0][1] == "sales_2024-03-16_111823.parquet"


def test_product_codes(spark):
    cases = {
        "B-MAX-CAN 123 Red": "CAN",
        "J-TECH-AirCL 55 White": "AirCL",
        "T-B-COF 9": "COF",
        "G-GI-Vid 75061 블루": "GI-Vid ",
        "A-123-xyz 9": "xyz ",
        "PLAIN0001": "UNK",
        "b-max-can 1": "max-can ",
        "X-12": "UNK",
        "Z-한글 1": "한글 ",
    }
    got = dict(one_column(spark, list(cases)).select("v", product_code("v")).collect())
    assert got == cases


def test_money_is_64_bit_and_null_safe(spark):
    df = spark.createDataFrame(
        [(100, 3, 10, 400), (70000, 40000, 5, 10), (None, 2, 1, 5), (5, 2, 1, 1)],
        "cost bigint, qty bigint, exp bigint, rev bigint",
    )
    rows = df.select(
        total_cost_price("cost", "qty"),
        total_selling_cost("cost", "qty", "exp"),
        total_selling_cost("cost", "qty", "exp", include_cost=False),
        profit("rev", "cost", "qty", "exp"),
    ).collect()
    assert tuple(rows[0]) == (300, 310, 10, 90)
    assert rows[1][0] == 2_800_000_000 and rows[1][3] == 10 - 2_800_000_005
    assert tuple(rows[2]) == (None, None, 1, None)
    assert rows[3][3] == -10


def test_sale_dates_from_any_column_type(spark):
    df = spark.sql("SELECT DATE '2024-06-01' AS d, TIMESTAMP '2024-06-01 23:59:59' AS t, '20240601' AS s, '2024-06-31' AS bad")
    found = df.select(*(to_sale_date(f.name, f.dataType.simpleString()).alias(f.name) for f in df.schema), format_path_date("d").alias("path")).first()
    assert tuple(found) == (dt.date(2024, 6, 1),) * 3 + (None, "2024-06-01")
