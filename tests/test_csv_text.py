"""Text survives every CSV round trip."""

from __future__ import annotations

from salesflow.plans import archive, expansion

# Made-up texts that a CSV file could easily change.
TEXTS = ["", None, r"\N", r"\\N", "N", 'a"b,c', ' "" ', "x\ny", "x\r\ny\r", "#c", "\\", '"', "a\\", '\\"', "\n", " ", "\\N\n", "\t", "é 中"]


def test_snapshots_and_bounds_keep_odd_ids(spark, tmp_path):
    product = spark.createDataFrame([('a"b,c', 'P",\n1', "C01", "")], "Prod_Cat_ID string, Product_ID string, Manufacturer_ID string, Vendor_ID string")
    product.write.parquet(f"{tmp_path}/products.parquet")
    spark.createDataFrame([(1, "", "E0101", "F", 30)], "Employee_ID long, Employee_NM string, Branch_CD string, sex string, age int").write.parquet(f"{tmp_path}/employees.parquet")
    columns = "Sale_Date string, Transaction_ID string, Product_ID string, Customer_ID string, Quantity_Sold int, Sales_Revenue int, Cost_Price_per_Unit int, Selling_Expenses int, Employee_ID int, Channel_CD string"
    spark.createDataFrame([("20240601", "T", 'P",\n1', "", 1, 20, 5, 3, 1, "F01")], columns).write.parquet(f"{tmp_path}/sale_archive.parquet")
    assert [tuple(r) for r in archive.category_bounds(spark, str(tmp_path)).collect()] == [('a"b,c', 20, 20, 5, 5, 3, 3)]
    snapshots = expansion.snapshot_tables(spark, str(tmp_path), f"{tmp_path}/snapshots")
    assert snapshots["sale_archive"].first()["Customer_ID"] == ""
    assert snapshots["employees"].first()["Employee_NM"] == ""
