"""Declared schemas and column orders shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Sales lines as the landed Parquet files hold them (the stream's declared schema).
SALES_COLUMNS = [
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

SALES_SCHEMA = T.StructType(
    [
        T.StructField("Sale_Date", T.DateType()),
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

# Sales lines with the key of the landed file that holds them.
SALE_RECORD_SCHEMA = T.StructType(SALES_SCHEMA.fields + [T.StructField("file_path", T.StringType())])

# The database form of the sales table: text dates and 32-bit measures.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("Sale_Date", T.StringType()),
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("Quantity_Sold", T.IntegerType()),
        T.StructField("Sales_Revenue", T.IntegerType()),
        T.StructField("Cost_Price_per_Unit", T.IntegerType()),
        T.StructField("Selling_Expenses", T.IntegerType()),
        T.StructField("Employee_ID", T.IntegerType()),
        T.StructField("Channel_CD", T.StringType()),
    ]
)

MEASURE_COLUMNS = ["Quantity_Sold", "Sales_Revenue", "Cost_Price_per_Unit", "Selling_Expenses"]

# Report columns in table order.  The first version has 21; the ISO version adds
# ISO_Code; the lineage versions add Processed_Time and file_name.
BASIC_REPORT_COLUMNS = [
    "Sale_Year",
    "Sale_Date",
    "Transaction_ID",
    "Product_Category",
    "Product_Subcategory",
    "Product_ID",
    "Manufacturer",
    "Vendor",
    "Customer_ID",
    "List_Price",
    "Quantity_Sold",
    "Sales_Revenue",
    "Cost_Price_per_Unit",
    "Total_Cost_Price",
    "Selling_Expenses",
    "Total_Selling_Cost",
    "Profit",
    "Salesperson",
    "Sales_Branch",
    "Sales_Region",
    "Sales_Channel",
]
ISO_REPORT_COLUMNS = BASIC_REPORT_COLUMNS + ["ISO_Code"]
TABLE_REPORT_COLUMNS = ISO_REPORT_COLUMNS + ["Processed_Time"]
LINEAGE_REPORT_COLUMNS = TABLE_REPORT_COLUMNS + ["file_name"]

# The twelve fields of an airport record, all text.
AIRPORT_FIELDS = [
    "ident",
    "type",
    "name",
    "elevation_ft",
    "continent",
    "iso_country",
    "iso_region",
    "municipality",
    "gps_code",
    "iata_code",
    "local_code",
    "coordinates",
]
AIRPORT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in AIRPORT_FIELDS])

# Columns of a topic record as Spark's Kafka source gives them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BOOK_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("publisher", T.StringType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("datetime", T.StringType()),
    ]
)

BOOK_RECORD_COLUMNS = ["title", "author", "publisher", "isbn", "price", "publication_Date", "source"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
    ]
)

CATEGORY_BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("Prod_Cat_ID", T.StringType()),
        T.StructField("Sales_Revenue_Min", T.LongType()),
        T.StructField("Sales_Revenue_Max", T.LongType()),
        T.StructField("Cost_Price_Min", T.LongType()),
        T.StructField("Cost_Price_Max", T.LongType()),
        T.StructField("Selling_Expenses_Min", T.LongType()),
        T.StructField("Selling_Expenses_Max", T.LongType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("Prod_Cat_ID", T.StringType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Manufacturer_ID", T.StringType()),
        T.StructField("Vendor_ID", T.StringType()),
    ]
)

EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("Employee_ID", T.LongType()),
        T.StructField("Employee_NM", T.StringType()),
        T.StructField("Branch_CD", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# Channel codes a generated sale draws from: online, store, direct sale.
CHANNEL_CODES = ["F01", "F02", "F03"]

# Declared schemas of the tables a data folder holds, so scans need no schema inference.
TABLE_SCHEMAS = {
    "codes": "Code string, Category string, CDLV1 string, CDLV2 string, CDNM string",
    "products": "Prod_Cat_ID string, Product_ID string, Manufacturer_ID string, Vendor_ID string",
    "employees": "Employee_ID bigint, Employee_NM string, Branch_CD string, sex string, age int",
    "iso_subdivisions": (
        "subdivision_category string, iso_code string, subdivision_name string, local_variant string, "
        "language_code string, code string"
    ),
    "sale_records": (
        "Sale_Date date, Transaction_ID string, Product_ID string, Customer_ID string, Quantity_Sold bigint, "
        "Sales_Revenue bigint, Cost_Price_per_Unit bigint, Selling_Expenses bigint, Employee_ID bigint, "
        "Channel_CD string, file_path string"
    ),
    "sale_archive": (
        "Sale_Date string, Transaction_ID string, Product_ID string, Customer_ID string, Quantity_Sold int, "
        "Sales_Revenue int, Cost_Price_per_Unit int, Selling_Expenses int, Employee_ID int, Channel_CD string"
    ),
    "landed_files": "path string, modified timestamp, size_bytes bigint",
    "file_ledger": "path string, modified timestamp, run_id bigint",
    "airport_lines": "line_id bigint, line string",
    "airport_messages": (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    ),
    "book_responses": (
        "response_id bigint, keyword string, page int, fetched_at timestamp, "
        "documents array<struct<title:string,authors:array<string>,publisher:string,isbn:string,price:int,datetime:string>>"
    ),
}
# The files and lines of a later delivery have the same columns.
TABLE_SCHEMAS |= {"later_records": TABLE_SCHEMAS["sale_records"], "later_files": TABLE_SCHEMAS["landed_files"]}
