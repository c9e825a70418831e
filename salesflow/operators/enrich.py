"""Sales report enrichment: join sales to product and salesperson, resolve codes to names.

The report exists in four versions that differ only in options:

=============  ==========================  ==================  ===  =======
version        manufacturer/vendor/branch  selling cost        ISO  lineage
=============  ==========================  ==================  ===  =======
``BASIC``      codes                       expenses            no   no
``ISO``        codes                       expenses            yes  no
``LINEAGE``    codes                       expenses            yes  yes
``FLAGSHIP``   names                       cost × qty + exp.   yes  yes
=============  ==========================  ==================  ===  =======

A sales line meets three tables: products and employees, whose codes are already
resolved to names (see :class:`~salesflow.sources.tables.Dimensions`), and the
names of channels.  Each is broadcast when its size was checked, so the sales
side is never shuffled and one hot product or employee cannot create a straggler
task; a larger one is joined with salted keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.dates import file_name
from salesflow.functions.money import profit, total_cost_price, total_selling_cost
from salesflow.schemas import BASIC_REPORT_COLUMNS, ISO_REPORT_COLUMNS, LINEAGE_REPORT_COLUMNS
from salesflow.sources.tables import Dimensions, add_code_name


@dataclass(frozen=True)
class ReportVersion:
    resolve_names: bool
    cost_in_selling_cost: bool
    iso: bool
    lineage: bool

    @property
    def columns(self) -> list[str]:
        if self.lineage:
            return LINEAGE_REPORT_COLUMNS
        return ISO_REPORT_COLUMNS if self.iso else BASIC_REPORT_COLUMNS


BASIC = ReportVersion(resolve_names=False, cost_in_selling_cost=False, iso=False, lineage=False)
ISO = ReportVersion(resolve_names=False, cost_in_selling_cost=False, iso=True, lineage=False)
LINEAGE = ReportVersion(resolve_names=False, cost_in_selling_cost=False, iso=True, lineage=True)
FLAGSHIP = ReportVersion(resolve_names=True, cost_in_selling_cost=True, iso=True, lineage=True)


def match_sales(sales: DataFrame, dims: Dimensions, employees: str = "employees") -> DataFrame:
    """Attach product and salesperson; drop lines whose product or employee is unknown or NULL.

    Keys compare exactly (case and spaces matter).  Both sides are keyed, so a
    line is kept at most once and repeated lines stay repeated; with
    ``regional_employees`` it is kept once per ISO subdivision of the region.
    """
    return dims.join(dims.join(sales, "products", "Product_ID"), employees, "Employee_ID")


def enrich_sales(
    sales: DataFrame,
    dims: Dimensions,
    version: ReportVersion = FLAGSHIP,
    processed_time: Column | None = None,
) -> DataFrame:
    """Build report rows from sales lines.

    ``sales`` has the sales columns; for a lineage version it may also have
    ``file_name`` (as a file stream's metadata gives it) or ``file_path``;
    without either, the file name is NULL.
    ``processed_time`` defaults to the current timestamp, one value per query
    or micro-batch; pass a literal for repeatable output.
    """
    df = match_sales(sales, dims, "regional_employees" if version.iso else "employees")
    df = add_code_name(df, dims.codes, dims.broadcast["codes"], F.col("Channel_CD"), "Sales_Channel")
    named = version.resolve_names

    cost, qty, exp, rev = "Cost_Price_per_Unit", "Quantity_Sold", "Selling_Expenses", "Sales_Revenue"
    values = {
        "Sale_Year": F.year("Sale_Date"),
        "Sale_Date": F.col("Sale_Date"),
        "Transaction_ID": F.col("Transaction_ID"),
        "Product_Category": F.col("Product_Category"),
        "Product_Subcategory": F.col("Product_Subcategory"),
        "Product_ID": F.col("Product_ID"),
        "Manufacturer": F.col("Manufacturer" if named else "Manufacturer_ID"),
        "Vendor": F.col("Vendor" if named else "Vendor_ID"),
        "Customer_ID": F.col("Customer_ID"),
        "List_Price": F.col(rev).cast("bigint"),
        "Quantity_Sold": F.col(qty).cast("bigint"),
        "Sales_Revenue": F.col(rev).cast("bigint"),
        "Cost_Price_per_Unit": F.col(cost).cast("bigint"),
        "Total_Cost_Price": total_cost_price(cost, qty),
        "Selling_Expenses": F.col(exp).cast("bigint"),
        "Total_Selling_Cost": total_selling_cost(cost, qty, exp, include_cost=version.cost_in_selling_cost),
        "Profit": profit(rev, cost, qty, exp),
        "Salesperson": F.col("Employee_NM"),
        "Sales_Branch": F.col("Sales_Branch" if named else "Branch_CD"),
        "Sales_Region": F.col("Sales_Region"),
        "Sales_Channel": F.col("Sales_Channel"),
    }
    if version.iso:
        values["ISO_Code"] = F.col("ISO_Code")
    if version.lineage:
        values["Processed_Time"] = processed_time if processed_time is not None else F.current_timestamp()
        if "file_name" in sales.columns:
            values["file_name"] = F.col("file_name")
        elif "file_path" in sales.columns:
            values["file_name"] = file_name("file_path")
        else:
            values["file_name"] = F.lit(None).cast("string")
    return df.select(*[v.alias(k) for k, v in values.items()])


def drop_lineage(report: DataFrame) -> DataFrame:
    """The report as the table stores it: without the source file name."""
    return report.drop("file_name")
