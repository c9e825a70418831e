"""Checks of report rows against the target database table's column definitions.

The report table declares every column NOT NULL except ISO_Code (and the
processing time), limits text lengths and stores measures as 32-bit integers,
while the report computes in 64 bits and its left joins can give NULL names.
Instead of letting one bad row fail a whole write, the check lists each row's
violations so they can be quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -2147483648
INT32_MAX = 2147483647


@dataclass(frozen=True)
class ColumnRule:
    nullable: bool = False
    max_length: int | None = None
    int32: bool = False


# Column definitions of the report table: text limits in characters, 32-bit integer columns.
REPORT_TABLE_RULES = {
    "Sale_Year": ColumnRule(int32=True),
    "Sale_Date": ColumnRule(),
    "Transaction_ID": ColumnRule(max_length=20),
    "Product_Category": ColumnRule(max_length=50),
    "Product_Subcategory": ColumnRule(max_length=50),
    "Product_ID": ColumnRule(max_length=50),
    "Manufacturer": ColumnRule(max_length=50),
    "Vendor": ColumnRule(max_length=50),
    "Customer_ID": ColumnRule(max_length=20),
    "List_Price": ColumnRule(int32=True),
    "Quantity_Sold": ColumnRule(int32=True),
    "Sales_Revenue": ColumnRule(int32=True),
    "Cost_Price_per_Unit": ColumnRule(int32=True),
    "Total_Cost_Price": ColumnRule(int32=True),
    "Selling_Expenses": ColumnRule(int32=True),
    "Total_Selling_Cost": ColumnRule(int32=True),
    "Profit": ColumnRule(int32=True),
    "Salesperson": ColumnRule(max_length=50),
    "Sales_Branch": ColumnRule(max_length=50),
    "Sales_Region": ColumnRule(max_length=50),
    "Sales_Channel": ColumnRule(max_length=50),
    "ISO_Code": ColumnRule(nullable=True, max_length=10),
}


def _problems(df: DataFrame, rules: dict[str, ColumnRule]) -> list[tuple[F.Column, str]]:
    """(condition, label) pairs, in column order: a column's NULL test first, then length or range."""
    out = []
    for name in df.columns:
        rule = rules.get(name)
        if rule is None:
            continue
        c = F.col(name)
        if not rule.nullable:
            out.append((c.isNull(), f"{name}:null"))
        if rule.max_length is not None and isinstance(df.schema[name].dataType, T.StringType):
            out.append((F.length(c) > rule.max_length, f"{name}:length"))
        if rule.int32:
            out.append((~c.between(INT32_MIN, INT32_MAX), f"{name}:range"))
    return out


def any_violation(df: DataFrame, rules: dict[str, ColumnRule] = REPORT_TABLE_RULES) -> F.Column:
    """True when a row breaks at least one rule: a cheap test to run before listing violations."""
    conds = [F.coalesce(cond, F.lit(False)) for cond, _ in _problems(df, rules)]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def violations(df: DataFrame, rules: dict[str, ColumnRule] = REPORT_TABLE_RULES) -> F.Column:
    """An array column listing ``COLUMN:null``, ``COLUMN:length`` or ``COLUMN:range`` in column order.

    A NULL value is reported as ``null`` only, never also as a length or range problem.
    """
    items = [F.when(cond, F.lit(label)) for cond, label in _problems(df, rules)]
    return F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")


def check_report_contract(report: DataFrame, rules: dict[str, ColumnRule] = REPORT_TABLE_RULES) -> DataFrame:
    """Rows that break at least one rule, with their ``violations``; clean rows are absent.

    Rows are first filtered with one boolean test, so the list of violations
    is built only for the (usually few) rows that have any.
    """
    cols = [c for c in report.columns if c in rules]
    checked = report.select(*cols)
    return checked.where(any_violation(checked, rules)).withColumn("violations", violations(checked, rules))


def split_by_contract(report: DataFrame, rules: dict[str, ColumnRule] = REPORT_TABLE_RULES):
    """(clean rows, rejected rows with violations) from the report."""
    bad = any_violation(report, rules)
    clean = report.where(~bad)
    rejected = report.where(bad).withColumn("violations", violations(report, rules))
    return clean, rejected
