"""Code functions: the code hierarchy and the short product code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product-id prefixes with a fixed short code, tested in this order.
PRODUCT_CODE_PREFIXES = [
    ("B-MAX-CAN", "CAN"),
    ("J-TECH-AirCL", "AirCL"),
    ("T-B-COF", "COF"),
]

# Code of a product id that has neither a known prefix nor a hyphen followed by a non-digit.
UNKNOWN_PRODUCT_CODE = "UNK"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parent_code(c) -> Column:
    """The parent of a hierarchical code: its first three characters (``A0101`` → ``A01``)."""
    return F.substring(_col(c), 1, 3)


def product_code(product_id, prefixes=PRODUCT_CODE_PREFIXES) -> Column:
    """Short product code used in generated transaction ids.

    A known prefix gives its fixed code; otherwise the run of non-digits right
    after the first hyphen that is followed by a non-digit; otherwise ``UNK``.
    """
    pid = _col(product_id)
    run = F.nullif(F.regexp_extract(pid, r"-(\D+)", 1), F.lit(""))
    expr = F.coalesce(run, F.lit(UNKNOWN_PRODUCT_CODE))
    for prefix, code in reversed(prefixes):
        expr = F.when(pid.startswith(prefix), F.lit(code)).otherwise(expr)
    return expr
