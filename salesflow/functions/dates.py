"""Date and time functions: sale dates, file-name stamps, marks and formats."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed sales files are named sales_YYYY-MM-DD_HHMMSS.parquet; the stamp may
# appear anywhere in the key and is matched case-sensitively.
FILE_STAMP_PATTERN = r"sales_(\d{4}-\d{2}-\d{2}_\d{6})\.parquet"
FILE_STAMP_FORMAT = "yyyy-MM-dd_HHmmss"

# The mark used when the report table holds no dated row.
DEFAULT_MARK = _dt.date(2016, 1, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_date(c) -> Column:
    """DATE from text that is exactly ``yyyyMMdd`` or exactly ``yyyy-MM-dd`` naming a real day.

    Anything else (impossible days, wrong lengths, empty text, NULL) gives NULL
    and never an error, whatever the session's ANSI setting.
    """
    c = _col(c)
    return (
        F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def to_sale_date(c, data_type: str = "date") -> Column:
    """Sale date as DATE from a DATE, TIMESTAMP or text column.

    ``data_type`` names the column's Spark type (``df.schema[name].dataType.simpleString()``).
    """
    c = _col(c)
    if data_type == "date":
        return c
    if data_type.startswith("timestamp"):
        return F.to_date(c)
    return parse_text_date(c)


def file_name_time(path) -> Column:
    """The time named by the first ``sales_YYYY-MM-DD_HHMMSS.parquet`` in a path, else NULL.

    A stamp that names no valid date or time (30 February, hour 25) gives NULL.
    """
    stamp = F.regexp_extract(_col(path), FILE_STAMP_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(FILE_STAMP_FORMAT)))


def file_name(path) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def mark_to_timestamp(mark) -> Column:
    """A mark as a timestamp literal: a date is taken at midnight, text may be ``YYYY-MM-DD HHMMSS``."""
    if mark is None:
        return F.lit(None).cast("timestamp")
    if isinstance(mark, _dt.datetime):
        return F.lit(mark).cast("timestamp")
    if isinstance(mark, _dt.date):
        return F.lit(mark).cast("timestamp")
    text = str(mark).strip()
    if len(text) == 17:
        return F.to_timestamp(F.lit(text), "yyyy-MM-dd HHmmss")
    return F.lit(text).cast("date").cast("timestamp")


def format_row_date(c) -> Column:
    """``yyyyMMdd`` text, the form stored in the sales database table."""
    return F.date_format(_col(c), "yyyyMMdd")


def format_path_date(c) -> Column:
    """``yyyy-MM-dd`` text, the form used in generated file and folder names."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
