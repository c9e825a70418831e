"""Rows picked by a bitmap of their hashes, so that only those that may matter are grouped or compared as a whole.

The bitmap has a fixed size, so a few rows more than needed are picked, but never one less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that mark the hashes of rows to pick: 16 MB, sent to every executor.
MARKED_HASHES = 2**27


def row_hash(columns: list[str]) -> Column:
    """A hash of a row's values in these columns; NULLs count by their place."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def mark_hashes(hashes: DataFrame) -> DataFrame:
    """The bitmap, in pieces, of the values in column ``hash``."""
    bit = F.pmod("hash", F.lit(MARKED_HASHES))
    marks = F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("__bits")
    return hashes.groupBy(F.bitmap_bucket_number(bit).alias("__bucket")).agg(marks)


def marked_rows(df: DataFrame, columns: list[str], marks: DataFrame) -> DataFrame:
    """The rows whose hash over ``columns`` is marked."""
    bit = F.pmod(row_hash(columns), F.lit(MARKED_HASHES))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (place % 8).cast("int")) == 1
    return df.join(F.broadcast(marks), (F.bitmap_bucket_number(bit) == F.col("__bucket")) & is_set).select(*df.columns)


def sharing_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """All rows that share their values in ``columns`` with another row, and a few that don't."""
    shared = df.select(row_hash(columns).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    return marked_rows(df, columns, mark_hashes(shared))
