"""Protobuf (proto3) encoding with Spark's own expressions.

When Spark's Protobuf module is on the class path, ``to_protobuf`` with a
descriptor file does this job.  Without it, a message is assembled here as
bytes from column expressions, so encoding stays inside the JVM's generated
code instead of a Python function per row.

proto3 wire format, as used here: every present field is a tag, the varint
``(number << 3) | wire_type``, followed by its payload.  A string (wire type 2)
is a varint byte length and its UTF-8 bytes; an int32 (wire type 0) is a
varint, negative values sign-extended to ten bytes.  Fields holding their
default (empty text, zero) or NULL are omitted, as proto3 serialisers do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_VARINT = 0
WIRE_LENGTH_DELIMITED = 2

# The book message: field number, name, proto3 type.
BOOK_FIELDS = [
    (1, "title", "string"),
    (2, "author", "string"),
    (3, "publisher", "string"),
    (4, "isbn", "string"),
    (5, "price", "int32"),
    (6, "publication_Date", "string"),
    (7, "source", "string"),
]


def _empty() -> Column:
    return F.unhex(F.lit(""))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varint(n, max_bytes: int = 10) -> Column:
    """Base-128 varint bytes of a BIGINT (two's complement for negatives, hence ten bytes).

    ``max_bytes`` bounds the expression for values known to be small: five
    bytes hold any non-negative value below 2**35, such as a text length.
    """
    n = _col(n).cast("bigint")
    low7 = F.lit(0x7F).cast("bigint")
    high = F.lit(0x80).cast("bigint")
    digits = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(n, 7 * i)
        # Shift distances wrap at 64, so the tenth byte is known to be the last.
        more = F.shiftrightunsigned(n, 7 * (i + 1)) != 0 if 7 * (i + 1) < 64 else F.lit(False)
        byte = F.when(more, rest.bitwiseAND(low7).bitwiseOR(high)).otherwise(rest.bitwiseAND(low7))
        present = F.lit(True) if i == 0 else rest != 0
        digits.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*digits))


def _tag(number: int, wire_type: int) -> Column:
    return F.unhex(F.lit(format((number << 3) | wire_type, "02x")))


def string_field(number: int, value) -> Column:
    v = _col(value)
    payload = F.encode(v, "UTF-8")
    encoded = F.concat(_tag(number, WIRE_LENGTH_DELIMITED), varint(F.octet_length(v), max_bytes=5), payload)
    return F.when(v.isNull() | (v == ""), _empty()).otherwise(encoded)


def int32_field(number: int, value) -> Column:
    v = _col(value)
    encoded = F.concat(_tag(number, WIRE_VARINT), varint(v))
    return F.when(v.isNull() | (v == 0), _empty()).otherwise(encoded)


def encode_message(fields: list[tuple[int, str, str]]) -> Column:
    """Bytes of one proto3 message whose fields are the named columns."""
    parts = []
    for number, name, kind in fields:
        if kind == "string":
            parts.append(string_field(number, name))
        elif kind in ("int32", "int64"):
            parts.append(int32_field(number, name))
        else:
            raise ValueError(f"unsupported proto3 type {kind}")
    return F.concat(*parts)


def encode_book(fields: list[tuple[int, str, str]] = BOOK_FIELDS) -> Column:
    return encode_message(fields)
