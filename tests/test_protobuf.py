"""Book messages decode, with a real Protobuf parser, back to exactly the book records."""

from __future__ import annotations

import pytest
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.functions.protobuf import varint


def book_class():
    fd = descriptor_pb2.FileDescriptorProto(name="book_test.proto", package="booktest", syntax="proto3")
    msg = fd.message_type.add(name="Book")
    string = descriptor_pb2.FieldDescriptorProto.TYPE_STRING
    int32 = descriptor_pb2.FieldDescriptorProto.TYPE_INT32
    for number, name, kind in [
        (1, "title", string),
        (2, "author", string),
        (3, "publisher", string),
        (4, "isbn", string),
        (5, "price", int32),
        (6, "publication_Date", string),
        (7, "source", string),
    ]:
        msg.field.add(name=name, number=number, type=kind, label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("booktest.Book"))


def as_tuple(m):
    return (m.title, m.author, m.publisher, m.isbn, m.price, m.publication_Date, m.source)


def test_varint_matches_plain_python_encoding(spark):
    values = [0, 1, 127, 128, 300, 16383, 16384, 2**31 - 1, -1, -(2**31), 2**35 + 7]

    def encode(n):
        n &= (1 << 64) - 1
        out = bytearray()
        while True:
            b = n & 0x7F
            n >>= 7
            if n:
                out.append(b | 0x80)
            else:
                out.append(b)
                return bytes(out)

    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = {r["n"]: bytes(r["v"]) for r in df.select("n", varint(F.col("n")).alias("v")).collect()}
    assert got == {v: encode(v) for v in values}


texts = st.one_of(st.none(), st.text(max_size=300))
records = st.tuples(texts, texts, texts, texts, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), texts, texts)
