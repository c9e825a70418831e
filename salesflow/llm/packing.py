"""Packing of documents into training sequences of a fixed number of tokens, with as few sequences as possible.

Only the number of pieces of each length decides how to pack, a table with one row per length however large the
corpus.  The driver plans on that table: first Martello and Toth's reduction, which fixes sets of pieces that no other
choice can beat, then best fit, longest first.  Both work on all equal pieces at once, and the plan that comes out
says where the n-th piece of each length goes.  Executors number the pieces and look up their places.
"""

from __future__ import annotations

import bisect
import logging
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.llm import tables
from salesflow.llm.encoding import Encoder, default_tokenizer
from salesflow.llm.textarrays import slices

log = logging.getLogger(__name__)

CAPACITY = 2048
SEPARATOR = 0


class Placing(NamedTuple):
    """The pieces ``low`` to ``high`` (excluded) of one length go to as many sequences from ``sequence`` on, at ``offset``."""

    length: int
    low: int
    high: int
    sequence: int
    offset: int


class _Stock:
    """Pieces not packed yet, by length, and the placings made so far."""

    def __init__(self, counts: dict[int, int]):
        self.left = {k: n for k, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.used: dict[int, int] = dict.fromkeys(self.left, 0)
        self.plan: list[Placing] = []

    def place(self, length: int, number: int, sequence: int, offset: int) -> None:
        low = self.used[length]
        self.used[length] += number
        self.left[length] -= number
        self.plan.append(Placing(length, low, low + number, sequence, offset))
        if not self.left[length]:
            self.lengths.remove(length)

    def longest_within(self, room: int) -> int | None:
        at = bisect.bisect_right(self.lengths, room)
        return self.lengths[at - 1] if at else None


def _dominating(stock: _Stock, length: int, capacity: int) -> tuple[int, ...] | None:
    """A piece of this length with the partner, if any, that no other filling of its sequence can beat."""
    stock.left[length] -= 1  # it can't be its own partner
    lengths = [x for x in stock.lengths if stock.left[x]]
    stock.left[length] += 1
    room = capacity - length
    at = bisect.bisect_right(lengths, room)
    if not at:
        return (length,)
    partner = lengths[at - 1]
    if partner == room:
        return length, partner
    smallest: list[int] = []
    for x in lengths:
        smallest += [x] * min(3 - len(smallest), stock.left[x] - (x == length))
        if len(smallest) == 3:
            break
    if len(smallest) > 2 and sum(smallest) <= room:
        return None  # three more pieces may fit; what is best then is not known
    low, high, pair = 0, at - 1, 0
    while low <= high:  # the largest sum of two pieces that fit
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
        elif low == high and stock.left[lengths[low]] - (lengths[low] == length) < 2:
            break
        else:
            pair, low = max(pair, total), low + 1
    return (length, partner) if partner >= pair else None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Placing], int]:
    """Where the pieces of each length go, given how many there are, and the number of sequences."""
    stock, sequences = _Stock(counts), 0
    for length in reversed(stock.lengths.copy()):
        while stock.left[length] and (chosen := _dominating(stock, length, capacity)):
            number = stock.left[length]
            if len(chosen) == 2:
                partner = chosen[1]
                number = number // 2 if partner == length else min(number, stock.left[partner])
            stock.place(length, number, sequences, 0)
            if len(chosen) == 2:
                stock.place(chosen[1], number, sequences, length)
            sequences += number
    log.info("%d of %d pieces have their best place, best fit takes the rest", sum(stock.used.values()), sum(counts.values()))
    open_: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and how many follow it
    rooms: list[int] = []

    def keep(room: int, sequence: int, number: int) -> None:
        if room not in open_:
            bisect.insort(rooms, room)
        open_.setdefault(room, []).append((sequence, number))

    while stock.lengths:
        length = stock.lengths[-1]
        at = bisect.bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            sequence, number = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            take = min(number, stock.left[length])
            stock.place(length, take, sequence, capacity - room)
            if take < number:
                keep(room, sequence + take, number - take)
            keep(room - length, sequence, take)
        else:
            each = min(capacity // length, stock.left[length])
            number = stock.left[length] // each
            for k in range(each):
                stock.place(length, number, sequences, k * length)
            keep(capacity - each * length, sequences, number)
            sequences += number
    return stock.plan, sequences


def token_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, ids: bool = False
) -> DataFrame:
    """The pieces of each document: (key, piece, start, length, ids_crc32), and the token ids themselves if asked."""
    added = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    schema = StructType([docs.schema[key], *StructType.fromDDL(added)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        for batch in slices(batches, text):
            tokens, offsets = encoder.encode(batch.column(text))
            tokens = np.insert(tokens, offsets[1:], SEPARATOR).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            size = np.diff(offsets)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = size[row] - (pieces[row] - 1 - piece) * capacity  # all but the first are full
            start = np.maximum(end - capacity, 0)
            spans = list(zip((offsets[row] + start).tolist(), (offsets[row] + end).tolist(), strict=True))
            columns = [batch.column(key).take(pa.array(row)), piece.astype(np.int32), start, end - start, [zlib.crc32(tokens[a:b]) for a, b in spans]]
            if ids:
                columns.append([tokens[a:b].astype(np.int32) for a, b in spans])
            yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, ids: bool = False
) -> DataFrame:
    """Give every piece of every document a sequence and a place in it; adds ``sequence_id`` and ``offset``.

    A document is its tokens and a separator; a null or empty text is the separator alone.  Only documents longer than
    a sequence are cut, into full pieces after a first one that may be shorter.  Repeated rows are packed each.  An
    empty table has no pieces.  ``ids`` carries the token ids along, for writing the sequences.
    """
    pieces = tables.stored(token_pieces(docs, tokenizer, key, text, capacity, ids), "pieces")
    # Pieces of one length are numbered in groups, so that a very common length is spread over many tasks.
    groups = F.pmod(F.xxhash64(key, "piece"), F.lit(1 + pieces.count() // 100_000)).alias("part")
    pieces = pieces.withColumn("part", groups)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tables.stored(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "sizes")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = plan_packing(counts, capacity)
    own = Window.partitionBy("length", "part").orderBy(key, "piece")
    numbered = pieces.withColumn("row", F.row_number().over(own) - 1).join(sizes.drop("n"), ["length", "part"])
    return _placed(numbered.withColumn("number", F.col("before") + F.col("row")), plan).select(
        *pieces.drop("part").columns, "sequence_id", "offset"
    )


def _placed(pieces: DataFrame, plan: list[Placing]) -> DataFrame:
    """Look up each numbered piece in the plan, whose size the number of lengths bounds."""
    table = np.array(sorted(plan), np.int64).reshape(-1, 5)
    starts = table[:, 0] << 44 | table[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((starts, table))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length, number):
        import pandas as pd

        starts, table = shared.value
        row = table[np.searchsorted(starts, length.to_numpy() << 44 | number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + number.to_numpy() - row[:, 1], "offset": row[:, 4]})

    return pieces.withColumn("_place", place("length", "number")).select("*", "_place.*").drop("_place")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    docs = tables.read_table(spark, folder, "documents")
    return pack_documents(docs, tokenizer or default_tokenizer()).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
