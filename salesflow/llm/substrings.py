"""Removal of passages that an earlier document also holds, word for word.

Each document is cut into blocks of ``BLOCK`` words that don't overlap, the anchors.  Every ``BLOCK`` consecutive words
of every document are looked up among the anchors of all others.  ``WINDOW`` consecutive words always hold one whole
anchor, so no shared passage of that length is missed.  Hits are then extended: the windows of ``WINDOW`` words around
them are compared in full, and overlapping ones join to the longest passages shared with an earlier document.

Documents are dealt into units of about ``UNIT_BYTES`` of text, in the order of their keys.  A unit sends each of its
distinct hashes once, packed into arrays, to the bucket that the hash belongs to, and gets one bit back for each.
So nothing is made for pairs of documents, and a passage in a million documents costs each unit one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.llm import tables
from salesflow.llm.textarrays import covered, find_words, hashed_texts, join_words, slices, text_bytes, window_hashes

WINDOW = 13
#: The longest anchors of which each window holds a whole one.
BLOCK = (WINDOW + 1) // 2
UNIT_BYTES = 6_000_000
BUCKET_BYTES = 16_000_000

SENT = "bucket int, unit int, hashes binary"
ANSWERED = "unit int, step int, bucket int, bits binary"


class Unit:
    """The documents of one unit in the order of their keys, as word hashes, with what the buckets have answered."""

    def __init__(self, rows: pa.Table, answers: pa.Table | None = None):
        rows = rows.sort_by("_order")
        unpack = zstandard.ZstdDecompressor().decompress
        texts = pa.array([unpack(x) for x in rows.column("_packed").to_pylist()], pa.large_binary()).cast(pa.large_string())
        self.rows = rows.drop_columns(["_packed"]).append_column("text", texts)
        self.keys = rows.column("_order").to_numpy()
        self.hashes, self.first = hashed_texts(self.rows)
        self.row = np.repeat(np.arange(len(self.keys)), np.diff(self.first))
        self.answers = answers

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window within a document begins, and its hash."""
        n = max(len(self.row) - size + 1, 0)
        place = np.flatnonzero(self.row[:n] == self.row[size - 1:size - 1 + n])
        return place, window_hashes(self.hashes, size)[place]

    def anchors(self) -> np.ndarray:
        """Sorted distinct hashes of blocks; of their last two bits one marks anchors, one hashes in several documents."""
        place, hashes = self.windows(BLOCK)
        distinct, which = np.unique(hashes, return_inverse=True)
        mark = np.zeros(len(distinct), np.uint64)
        mark[which[(place - self.first[self.row[place]]) % BLOCK == 0]] = 1
        last, least = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        last[which], least[which[::-1]] = self.row[place], self.row[place][::-1]
        mark[last != least] |= np.uint64(2)
        return distinct & ~np.uint64(3) | mark

    def candidates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the windows that hold a hit begin, their sorted distinct hashes, and which of these each has."""
        place, hashes = self.windows(BLOCK)
        _, which = np.unique(hashes, return_inverse=True)
        hits = np.zeros(len(self.row) + 1, np.int64)
        hits[place + 1] = self._answer(0)[which]
        hits = np.cumsum(hits)
        place, hashes = self.windows(WINDOW)
        near = hits[place + WINDOW - BLOCK + 1] > hits[place]
        distinct, which = np.unique(hashes[near], return_inverse=True)
        return place[near], distinct, which

    def removed(self) -> np.ndarray:
        """Which words lie in a window that a document with a smaller key also holds."""
        place, distinct, which = self.candidates()
        keys = self.keys[self.row[place]]
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, which, keys)
        earlier = self._answer(1)[which] | (keys > least[which])
        return covered(place[earlier], WINDOW, len(self.row))

    def _answer(self, step: int) -> np.ndarray:
        own = self.answers.filter(pc.equal(self.answers.column("step"), step)).sort_by("bucket")
        bits = [np.frombuffer(x, np.uint8) for x in own.column("bits").to_pylist()]
        # Answers begin with the number of unused bits at their end.
        bits = [np.unpackbits(x[1:])[:8 * (len(x) - 1) - int(x[0])] for x in bits]
        return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)


def _send(unit: int, hashes: np.ndarray, bits: int, short: bool) -> pa.Table:
    """Sorted hashes dealt to 2 ** bits buckets by their first bits; short ones keep 32 bits, marks included."""
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    if short:
        hashes = ((hashes << np.uint64(bits) >> np.uint64(34) << np.uint64(2)) | hashes & np.uint64(3)).astype(np.uint32)
    ends = [*starts[1:].tolist(), len(hashes)]
    packed = [hashes[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=False)]
    return pa.table({"bucket": pa.array(bucket[starts], pa.int32()), "unit": pa.array([unit] * len(starts), pa.int32()), "hashes": pa.array(packed, pa.binary())})


def _decide(rows: pa.Table, step: int) -> pa.Table:
    """Answer each unit of a bucket: whether a hash is another document's anchor, or in an earlier unit, too."""
    rows = rows.sort_by("unit")
    parts = [np.frombuffer(x, np.uint64 if step else np.uint32) for x in rows.column("hashes").to_pylist()]
    values = np.concatenate(parts)
    keys = values if step else values >> np.uint32(2)
    order = np.argsort(keys, kind="stable")  # equal hashes stay in the order of their units
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    if step:
        yes = ~new
    else:
        start = np.flatnonzero(new)
        marks = np.bitwise_or.reduceat(values[order] & np.uint32(3), start)
        several = (np.diff(start, append=len(order)) > 1) | (marks & 2 > 0)
        yes = np.repeat(several & (marks & 1 > 0), np.diff(start, append=len(order)))
    answer = np.zeros(len(values), bool)
    answer[order] = yes
    ends = np.cumsum([len(x) for x in parts])
    bits = [bytes([-len(x) % 8]) + np.packbits(answer[end - len(x):end]).tobytes() for x, end in zip(parts, ends, strict=True)]
    return pa.table({"unit": rows.column("unit"), "step": pa.array([step] * len(parts), pa.int32()), "bucket": rows.column("bucket"), "bits": pa.array(bits, pa.binary())})


def _units(docs: DataFrame, key: str, text: str, number: int) -> DataFrame:
    """The documents with the unit of each, texts packed; units follow the order of the keys."""
    order = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("_order")
    docs = docs.select(F.col(key).alias("key"), order, F.col(text).alias("text"))
    shares = [k / number for k in range(1, number)]
    bounds = np.array(docs.agg(F.percentile_approx("_order", shares, 10 * number)).first()[0] or [] if shares else [], np.int64)
    schema = StructType([docs.schema["key"], *StructType.fromDDL("_order long, unit int, _packed binary")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in slices(batches):
            units = np.searchsorted(bounds, batch.column("_order").to_numpy(), "right").astype(np.int32)
            texts = [compress((x or "").encode()) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("key"), batch.column("_order"), pa.array(units), pa.array(texts, pa.binary())], names=schema.names)

    return docs.mapInArrow(pack, schema)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take each passage of ``WINDOW`` words or more out of all documents but the one with the smallest key.

    Returns (key, text, n_words, n_removed): the words that stay with one space between them, the words before, and
    how many went.  Passages are judged on the texts as given, not on what is left.  A null or empty text has no
    words.  Rows that share a key are one document: they don't lose passages to each other.  A document without a key
    comes after all others.
    """
    size = tables.text_size(docs, text)
    units = _units(docs, key, text, 1 + size // UNIT_BYTES)
    bits = (size // BUCKET_BYTES).bit_length()
    grouped = units.groupBy("unit")

    def anchors(number: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _send(number[0].as_py(), Unit(rows).anchors(), bits, True)

    def extend(rows: pa.Table, answers: pa.Table) -> pa.Table:
        unit = Unit(rows, answers)
        return _send(rows.column("unit")[0].as_py(), unit.candidates()[1], bits, False)

    def result(rows: pa.Table, answers: pa.Table) -> pa.Table:
        unit = Unit(rows, answers)
        return pa.Table.from_batches(_results(unit), _result_schema(rows.schema.field("key")))

    hits = grouped.applyInArrow(anchors, SENT).groupBy("bucket").applyInArrow(lambda rows: _decide(rows, 0), ANSWERED)
    hits = tables.stored(hits, "anchor-hits")
    longer = grouped.cogroup(hits.groupBy("unit")).applyInArrow(extend, SENT)
    longer = tables.stored(longer.groupBy("bucket").applyInArrow(lambda rows: _decide(rows, 1), ANSWERED), "extended-hits")
    schema = StructType([units.schema["key"], *StructType.fromDDL("text string, n_words long, n_removed long")])
    found = grouped.cogroup(hits.unionAll(longer).groupBy("unit")).applyInArrow(result, schema)
    return found.select(F.col("key").alias(key), F.col("text").alias(text), "n_words", "n_removed")


def _result_schema(key: pa.Field) -> pa.Schema:
    return pa.schema([key, ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _results(unit: Unit) -> Iterator[pa.RecordBatch]:
    removed, at = unit.removed(), 0
    for batch in slices(unit.rows.to_batches()):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets)
        own = removed[at:at + len(words.rows)]
        at += len(words.rows)
        gone = np.bincount(words.rows, own, batch.num_rows).astype(np.int64)
        columns = [batch.column("key"), join_words(data, words, ~own).cast(pa.string()), np.diff(words.first), gone]
        yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], schema=_result_schema(batch.schema.field("key")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many of them an earlier document holds, and the hash of the rest."""
    kept = drop_repeated_passages(tables.read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
