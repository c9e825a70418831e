"""Near-duplicate documents by SimHash, with candidate pairs from anchor points of a covering code.

Two fingerprints that differ in at most two bits differ in at most one bit on their first or last 31 bits.  On 31 bits
the Hamming code covers everything: each value lies within one bit of exactly one code word, its home anchor.  A value
is also sent to each anchor within the covering radius plus one bit, 16 at most, so any two values one bit apart
meet at an anchor.  Only there are whole fingerprints compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesflow.llm import tables
from salesflow.llm.components import connected_components
from salesflow.llm.textarrays import LOWER, find_words, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
ANCHOR_BITS = 31


def simhash(column: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles; zero for a text without words.

    Words end at white space, A-Z count as a-z, and a text shorter than a shingle is one shingle.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    joined = np.full(int(ends[-1]) if len(ends) else 0, ord(" "), np.uint8)  # all words, one space between them
    move = np.repeat(words.starts - starts, lengths)
    inside = np.arange(len(move)) + np.repeat(np.arange(len(lengths)), lengths)
    joined[inside] = LOWER[data[inside + move]]
    number = np.diff(words.first)
    shingles = np.where(number > 0, np.maximum(number - size + 1, 1), 0)
    first = np.cumsum(shingles) - shingles
    begin = np.arange(int(shingles.sum())) + np.repeat(words.first[:-1] - first, shingles)
    last = np.minimum(begin + size, np.repeat(words.first[1:], shingles)) - 1
    text = joined.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist(), strict=True)),
        np.uint64, len(begin),
    )
    result = np.zeros(len(number), np.uint64)
    filled = np.flatnonzero(shingles)
    for bit in range(64) if len(filled) else ():
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[filled]).astype(np.int64)
        result[filled] |= (2 * ones > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return result


def fingerprints(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add each text's SimHash as a signed 64-bit ``fingerprint``."""
    return tables.annotated(
        docs, lambda batch: {"fingerprint": simhash(batch.column(text), size).view(np.int64)}, "fingerprint long", text, keep
    )


def _anchors(prints: DataFrame) -> DataFrame:
    """Every fingerprint at its anchors on either end: end, anchor, fingerprint, node, and whether it is at home."""
    ends = prints.withColumn("end", F.explode(F.array(F.lit(0), F.lit(1))))
    value = F.expr(f"IF(end = 0, fingerprint, shiftrightunsigned(fingerprint, {64 - ANCHOR_BITS})) & {2**ANCHOR_BITS - 1}L")
    ends = ends.withColumn("value", value)
    syndrome = " + ".join(  # the exclusive or of the places of all set bits
        f"{2**k} * (bit_count(value & {sum(1 << (p - 1) for p in range(1, ANCHOR_BITS + 1) if p >> k & 1)}L) & 1)"
        for k in range(5)
    )
    ends = ends.withColumn("syndrome", F.expr(syndrome).cast("int"))
    near = ends.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(ANCHOR_BITS)))).withColumn("j", F.expr("i ^ syndrome"))
    near = near.where("i < j OR i = 0")  # i = 0 leads to the home anchor
    bit = "IF({0} = 0, 0L, shiftleft(1L, {0} - 1))"
    return near.select(
        "end", F.expr(f"value ^ {bit.format('i')} ^ {bit.format('j')}").alias("anchor"), "fingerprint", "node", (F.col("i") == 0).alias("home")
    )


def near_pairs(prints: DataFrame) -> DataFrame:
    """Pairs of nodes (a, b) whose distinct fingerprints differ in at most ``MAX_BITS`` bits; a pair may repeat.

    A fingerprint stands at 32 places, which Spark's size estimate does not see: unasked, it would broadcast them all.
    """
    anchors = _anchors(prints)
    home = anchors.where("home").select("end", "anchor", F.col("fingerprint").alias("x"), F.col("node").alias("a"))
    near = anchors.select("end", "anchor", F.col("fingerprint").alias("y"), F.col("node").alias("b"))
    return home.join(near.hint("merge"), ["end", "anchor"]).where(f"x < y AND bit_count(x ^ y) <= {MAX_BITS}").select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest key among all documents it is linked to, directly or not.

    Documents with equal fingerprints are one node, so a text copied a million times makes no pairs.  A null or empty
    text has fingerprint zero and is linked like any other.  Rows that share a key are one document each with the same
    component if their texts agree.  A null key stays and never names a component unless no other key is reachable.
    """
    found = tables.stored(fingerprints(docs.select(key, text), text, keep=[key]), "fingerprints")
    nodes = tables.stored(found.groupBy("fingerprint").agg(F.min(key).alias("node")), "nodes")
    groups = connected_components(near_pairs(nodes.where("node IS NOT NULL")))
    nodes = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(nodes, "fingerprint").select(key, "fingerprint", "component_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document of its near-duplicate group."""
    found = near_duplicates(tables.read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
