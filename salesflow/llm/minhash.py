"""Near-duplicate documents by the share of word shingles they have in common, with candidates from MinHash sketches.

Fast similarity sketching throws all shingles of a document into the places of its sketch, round after round, until every
place is filled; the smallest hash of the first round that reaches a place stays.  From the round that equals the sketch's
size on, each round fills one given place with all shingles, so even one shingle fills the whole sketch.  Two places agree
as often as the similarity of the sets.  Documents that agree on a whole band of places share a bucket, and links
within buckets are confirmed on the full sets.

A bucket may hold very many copies.  So all of it is compared first with its hub, the member that shares buckets with
most others, and then only members that are still apart from their hub's group are compared with members of other groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow.llm import tables
from salesflow.llm.components import connected_components
from salesflow.llm.textarrays import find_words, hash_words, mix, text_bytes, whole_windows, window_hashes

SHINGLE_WORDS = 3
#: Two documents are linked if their shared shingles make up this many percent of all their shingles.
MIN_PERCENT = 85
#: With 32 bands of 5 places, a pair at 85 percent is missed once in a hundred million times.
BANDS, BAND_PLACES = 32, 5

_EMPTY = np.uint64(2**64 - 1)
#: Sets the hashes of each throw, and of each band, apart.
_TURNS = np.arange(1, 2 * BANDS * BAND_PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's distinct shingles, ascending, in one array, and where each text's begin (one more than texts).

    Words end at white space and A-Z count as a-z.  A text with fewer words than a shingle has its whole sequence as one.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes = hash_words(data, words, lower=True)
    number = np.diff(words.first)
    found, rows = [], []
    for n in range(1, size + 1):
        whole = np.flatnonzero(whole_windows(words.rows, n))
        row = words.rows[whole]
        right = number[row] >= size if n == size else number[row] == n
        found.append(window_hashes(hashes, n)[whole[right]])
        rows.append(row[right])
    values, row = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(number) + 1))


def sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of hashes for each set, one for each place; the rows of empty sets are filled with one value."""
    places = BANDS * BAND_PLACES
    number = np.diff(first)
    found = np.full(len(number) * places, _EMPTY)
    start = np.repeat(np.arange(len(number)) * places, number)
    for turn in range(2 * places):
        if not len(values):
            break
        hashes = mix(values + _TURNS[turn])
        if turn < places:
            place = start + (((hashes & np.uint64(2**32 - 1)) * np.uint64(places)) >> np.uint64(32)).astype(np.int64)
        else:
            place = start + turn - places
        free = np.flatnonzero(found[place] == _EMPTY)
        np.minimum.at(found, place[free], hashes[free])
        filled = (found.reshape(-1, places) != _EMPTY).all(axis=1)
        rest = ~filled[start // places]
        if not rest.all():
            values, start = values[rest], start[rest]
    return found.reshape(-1, places)


def bucket_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    bands = sketch.reshape(len(sketch), BANDS, BAND_PLACES)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for k in range(BAND_PLACES):
        keys = mix(keys + bands[:, :, k])
    return mix(keys + _TURNS[:BANDS])


def _summary(column: pa.Array) -> dict:
    values, first = shingle_sets(column)
    number = np.diff(first)
    starts = first[:-1][number > 0]
    names = np.zeros((2, len(number)), np.uint64)
    for name, seed in zip(names, (1, 2), strict=True):
        name[number > 0] = np.add.reduceat(mix(values + np.uint64(seed)), starts) if len(starts) else 0
    keys = bucket_keys(sketches(values, first)).view(np.int64)
    offsets = np.arange(len(number) + 1, dtype=np.int32) * BANDS
    return {"n_shingles": number, "x": names[0].view(np.int64), "y": names[1].view(np.int64), "buckets": pa.ListArray.from_arrays(offsets, keys.ravel())}


def _full_sets(column: pa.Array) -> dict:
    values, first = shingle_sets(column)
    return {"shingles": pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))}


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the shingles that both have counted (shared), and those that only a has (own)."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("t")), "b")
    return both.select("a", "b", F.size("s").alias("n_a"), F.size("t").alias("n_b"), F.array_except("s", "t").alias("own")).withColumn("shared", F.expr("n_a - size(own)"))


#: Linked sets of n and m shingles have at least this many in common.
_NEEDED = f"CAST(ceil({MIN_PERCENT} * ({{0}} + {{1}}) / {100 + MIN_PERCENT}) AS INT)"


def _linked(compared: DataFrame) -> DataFrame:
    return compared.where("shared >= " + _NEEDED.format("n_a", "n_b")).select("a", "b")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of members of one hub that may be linked although their groups, of which one isn't the hub's, are apart.

    ``members`` holds hub, node, n, shared with the hub, own shingles that the hub lacks, group, and the hub's group.  What
    two members have in common is at most what either shares with the hub, plus common shingles that the hub lacks.  If the
    first doesn't suffice, the two must have some of the latter in common, and one of them is among the rarest of either.
    So even thousands of edited copies give few pairs.
    """
    least = members.groupBy("hub").agg(F.min("n").alias("least"))
    apart = members.where("group <> hub_group").join(least, "hub")
    apart = apart.withColumn("need", F.expr(_NEEDED.format("n", f"greatest(least, {MIN_PERCENT} * n / 100)") + " - shared"))
    differ = "group <> group_2 AND (group_2 = hub_group OR node < node_2)"
    others = members.select("hub", *(F.col(c).alias(f"{c}_2") for c in ("node", "group", "n", "shared")))
    by_hub = apart.where("need <= 0").join(others, "hub").where(differ + " AND least(shared, shared_2) >= " + _NEEDED.format("n", "n_2"))

    own = members.select("hub", F.col("node").alias("node_2"), F.col("group").alias("group_2"), F.explode("own").alias("shingle"))
    held = own.groupBy("hub", "shingle").agg(F.count("*").alias("held"))
    rare = apart.withColumn("rare", F.expr("size(own) - greatest(need, 1) + 1")).select("hub", "hub_group", "node", "group", "rare", F.explode("own").alias("shingle"))
    rank = F.row_number().over(Window.partitionBy("hub", "node").orderBy("held", "shingle"))
    rare = rare.join(held, ["hub", "shingle"]).withColumn("rank", rank).where("rank <= rare AND held > 1")
    by_shingle = tables.stored(rare.drop("rank", "rare", "held"), "rare-shingles").join(own, ["hub", "shingle"]).where(differ)
    pairs = by_hub.select("node", "node_2").unionAll(by_shingle.select("node", "node_2"))
    return pairs.select(F.col("node").alias("a"), F.col("node_2").alias("b")).distinct()


def _groups(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The connected groups of documents with different sets: (node, component), for nodes with links only."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = tables.stored(members.join(sizes, "bucket"), "members")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("hub"))
    pairs = members.join(hubs, "bucket").select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a <> b").distinct()
    used = docs.join(members.select("node").distinct(), "node", "left_semi")
    sets = tables.stored(tables.annotated(used, lambda batch: _full_sets(batch.column("text")), "shingles array<long>", keep=["node"]), "sets")
    compared = tables.stored(_compared(pairs, sets), "compared")
    groups = tables.stored(connected_components(_linked(compared)), "groups")

    own, hub = (groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in "ab")
    members = compared.join(own, "a", "left").join(hub, "b", "left").select(
        F.col("b").alias("hub"), F.col("a").alias("node"), F.col("n_a").alias("n"), "shared", "own",
        F.coalesce("a_group", "a").alias("group"), F.coalesce("b_group", "b").alias("hub_group"),
    )
    pairs = tables.stored(_candidates(tables.stored(members, "members")), "candidates")
    return connected_components(_linked(_compared(pairs, sets)).unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of distinct shingles, the smallest key it is linked to, directly or not, and whether it stays.

    Documents with equal sets are compared once, as the one with the smallest key.  A null text, or one without words, has
    no shingles and no links.  Rows that share a key are one document: a link of one is a link of all that have its set.
    A document without a key is linked to those with an equal set only, and stays if none of these has a key.
    """
    docs = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    schema = "n_shingles long, x long, y long, buckets array<long>"
    found = tables.stored(tables.annotated(docs, lambda batch: _summary(batch.column("text")), schema, keep=["node"]), "sketches")
    nodes = found.where("n_shingles > 0").groupBy("x", "y").agg(F.min("node").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    nodes = tables.stored(nodes, "nodes")
    groups = _groups(nodes.where("node IS NOT NULL"), docs)
    named = nodes.select("x", "y", "node").join(groups, "node", "left").select("x", "y", F.coalesce("component", "node").alias("component_id"))
    found = found.select(F.col("node").alias(key), "n_shingles", "x", "y").join(named, ["x", "y"], "left")
    found = found.withColumn("component_id", F.coalesce("component_id", key))
    return found.select(key, "n_shingles", "component_id", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stays when one of each group is kept."""
    return near_duplicates(tables.read_table(spark, folder, "documents"))
