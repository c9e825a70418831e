"""How far the sources of each language differ in the terms they use, for an audit of a corpus.

Terms are compared by smoothed shares.  Two sources share most of their counts, so the sum over all terms is taken over
pairs of counts instead: a source stores one bitmap of terms for each count it has, and the bits that two bitmaps have in
common say how many terms have this pair of counts.  Terms that a source lacks have no bitmap; their number follows from
the rest.  Terms of similar frequency share a machine word, so a source has few bitmaps for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow.llm import tables
from salesflow.llm.textarrays import LOWER, byte_set, find_words, hash_words, slices, text_bytes

MIN_DOCS = 30
TOP_TERMS = 50
#: Shares are whole numbers of this size plus one; each count is raised by ``SMOOTHING`` first.
SCALE = 1_000_000_000
SMOOTHING = 5

#: Terms consist of ASCII letters and of all characters beyond ASCII.
LETTERS = byte_set(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, LETTERS)
        if not len(words.rows):
            continue
        _, at, term = np.unique(hash_words(data, words, lower=True), return_index=True, return_inverse=True)
        pairs = pa.table({"lang": batch.column("lang"), "source": batch.column("source"), "row": np.arange(batch.num_rows)})
        groups = pairs.group_by(["lang", "source"]).aggregate([("row", "min"), ("row", "list")])
        group = np.empty(batch.num_rows, np.int64)
        lists = groups.column("row_list").combine_chunks()
        group[lists.flatten().to_numpy()] = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        n = len(at)
        in_rows = np.unique(words.rows * n + term)  # each document's distinct terms
        keys, counts = np.unique(group[words.rows] * n + term, return_counts=True)
        docs = np.unique(group[in_rows // n] * n + in_rows % n, return_counts=True)[1]
        lowered = LOWER[data].tobytes()
        terms = pa.array([lowered[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)], pa.binary())
        row = groups.column("row_min").to_numpy()[keys // n]
        yield pa.record_batch(
            [batch.column("lang").take(row), batch.column("source").take(row), terms.cast(pa.string()).take(keys % n), counts, docs],
            names=["lang", "source", "term", "n", "n_docs"],
        )


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each source of each language uses a term, and in how many documents: (lang, source, term, n, n_docs)."""
    found = docs.select("lang", "source", "text").mapInArrow(_count_terms, "lang string, source string, term string, n long, n_docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(count: str, total: str) -> str:
    """SQL for the smoothed share of a count among all kept terms, exact for totals of any size."""
    raised = f"CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {SCALE}"
    return f"1 + {raised} div CAST(nullif({total} + {SMOOTHING} * n_terms, 0) AS DECIMAL(20, 0))"


def _pair_sums(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed share differences of every two sources of a language: (lang, source, item, value), either way round.

    ``levels`` holds a source's bitmaps (lang, source, p, chunk, bits), ``groups`` each source with its share ``p0`` of
    absent terms and the language's ``n_terms``.
    """
    one = levels.join(groups, ["lang", "source"])
    a, b = (one.select("lang", "chunk", *(F.col(c).alias(f"{c}_{x}") for c in ("source", "p", "p0", "bits"))) for x in "ab")
    cells = a.join(b, ["lang", "chunk"]).where("source_a < source_b AND (bits_a & bits_b) <> 0")
    both = "bit_count(bits_a & bits_b) * (abs(p_a - p_b) - abs(p_a - p0_b) - abs(p0_a - p_b) + abs(p0_a - p0_b))"
    cells = cells.groupBy("lang", "source_a", "source_b").agg(F.sum(F.expr(both)).alias("value"))

    sizes = one.groupBy("lang", "source", "p", "p0").agg(F.sum(F.expr("bit_count(bits)")).alias("n"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("p0_other"))
    alone = sizes.join(others, "lang").where("source <> other").select(
        "lang", F.least("source", "other").alias("source_a"), F.greatest("source", "other").alias("source_b"),
        F.expr("n * (abs(p - p0_other) - abs(p0 - p0_other))").alias("value"),
    )
    absent = groups.join(others, "lang").where("source < other").select(
        "lang", F.col("source").alias("source_a"), F.col("other").alias("source_b"),
        F.expr("coalesce(n_terms * abs(p0 - p0_other), 0)").alias("value"),
    )
    found = cells.unionAll(alone).unionAll(absent).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
                   F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))
    return found.select("lang", "value", F.inline(ways)).select("lang", "source", "item", "value")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far apart the sources of each language are, and the terms each source overuses.

    Takes ``lang``, ``source`` and ``text``; other columns don't matter, and null counts as empty text.  A language keeps
    the terms found in at least ``min_docs`` of its documents (a repeated row is a document of its own).  Part ``pair``
    ranks a source's differences from every other source of its language; part ``term`` ranks the ``top`` terms whose
    share in the source exceeds that in the language most.  Equal values are ranked by item.  A source without terms, and
    a language without kept terms, still has its pairs; an empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = tables.stored(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    kept = kept.repartitionByRange("lang", "n_lang", "term").sortWithinPartitions("lang", "n_lang", "term")
    kept = tables.stored(kept.select("lang", "term", "n_lang", F.monotonically_increasing_id().alias("id")), "terms")
    used = tables.stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "n_lang", "id"), "term-levels")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("total_lang"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = tables.stored(groups.fillna(0, ["total", "n_terms", "total_lang"]).withColumn("p0", F.expr(_share("0", "total"))), "sources")

    levels = used.groupBy("lang", "source", "n", F.expr("id div 64").alias("chunk")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(id % 64 AS INT))")).alias("bits")
    )
    levels = levels.join(groups.drop("p0"), ["lang", "source"]).select("lang", "source", F.expr(_share("n", "total")).alias("p"), "chunk", "bits")
    pairs = _pair_sums(tables.stored(levels, "levels"), groups)

    terms = used.join(groups, ["lang", "source"]).withColumn("value", F.expr(f"({_share('n', 'total')}) - ({_share('n_lang', 'total_lang')})"))
    terms = terms.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = "lang", "source", "part", "item", "value", "rank"
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns).unionAll(
        terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top).select(*columns)
    )


def corpus_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the documents, and the terms that set each source apart."""
    return source_divergence(tables.read_table(spark, folder, "documents"))
