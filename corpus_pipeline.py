"""Prepare a document corpus for language-model training: five stages from raw documents to packed sequences.

Each stage reads what the one before it kept, written as Parquet in between, so a lost executor or a restarted job
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import benchmarks, lines, packing, quality, simhash, tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents with few words, much repetition, or text that the corpus's language model finds odd."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each widely shared line in one document only."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    kept = lines.drop_repeated_lines(whole)
    now = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*(now.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = simhash.near_duplicates(docs)
    return tables.without(docs, found.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or edited."""
    items = tables.read_table(spark, sf_dir, "benchmark")
    return tables.without(docs, benchmarks.benchmark_copies(docs, items).select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
