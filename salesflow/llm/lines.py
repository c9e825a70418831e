"""Removal of lines that many documents share, by an index of line hashes in levelled sorted runs.

Every batch of documents adds one run: its line keys, hashed, counted and sorted.  When ``FANOUT`` runs of a level have
gathered, they are merged into one of the next level, so an index of n batches keeps about log n runs to join with.
All work is done by DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import tables

WHITE_SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 20
MIN_DOCS = 3
FANOUT = 4


def line_keys(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The place and the 128-bit hash of each line long enough to be judged: (key, place, h1, h2).

    Lines are compared without white space at either end and with A-Z as a-z.
    """
    lines = docs.select(key, F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= MIN_CHARS)
    lines = lines.withColumn("line", F.translate("line", UPPER, LOWER))
    return lines.select(key, "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


class LineIndex:
    """In how many documents each line occurs, and the largest key of these; grows batch by batch."""

    def __init__(self) -> None:
        self.runs: list[tuple[int, DataFrame]] = []

    def add(self, lines: DataFrame, key: str = "doc_id") -> None:
        """Add the lines of documents that no earlier batch held."""
        run = lines.where(F.col(key).isNotNull()).groupBy("h1", "h2").agg(
            F.count_distinct(key).alias("n_docs"), F.max(key).alias("last")
        )
        self._write(0, run)
        while len(full := [run for level, run in self.runs if level == self.runs[-1][0]]) >= FANOUT:
            level = self.runs[-1][0]
            self.runs = [x for x in self.runs if x[0] != level]
            self._write(level + 1, self._merged(full))

    def _write(self, level: int, run: DataFrame) -> None:
        self.runs.append((level, tables.stored(run.sortWithinPartitions("h1", "h2"), "line-run")))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionAll, runs).groupBy("h1", "h2").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last").alias("last")
        )

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """Lines that occur in at least ``min_docs`` documents, with the one document that keeps them: (h1, h2, last)."""
        return self._merged([run for _, run in self.runs]).where(F.col("n_docs") >= min_docs).select("h1", "h2", "last")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", batches: list[DataFrame] | None = None) -> DataFrame:
    """Take lines that occur in many documents out of all but the one with the largest key.

    Adds ``n_lines``, the lines before, and ``n_dropped``, and replaces the text by the remaining lines.  ``batches``
    may give the documents in parts that are indexed one by one.  A null or empty text is one empty line; a document
    without a key loses nothing and does not count; rows that share a key count once and lose the same places.
    """
    parts = [tables.stored(line_keys(part, key, text), "lines") for part in batches or [docs]]
    index = LineIndex()
    for part in parts:
        index.add(part, key)
    dropped = reduce(DataFrame.unionAll, parts).join(index.repeated(), ["h1", "h2"]).where(F.col(key) != F.col("last"))
    dropped = dropped.groupBy(F.col(key).alias("_key")).agg(F.collect_set("place").alias("_places"))
    lines = docs.withColumn(text, F.coalesce(text, F.lit(""))).join(dropped, F.col(key) == F.col("_key"), "left")
    lines = lines.withColumn("_lines", F.split(text, "\n")).withColumn("n_lines", F.size("_lines").cast("long"))
    rest = F.expr("transform(array_except(sequence(0, size(_lines) - 1), _places), i -> _lines[i])")
    return lines.select(
        *(c for c in docs.columns if c not in (text, "n_lines", "n_dropped")),
        F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n")).alias(text),
        "n_lines",
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, how many of them other documents keep, and the hash of the text that is left."""
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
