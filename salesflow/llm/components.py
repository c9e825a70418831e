"""Connected components of a graph whose edges no single machine need hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list (a, b) can reach: (node, component).

    Alternates two rewrites until nothing changes: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows.  Each round is written out, so a lost executor repeats one round at most.  Neighbours
    are never gathered into one row, and nodes without an edge do not appear.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = edges.agg(*state).first()
    while before[0]:
        least = _both_ways(edges).groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _both_ways(edges).where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.where("a <> b").distinct(), "edges")
        after = edges.agg(*state).first()
        if after == before:
            break
        before = after
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").unionAll(
        edges.select("b", "b").distinct()
    )
