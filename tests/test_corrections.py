"""Corrections of a second delivery: pairs of lines against all permutations, daily totals against a full recount."""

from __future__ import annotations

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from result_compare import assert_same_rows

from salesflow.operators.pairing import cheapest_pairs, pair_lines
from salesflow.plans import corrections


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_totals_equal_a_full_recount(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(corrections.restate_daily_sales(spark, root), corrections.RESTATE_DAILY_SALES_SQL, root, ())


def test_cheapest_pairs_against_all_permutations():
    draw = random.Random(4)
    for _ in range(400):
        n = draw.randint(1, 5)
        costs = [[draw.randint(0, 9) for _ in range(draw.randint(n, 6) if i == 0 else 0)] for i in range(n)]
        costs = [[draw.randint(0, 9) for _ in costs[0]] for _ in costs]
        taken = cheapest_pairs(costs)
        assert len(set(taken)) == n
        least = min(sum(costs[i][j] for i, j in enumerate(p)) for p in permutations(range(len(costs[0])), n))
        assert sum(costs[i][j] for i, j in enumerate(taken)) == least


def test_lines_are_paired_by_least_difference(spark):
    """Made-up lines: repeated ones, NULL against empty text, and a pair that only the cheapest total finds."""
    schema = "k string, a long, b string, c long"
    old = [("x", 1, "p", 1), ("x", 1, "p", 1), ("x", 2, "q", 2), ("y", 1, None, None), ("y", 5, "r", 5), ("z", None, "gone", 9)]
    new = [("x", 1, "p", 1), ("x", 1, "p", 3), ("x", 2, "q", 7), ("y", 1, "", None), ("y", 5, "r", 5), ("w", 2**60 + 1, "came", 0)]
    found = pair_lines(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], "a")
    assert sorted((r.k, r.status, tuple(r.changed), r.old_a, r.new_a) for r in found.collect()) == [
        ("w", "added", (), None, 2**60 + 1), ("x", "corrected", ("c",), 1, 1), ("x", "corrected", ("c",), 2, 2), ("x", "same", (), 1, 1),
        ("y", "corrected", ("b",), 1, 1), ("y", "same", (), 5, 5), ("z", "removed", (), None, None),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_line_of_rewritten_files_is_accounted_for(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = corrections.delivery_corrections(spark, root).groupBy("status").agg(F.count("*").alias("n")).collect()
    n = {r.status: r.n for r in found}
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    paths = table("landed_files").alias("a").join(table("later_files").alias("b"), "path").where("a.modified <> b.modified").select(F.col("path").alias("file_path"))
    old, new = (table(t).join(paths, "file_path", "left_semi") for t in ("sale_records", "later_records"))
    assert n["same"] + n["corrected"] + n["removed"] == old.count()
    assert n["same"] + n["corrected"] + n["added"] == new.count()
    columns = old.columns
    assert n["same"] == old.count() - old.exceptAll(new.select(*columns)).count()


def test_lines_of_many_keys_are_paired_without_a_call_for_each(spark, capsys):
    lines = spark.range(5).selectExpr("string(id) AS k", "id AS a")
    pair_lines(lines, lines.selectExpr("k", "a + 1 AS a"), ["k"], "a").explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroups" not in plan and "EvalPython" in plan
