"""The command-line runner and the fixed-interval runner."""

from __future__ import annotations

import os
import tempfile

from salesflow import cli


def test_cli_runs_a_job_and_saves_it(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="salesflow-cli-", dir="/tmp"), "daily")
    cli.main(["daily_counts", sf001, out, "--format", "parquet"])
    saved = spark.read.parquet(out)
    assert saved.columns == ["Sale_Date", "count"]
    assert saved.count() > 0
