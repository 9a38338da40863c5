"""The command line finds the jobs and passes parameters."""

from __future__ import annotations

import tempfile

from perrong.cli import jobs, main


def test_runs_a_job_with_parameters(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/page"
    df = main(
        ["current_board", "--root", sf0001, "--param", "page=2", "--param", "per_page=5",
         "--out", out],
        spark,
    )
    positions = sorted(r.position for r in spark.read.parquet(out).collect())
    assert positions == [6, 7, 8, 9, 10] and df.count() == 5
