"""The command line lists the jobs and runs one into a new Parquet folder."""

from __future__ import annotations

import os
import tempfile

from opsight.__main__ import available_jobs, main


def test_lists_every_table_job():
    jobs = available_jobs()
    assert {"revenue_by_category", "shift_scorecard", "top_companies_per_year", "table_scan"} <= set(jobs)
    assert not any(name.endswith("_to") for name in jobs)


def test_runs_a_job_into_a_new_folder(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "revenue")
    assert main(["run", "revenue_by_category", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category", "total_revenue"]
    assert main(["run", "no_such_job", "--tables", data_root]) == 2
