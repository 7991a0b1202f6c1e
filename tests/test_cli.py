"""The command line lists jobs and runs one into a Parquet folder."""

import tempfile

from farebox.__main__ import available_jobs, main


def test_lists_only_table_returning_jobs():
    jobs = available_jobs()
    assert "monthly_zone_revenue" in jobs and "csv_scan" in jobs
    assert "land_all" not in jobs and "build_warehouse" not in jobs


def test_runs_a_job_to_parquet(spark, root_small):
    out = tempfile.mkdtemp(prefix="cli-") + "/seed"
    assert main(["check_seed_unique", root_small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["locationid", "row_count", "identical"]
