"""Small hand-built cases: reloads, empty outcomes, and exact values."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox import __main__ as cli
from farebox.functions.expressions import exact_difference, seconds_between
from farebox.jobs import ingest, raw_checks
from farebox.operators.loads import current_rows
from farebox.plans.reports import zone_revenue_rank
from farebox.session import work_dir
from farebox.sources import csv_lines
from farebox.sources.backfill import run_backfill
from farebox.sources.tables import Tables


def test_a_newer_load_is_seen_in_the_same_session(spark):
    folder = work_dir(spark, "reload")
    landed = spark.createDataFrame([(1, datetime(2020, 1, 1)), (2, datetime(2020, 1, 2))],
                                   "load_id long, landed_at timestamp")

    def land(load_id, n):
        spark.createDataFrame([("a.csv", load_id)] * n, "source_file string, load_id long") \
            .write.mode("append").parquet(folder + "/trips")

    def loads():
        rows = current_rows(spark.read.parquet(folder + "/trips"), landed).collect()
        return [r.load_id for r in rows]

    land(1, 2)
    assert loads() == [1, 1]
    land(2, 3)
    assert loads() == [2, 2, 2]


def test_month_that_never_landed_has_no_rows(spark, root_small):
    assert ingest.reload_month(spark, root_small, "fhv", "2021-05").count() == 0


def test_backfill_lands_only_its_window(spark, root_small):
    lake = work_dir(spark, "window")
    report = run_backfill(Tables(spark, root_small), lake, "2020-02", "2020-03")
    assert {r.period for r in report.collect()} == {"2020-02", "2020-03"}
    months = spark.read.parquet(f"{lake}/taxitype=green").select("year", "month").distinct()
    assert {tuple(r) for r in months.collect()} == {(2020, 2), (2020, 3)}


def test_quarantine_without_bad_rows(spark, root_small, monkeypatch):
    real = raw_checks.rc.classify_trips
    monkeypatch.setattr(raw_checks.rc, "classify_trips",
                        lambda *a: real(*a).where(F.col("reason") == "accepted"))
    rows = raw_checks.validate_and_quarantine_trips(spark, root_small).collect()
    assert {r.reason for r in rows} == {"accepted"} and len(rows) == 2


def test_share_of_a_month_that_sums_to_zero_is_null(spark):
    mart = spark.createDataFrame(
        [("a", datetime(2020, 1, 1), "green", Decimal(5)), ("b", datetime(2020, 1, 1), "green", Decimal(-5))],
        "revenue_zone string, revenue_month timestamp_ntz, service_type string, "
        "monthly_revenue_total_amount decimal(38,9)")
    assert [r.revenue_share for r in zone_revenue_rank(mart).collect()] == [None, None]


def test_durations_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2020-03-08 01:30:00' AS a, "
                        "timestamp_ntz'2020-03-08 02:30:00' AS b, timestamp_ntz'2020-03-07 00:00:01' AS c")
        got = row.select(seconds_between("a", "b"), seconds_between("a", "c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (3600, -91799)


def test_ninth_decimal_survives_a_difference(spark):
    row = spark.sql("SELECT CAST('0.000000003' AS decimal(38,9)) a, CAST('0.000000001' AS decimal(38,9)) b")
    assert row.select(exact_difference("a", "b")).first()[0] == Decimal("0.000000002")


@pytest.fixture(scope="module")
def lines(spark):
    """A made-up file with carriage returns and one that holds only its header."""
    rows = [("a", 1, "n,t"), ("a", 2, "1,x\r"), ("a", 3, "2\r,x"), ("a", 4, "1,x\r\r"), ("b", 1, "n,t\r")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_one_trailing_carriage_return_is_ignored(lines):
    rows = csv_lines.scan_records(lines, [("n", "bigint"), ("t", "string")]).orderBy("line_no").collect()
    assert [(r.line_no, r.n, r.t) for r in rows] == [(2, 1, "x"), (4, 1, "x\r")]


def test_header_only_file_has_string_columns(lines):
    rows = csv_lines.sampled_schema(lines).where("file_name = 'b'").orderBy("position").collect()
    assert [(r.position, r.column_name, r.inferred_type) for r in rows] == [
        (1, "n", "string"), (2, "t", "string")]


def test_command_line_writes_the_report_and_fails(spark, root_small):
    for job in ("backfill_lake", "quality_report"):
        out = work_dir(spark, "report") + "/" + job
        assert cli.main([job, root_small, "--out", out]) == 1
        assert spark.read.parquet(out).count() > 0
