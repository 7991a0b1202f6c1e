"""Landing, warehouse, lineage and declared-schema jobs: reference SQL, real round
trips through written folders, and failure behaviour."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.jobs import ingest as jobs
from farebox.sources import backfill, declared, ingest_sql as sql, lake, lineage, warehouse
from farebox.sources.tables import Tables

from .conftest import assert_same


def test_ingest_matches_reference_sql(spark, root_small):
    assert_same(jobs.ingest_files_to_lake(spark, root_small), sql.INGEST_FILES_TO_LAKE_SQL,
                root_small)


def test_lake_to_warehouse_matches_reference_sql(spark, root_small):
    assert_same(jobs.lake_to_warehouse(spark, root_small), sql.LAKE_TO_WAREHOUSE_SQL, root_small)


def test_reload_month_matches_reference_sql(spark, root_small):
    assert_same(jobs.reload_month(spark, root_small), sql.RELOAD_MONTH_SQL, root_small)


def test_day_range_scan_matches_reference_sql_and_prunes(spark, root_small):
    df = jobs.warehouse_day_range_scan(spark, root_small)
    assert_same(df, sql.WAREHOUSE_DAY_RANGE_SCAN_SQL, root_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan


def test_file_lineage_matches_reference_sql(spark, root_small):
    assert_same(jobs.file_lineage(spark, root_small), sql.FILE_LINEAGE_SQL, root_small)


def test_conform_matches_reference_sql(spark, root_small):
    df = jobs.conform_to_schema(spark, root_small)
    assert_same(df, sql.CONFORM_TO_SCHEMA_SQL, root_small)
    assert df.columns[3] == "Passenger_count" and df.columns[7] == "RateCodeID"
    assert df.schema["Trip_distance"].metadata["comment"] == "The elapsed trip distance in miles."


@pytest.mark.parametrize("name,query", [
    ("ingest_files_to_lake", sql.INGEST_FILES_TO_LAKE_SQL),
    ("file_lineage", sql.FILE_LINEAGE_SQL),
    ("conform_to_schema", sql.CONFORM_TO_SCHEMA_SQL)])
def test_odd_rows(spark, root_odd, name, query):
    assert_same(getattr(jobs, name)(spark, root_odd), query, root_odd)


def test_reload_is_idempotent_and_leaves_other_months(spark, root_small):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    jobs.land_all(spark, root_small, lake_root)
    before = {tuple(r) for r in jobs.lake_summary(spark, lake_root).collect()}
    once = sorted(tuple(r) for r in jobs.reload_month(spark, root_small, lake_root=lake_root)
                  .collect())
    twice = sorted(tuple(r) for r in jobs.reload_month(spark, root_small, lake_root=lake_root)
                   .collect())
    after = {tuple(r) for r in jobs.lake_summary(spark, lake_root).collect()}
    assert once == twice
    assert before == after
    assert len({r[1] for r in once}) == 1


def test_reload_after_partial_load_replaces_partition(spark, root_small):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    t = Tables(spark, root_small)
    partial = (t.landed.where((F.col("file_name") == "yellow_tripdata_2019-06.csv.gz")
                              & (F.col("status") == "partial")).select("load_id").first())
    stopped = t.yellow.where(F.col("load_id") == partial.load_id)
    lake.write_lake(lake.with_file_partitions(lake.typed(stopped, "yellow")), lake_root)
    path = lake.reload_file(spark, t.yellow, t.landed, "yellow", "2019-06", lake_root)
    loads = {r.load_id for r in spark.read.parquet(path).select("load_id").distinct().collect()}
    assert partial.load_id not in loads and len(loads) == 1


def test_backfill_reports_first_and_then_fails_naming_missing_files(spark, root_small):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    report = jobs.backfill_lake(spark, root_small, lake_root=lake_root)
    assert_same(report, sql.BACKFILL_REPORT_SQL, root_small)
    missing = report.where(F.col("status") == "missing").collect()
    with pytest.raises(backfill.BackfillGapError) as err:
        backfill.raise_on_gaps(report)
    assert missing and all(r.file_name in str(err.value) for r in missing)
    assert all(r.row_count == 0 and r.load_id is None for r in missing)
    assert jobs.lake_summary(spark, lake_root).count() > 0


def test_required_column_fails_naming_it(spark):
    decl = [declared.DeclaredColumn("a", "INTEGER", True, "id"),
            declared.DeclaredColumn("B", "STRING", False, "text")]
    df = spark.createDataFrame([(1, "x"), (None, "y")], "A long, b string")
    with pytest.raises(declared.RequiredColumnError, match="a"):
        declared.require(declared.conform(df, decl), decl)


def test_lineage_fails_on_missing_ingest_time(spark):
    rows = spark.createDataFrame([("yellow_tripdata_2019-01.csv.gz", 99)],
                                 "source_file string, load_id long")
    landed = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2))],
                                   "load_id long, file_modified_at timestamp, landed_at timestamp")
    with pytest.raises(Exception, match="landed_at"):
        lineage.lineage_summary(rows, landed).collect()


def test_lake_file_lineage_adds_file_columns(spark, root_small):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    jobs.land_all(spark, root_small, lake_root)
    rows = lineage.lake_file_lineage(lake.read_service(spark, lake_root, "green"),
                                     dt.datetime(2021, 8, 3))
    r = rows.select("lake_file_path", "lake_file_name", "lake_file_modified_at",
                    "ingested_at").first()
    assert r.lake_file_path.endswith(".parquet") and "taxitype=green" in r.lake_file_path
    assert r.lake_file_modified_at is not None


def test_read_drifting_months(spark):
    root = tempfile.mkdtemp(prefix="drift-")
    for month, arr in ((1, pa.array([None, None], pa.null())),
                       (2, pa.array([1, 2], pa.int64())),
                       (3, pa.array([1.5, None], pa.float64()))):
        d = os.path.join(root, f"year=2019/month={month}")
        os.makedirs(d)
        pq.write_table(pa.table({"x": arr, "k": pa.array([month, month], pa.int64())}),
                       os.path.join(d, "part-0.parquet"))
    df = lake.read_drifting(spark, root)
    assert dict(df.dtypes)["x"] == "double"
    got = sorted(((r.month, r.x) for r in df.collect()),
                 key=lambda p: (p[0], p[1] is not None, p[1] or 0.0))
    assert got == [(1, None), (1, None), (2, 1.0), (2, 2.0), (3, None), (3, 1.5)]


def test_warehouse_files_sorted_by_vendor(spark, root_small):
    wh_root = jobs.build_warehouse(spark, root_small)
    wh = warehouse.read_warehouse(spark, wh_root, "yellow")
    per_file = (wh.select(F.input_file_name().alias("f"), "VendorID",
                          F.monotonically_increasing_id().alias("i")).collect())
    by_file = {}
    for r in per_file:
        by_file.setdefault(r.f, []).append((r.i, r.VendorID))
    for rows in by_file.values():
        vendors = [v for _, v in sorted(rows)]
        non_null = [v for v in vendors if v is not None]
        assert non_null == sorted(non_null)
    assert "ehail_fee" not in warehouse.read_warehouse(spark, wh_root, "green").columns


def test_backfill_report_matches_reference_sql(spark, root_small):
    assert_same(jobs.backfill_report(spark, root_small), sql.BACKFILL_REPORT_SQL, root_small)


def test_lineage_fails_on_missing_source_file(spark):
    rows = spark.createDataFrame([(None, 1)], "source_file string, load_id long")
    landed = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2))],
                                   "load_id long, file_modified_at timestamp, landed_at timestamp")
    with pytest.raises(Exception, match="source_file"):
        lineage.lineage_summary(rows, landed).collect()
