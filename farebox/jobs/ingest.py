"""Jobs that land trip files into the lake and rebuild the warehouse.

Outputs go to a new folder under the session's checkpoint root unless a folder is
given, so reruns never see each other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import file_period
from ..operators.loads import current_rows
from ..plans.build import store
from ..session import tables_root, work_dir
from ..sources import backfill as backfill_io
from ..sources import declared, lineage, manifest
from ..sources import lake as lake_io
from ..sources import warehouse as wh_io
from ..sources.tables import Tables

SERVICES = ("yellow", "green", "fhv")


def land_all(spark: SparkSession, root: str, lake_root: str) -> str:
    """Land every file of the three services into ``lake_root``; returns the folder."""
    t = Tables(spark, root)
    for s in SERVICES:
        lake_io.land_service(t.trips(s), t.landed, s, lake_root)
    return lake_root


def lake_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per lake partition of the three services, read back from the lake."""
    parts = [lake_io.partition_summary(lake_io.read_service(spark, lake_root, s))
             for s in SERVICES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ingest_files_to_lake(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land each file's latest load of all three services into the partitioned lake;
    returns one row per written partition, read back from the lake."""
    lake_root = lake_root or work_dir(spark, "lake")
    land_all(spark, root, lake_root)
    return lake_summary(spark, lake_root)


def backfill_lake(spark: SparkSession, root: str, lake_root: str | None = None,
                  first_month: str = "2019-01", last_month: str = "2021-07") -> DataFrame:
    """Backfill 2019-01..2021-07 for all services; returns the per-file report.

    Deliver the report, then call ``sources.backfill.raise_on_gaps`` on it, as the command
    line does: a missing file fails the run that asked for the backfill.
    """
    lake_root = lake_root or work_dir(spark, "lake")
    return backfill_io.run_backfill(Tables(spark, root), lake_root, first_month, last_month)


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """The backfill's per-file report (loaded or missing) without landing anything."""
    return backfill_io.backfill_report(Tables(spark, root), "2019-01", "2021-07")


def reload_month(spark: SparkSession, root: str, service: str = "yellow",
                 period: str = "2019-06", lake_root: str | None = None) -> DataFrame:
    """Land the lake, then replay one service-month's landing attempts; returns the
    month's final partition."""
    lake_root = lake_root or land_all(spark, root, work_dir(spark, "lake"))
    t = Tables(spark, root)
    part = t.trips(service).where(file_period("source_file") == period)
    if not part.isEmpty():  # a month that never landed has no folder and no rows
        part = spark.read.parquet(lake_io.reload_file(
            spark, t.trips(service), t.landed, service, period, lake_root))
    has_vendor = "VendorID" in part.columns
    return part.select(
        "source_file", "load_id",
        F.col(wh_io.PICKUP[service]).alias("pickup_datetime"),
        F.col(wh_io.DROPOFF[service]).alias("dropoff_datetime"),
        (F.col("VendorID") if has_vendor else F.lit(None)).cast("bigint").alias("VendorID"),
        (F.col("total_amount") if has_vendor else F.lit(None)).cast("double").alias("total_amount"))


def build_warehouse(spark: SparkSession, root: str, lake_root: str | None = None,
                    wh_root: str | None = None) -> str:
    """Land the lake (unless given) and rebuild the three warehouse tables; returns the folder."""
    lake_root = lake_root or land_all(spark, root, work_dir(spark, "lake"))
    wh_root = wh_root or work_dir(spark, "warehouse")
    for s in SERVICES:
        wh_io.write_warehouse(spark, lake_root, s, wh_root)
    return wh_root


def lake_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Land the lake and rebuild the three day-partitioned warehouse tables; returns
    rows and distinct vendors per service and pickup day, read back."""
    wh_root = build_warehouse(spark, root)
    parts = [wh_io.day_summary(wh_io.read_warehouse(spark, wh_root, s), s) for s in SERVICES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def warehouse_day_range_scan(spark: SparkSession, root: str, service: str = "yellow",
                             first_day: str = "2020-02-28", last_day: str = "2020-03-01",
                             wh_root: str | None = None) -> DataFrame:
    """One service's warehouse rows for an inclusive range of pickup days."""
    wh_root = wh_root or build_warehouse(spark, root)
    return wh_io.day_range(spark, wh_root, service, first_day, last_day)


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and load: service, publisher and ingest times, row count."""
    t = Tables(spark, root)
    rows = None
    for s in SERVICES:
        r = t.trips(s).select("source_file", "load_id")
        rows = r if rows is None else rows.unionByName(r)
    return lineage.lineage_summary(rows, t.landed)


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Current yellow rows under the declared 17-column trip schema, with column
    descriptions; fails naming any required column that holds NULL."""
    t = Tables(spark, root)
    decl = declared.load_declaration("yellow_trips_declared")
    out = declared.conform(current_rows(t.yellow, t.landed), decl)
    return declared.require(out, decl)


def lake_month_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Store the pickup months that every landed file and load covers; returns the table."""
    t = Tables(spark, root)
    trips = [t.trips(s).select("source_file", "load_id",
                               F.col(wh_io.PICKUP[s]).alias("pickup_datetime")) for s in SERVICES]
    months = manifest.month_manifest(trips[0].unionByName(trips[1]).unionByName(trips[2]), t.landed)
    return store(months, f"{tables_root(spark)}/month_manifest")
