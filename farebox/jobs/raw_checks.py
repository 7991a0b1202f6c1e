"""Jobs for checks on raw and staged trips and for the for-hire feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import raw_checks as rc
from ..plans import staging
from ..session import checkpoint_root, work_dir
from ..sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """(vendor, pickup) keys repeated within a service before deduplication."""
    t = Tables(spark, root)
    return _union([rc.duplicate_keys(rc.current_by_service(t, s), s)
                   for s in rc.SERVICES_WITH_STAGING])


def cross_service_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids staged by both green and yellow."""
    t = Tables(spark, root)
    return rc.cross_service_collisions(staging.stage_green(t), staging.stage_yellow(t))


def stray_pickup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and month."""
    t = Tables(spark, root)
    return _union([rc.stray_pickups(rc.current_by_service(t, s), s) for s in rc.ALL_SERVICES])


def reconcile_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per green or yellow file from landing through lake to staging."""
    t = Tables(spark, root)
    return _union([rc.reconcile_files(t.trips(s.name), t.landed, s)
                   for s in rc.SERVICES_WITH_STAGING])


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips with non-positive duration or above 100 mph."""
    return rc.speed_outliers(staging.staged_both(Tables(spark, root)))


def fare_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips whose total differs from their charges by more than a cent."""
    return rc.fare_inconsistencies(staging.staged_both(Tables(spark, root)))


def fhv_base_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Monthly for-hire trips per dispatching base."""
    t = Tables(spark, root)
    return rc.fhv_base_monthly(rc.current_by_service(t, rc.FHV))


def fhv_borough_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Monthly for-hire pickups per pickup borough."""
    t = Tables(spark, root)
    return rc.fhv_borough_pickups(rc.current_by_service(t, rc.FHV), t.zones)


def stratified_trip_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of staged trips."""
    return rc.stratified_sample(staging.staged_both(Tables(spark, root)), fraction, seed)


def validate_and_quarantine_trips(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Split current green and yellow rows into accepted rows and a quarantine.

    Accepted rows and quarantined rows (with their reason) are written as separate
    Parquet tables under ``out_dir`` (a new folder under the checkpoint root when not
    given); the result counts the written rows per service and reason.
    """
    checkpoint_root(spark)
    t = Tables(spark, root)
    out = out_dir or work_dir(spark, "quarantine")
    counts = []
    for spec in rc.SERVICES_WITH_STAGING:
        classified = rc.classify_trips(rc.current_by_service(t, spec), t.zones, spec)
        accepted_path = f"{out}/accepted/{spec.name}"
        quarantine_path = f"{out}/quarantine/{spec.name}"
        (classified.where(F.col("reason") == "accepted").drop("reason", "taxitype")
         .write.mode("overwrite").parquet(accepted_path))
        (classified.where(F.col("reason") != "accepted").drop("taxitype")
         .write.mode("overwrite").partitionBy("reason").parquet(quarantine_path))
        accepted = spark.read.parquet(accepted_path).select(F.lit("accepted").alias("reason"))
        # The schema is given because a run without bad rows leaves the folder empty.
        quarantined = spark.read.schema("reason string").parquet(quarantine_path)
        counts.append(accepted.unionByName(quarantined)
                      .select(F.lit(spec.name).alias("taxitype"), "reason"))
    return (_union(counts).groupBy("taxitype", "reason")
            .agg(F.count(F.lit(1)).alias("row_count")))
