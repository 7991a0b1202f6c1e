"""Checks and reports on raw and staged trips, before the fact table.

They read each file's current load (``operators.loads.current_rows``) and, where the
staging rule matters, reuse staging's own dedup so "the kept row" means exactly the
row staging keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.aggregates import count_if
from ..functions.expressions import (ACCEPTED_PAYMENT_TYPES, MONEY, exact_difference, file_month, file_period,
                                     file_service, file_year, month_start, normalise_base,
                                     seconds_between)
from ..operators.dedup import number_by_key, ordering
from ..operators.joins import is_small, maybe_broadcast
from ..operators.loads import current_rows
from ..sources.tables import Tables
from .staging import (FHV, GREEN, ROWS_PER_RANGE, STAGED_COLUMNS, YELLOW, ServiceSpec, dedup_order,
                      kept_rows)

_CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "congestion_surcharge"]


def duplicate_keys(current: DataFrame, spec: ServiceSpec) -> DataFrame:
    """(vendor, pickup) keys held by two or more current rows, with the number of
    distinct whole rows among them (NULLs compare equal).

    The tasks that compare whole rows grow in number with the trips, not in size.
    """
    rows = current.where(F.col(spec.vendor).isNotNull()).select(
        F.col(spec.vendor).cast("bigint").alias("vendorid"),
        F.col(spec.pickup).alias("pickup_datetime"),
        F.struct(*[F.col(c) for c in current.columns]).alias("whole"))
    tasks = -(-current.count() // ROWS_PER_RANGE) or 1
    return (rows.repartition(tasks, "vendorid", "pickup_datetime")
            .groupBy("vendorid", "pickup_datetime")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("whole").alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(F.lit(spec.name).alias("taxitype"), "vendorid", "pickup_datetime",
                    "row_count", "distinct_rows",
                    (F.col("distinct_rows") == 1).alias("exact_repeat")))


def cross_service_collisions(staged_green: DataFrame, staged_yellow: DataFrame) -> DataFrame:
    """Trip ids staged by both services.

    A trip id is a hash of (vendor, pickup), so the join is on those columns too;
    both staged inputs are already hash-partitioned on them by the dedup step, which
    lets the join reuse that partitioning.
    """
    g = staged_green.select("tripid", "vendorid", "pickup_datetime",
                            F.col("total_amount").alias("green_total_amount"))
    y = staged_yellow.select(F.col("tripid").alias("y_tripid"),
                             F.col("vendorid").alias("y_vendorid"),
                             F.col("pickup_datetime").alias("y_pickup_datetime"),
                             F.col("total_amount").alias("yellow_total_amount"))
    joined = g.join(y, (F.col("vendorid") == F.col("y_vendorid"))
                    & (F.col("pickup_datetime") == F.col("y_pickup_datetime"))
                    & (F.col("tripid") == F.col("y_tripid")))
    return joined.select("tripid", "vendorid", "pickup_datetime", "green_total_amount",
                         "yellow_total_amount")


def stray_pickups(current: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Rows whose pickup month differs from the month named by their file."""
    pickup_month = month_start(spec.pickup)
    file_month_start = F.make_timestamp_ntz(file_year("source_file"), file_month("source_file"),
                                            F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    stray = current.where(pickup_month != file_month_start)
    return (stray.groupBy("source_file", pickup_month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min(spec.pickup).alias("min_pickup"), F.max(spec.pickup).alias("max_pickup"))
            .select(file_service("source_file").alias("service"), "source_file",
                    "pickup_month", "row_count", "min_pickup", "max_pickup"))


def reconcile_files(raw: DataFrame, landed: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Per landed file: all raw rows, current-load rows, NULL-vendor rows and rows
    staging keeps. Each count is a per-file aggregate; they meet on the file name."""
    raw_counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    current = current_rows(raw, landed)
    lake = current.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lake_rows"),
        count_if(F.col(spec.vendor).isNull()).alias("null_vendor_rows"))
    staged = (kept_rows(current, spec).groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("staged_rows")))
    out = raw_counts.join(lake, "source_file", "left").join(staged, "source_file", "left")
    return out.select(F.lit(spec.name).alias("service"), "source_file", "raw_rows",
                      F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
                      F.coalesce("null_vendor_rows", F.lit(0)).alias("null_vendor_rows"),
                      F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"))


def speed_outliers(staged: DataFrame, max_mph: int = 100) -> DataFrame:
    """Staged trips whose dropoff is not after pickup, or faster than ``max_mph``.

    The speed test is exact (distance x 3600 > max_mph x seconds, in decimals); the
    reported mph is a double.
    """
    secs = seconds_between("pickup_datetime", "dropoff_datetime")
    rows = staged.select("taxitype", "tripid", "pickup_datetime",
                         secs.alias("duration_seconds"), "trip_distance")
    too_fast = F.col("trip_distance") * 3600 > F.col("duration_seconds") * max_mph
    reason = (F.when(F.col("duration_seconds") <= 0, "non_positive_duration")
              .when(too_fast, "too_fast"))
    mph = F.when(F.col("duration_seconds") > 0,
                 F.col("trip_distance").cast("double") * 3600 / F.col("duration_seconds"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("taxitype", "tripid", "pickup_datetime", "duration_seconds",
                    "trip_distance", mph.alias("mph"), "reason"))


def fare_inconsistencies(staged: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Staged trips whose total differs from the sum of its charges by more than a cent.

    Charges are summed at decimal(30,9), which no sum of seven of them can overflow
    or round, and NULL charges count as zero.
    """
    part = DecimalType(30, 9)
    parts = None
    for c in _CHARGES:
        term = F.coalesce(F.col(c).cast(part), F.lit(0).cast(part))
        parts = term if parts is None else parts + term
    rows = staged.select("taxitype", "tripid", "total_amount", parts.cast(MONEY).alias("parts"))
    diff = exact_difference("total_amount", "parts")
    return (rows.where(F.col("total_amount").isNotNull()
                       & (F.abs(diff) > F.lit(tolerance).cast(part)))
            .select("taxitype", "tripid", "total_amount", "parts",
                    diff.alias("difference")))


def fhv_base_monthly(current_fhv: DataFrame) -> DataFrame:
    """For-hire trips per normalised dispatching base and file month."""
    base = normalise_base("dispatching_base_num")
    affiliated = normalise_base("Affiliated_base_number")
    rows = current_fhv.select(base.alias("base"), file_period("source_file").alias("period"),
                              "PUlocationID", "SR_Flag", affiliated.alias("affiliated"))
    return (rows.groupBy("base", "period")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("PUlocationID").alias("known_pickup_zone"),
                 count_if(F.col("SR_Flag") == 1).alias("shared_rides"),
                 count_if(F.col("affiliated").isNotNull()
                          & (F.col("affiliated") != F.col("base"))).alias("affiliated_elsewhere")))


def fhv_borough_pickups(current_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly for-hire pickups per pickup borough; missing and unknown ids kept."""
    boroughs = (zones.where(F.col("locationid").isNotNull())
                .groupBy(F.col("locationid").cast("bigint").alias("zone_id"))
                .agg(F.min("borough").alias("zone_borough")))
    joined = current_fhv.select("PUlocationID", "pickup_datetime").join(
        maybe_broadcast(boroughs, is_small(boroughs)),
        F.col("PUlocationID") == F.col("zone_id"), "left")
    borough = (F.when(F.col("PUlocationID").isNull(), "Missing")
               .when(F.col("zone_id").isNull(), "Not in lookup")
               .otherwise(F.col("zone_borough")))
    return (joined.groupBy(borough.alias("pickup_borough"),
                           month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def stratified_sample(staged: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of (seed, taxitype, tripid) mapped to [0, 1), so it needs no
    state, is the same under any partitioning, and equal seeds give equal samples; in
    every (service, month) stratum the kept count is binomial around fraction x n.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), "taxitype", "tripid"), F.lit(buckets))
    return staged.where(u < F.lit(int(round(fraction * buckets))))


QUARANTINE_REASONS = ["null_vendor", "unknown_pickup_zone", "unknown_dropoff_zone",
                      "bad_payment_type", "duplicate_key"]


def classify_trips(current: DataFrame, zones: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Current raw rows with ``reason``: the first failing check, else ``accepted``.

    The row staging keeps is the first of its key. All columns take part in the order, so every
    reading of the plan gives the same row its reason, and the trips are shuffled only once.
    """
    order = dedup_order(current, spec)
    rest = [c for c in current.columns if c not in (*spec.dedup_keys, *spec.tiebreak)]
    numbered = number_by_key(current, spec.dedup_keys, order + ordering(rest), "_place")
    ids = (zones.where(F.col("locationid").isNotNull())
           .select(F.col("locationid").cast("bigint").alias("id")).distinct())
    small = is_small(ids)
    pu = maybe_broadcast(ids.toDF("_pu_id"), small)
    do = maybe_broadcast(ids.toDF("_do_id"), small)
    flagged = (numbered.join(pu, F.col("PULocationID") == F.col("_pu_id"), "left")
               .join(do, F.col("DOLocationID") == F.col("_do_id"), "left"))
    pay = F.col("payment_type")
    reason = (F.when(F.col(spec.vendor).isNull(), "null_vendor")
              .when(F.col("_pu_id").isNull(), "unknown_pickup_zone")
              .when(F.col("_do_id").isNull(), "unknown_dropoff_zone")
              .when(pay.isNotNull() & ~pay.isin(ACCEPTED_PAYMENT_TYPES), "bad_payment_type")
              .when(F.col("_place") > 1, "duplicate_key")
              .otherwise("accepted"))
    return (flagged.withColumn("reason", reason)
            .drop("_pu_id", "_do_id", "_place")
            .withColumn("taxitype", F.lit(spec.name)))


def current_by_service(tables: Tables, spec: ServiceSpec) -> DataFrame:
    """Current rows (latest load of each file) of one service's trip table."""
    return current_rows(tables.trips(spec.name), tables.landed)


SERVICES_WITH_STAGING = (GREEN, YELLOW)
ALL_SERVICES = (YELLOW, GREEN, FHV)


def staged_common(staged: DataFrame) -> DataFrame:
    """Staged rows with the common column names (column 21 as payment_desc)."""
    return staged.toDF(*STAGED_COLUMNS)
