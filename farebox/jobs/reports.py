"""Jobs for the analytical reports. Reports over trips read the stored corrected fact
table; the ranking reports group the stored fact as written into the revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import current_rows
from ..plans import demand, publishing, reports, staging
from ..plans.serving import monthly_zone_revenue
from ..sources.tables import Tables
from .serving import current_fact


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return current_fact(spark, root)


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return monthly_zone_revenue(current_fact(spark, root, corrected=False))


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per service and pickup day."""
    return reports.daily_trip_counts(_fact(spark, root))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup-dropoff zone pair and service."""
    return reports.zone_pair_flows(_fact(spark, root))


def borough_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue between boroughs per service and month."""
    return reports.borough_pair_flows(_fact(spark, root))


def borough_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by borough, month and service with subtotals and a grand total."""
    return reports.borough_revenue_rollup(_fact(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips per payment label for each service and month."""
    return reports.payment_mix_by_month(_fact(spark, root))


def tip_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Tip rate of card trips per pickup zone and service."""
    return reports.tip_rate_by_zone(_fact(spark, root))


def trip_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trip duration statistics per service and month."""
    return reports.trip_duration_stats(_fact(spark, root))


def hourly_pickup_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per service, weekday and hour."""
    return reports.hourly_pickup_profile(_fact(spark, root))


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of trips touching an airport zone, per service."""
    return reports.airport_trip_share(_fact(spark, root), Tables(spark, root).zones)


def vendor_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean distance per vendor, service and month."""
    return reports.vendor_monthly_summary(_fact(spark, root))


def month_over_month_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's monthly revenue against the previous calendar month."""
    return reports.month_over_month_zone_revenue(_mart(spark, root))


def zone_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense revenue rank and share of each zone within month and service."""
    return reports.zone_revenue_rank(_mart(spark, root))


def top_zones_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Top five zones by revenue per month and service."""
    return reports.top_zones_by_revenue(_mart(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with a month-to-date running total per service."""
    return reports.running_daily_revenue(_fact(spark, root))


def service_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Green versus yellow trips per pickup borough and month."""
    return reports.service_share_by_borough(_fact(spark, root))


def congestion_surcharge_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Congestion surcharge totals and payers per service and month."""
    return reports.congestion_surcharge_by_month(_fact(spark, root))


def monthly_service_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly headline figures per service."""
    return reports.monthly_service_summary(_fact(spark, root))


def zone_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Known zones without pickups in a month that their service has trips."""
    return reports.zone_coverage_gaps(_fact(spark, root), Tables(spark, root).zones)


def approx_distinct_trips_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct trip ids per pickup zone, service and month."""
    return reports.approx_distinct_trips_per_zone(_fact(spark, root))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the total per service and month."""
    return reports.approx_fare_quantiles(_fact(spark, root))


def approx_top_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 heaviest zone pairs per service."""
    return reports.top_zone_pairs(_fact(spark, root))


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """Most trips under way at once per service and day, to size fleets."""
    t = Tables(spark, root)
    times = ["service_type", "pickup_datetime", "dropoff_datetime"]
    staged = staging.staged_both(t).withColumnRenamed("taxitype", "service_type").select(*times)
    for_hire = current_rows(t.fhv, t.landed).select(
        F.lit("fhv").alias("service_type"), "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"))
    return demand.peak_in_progress(staged.unionByName(for_hire))


def ride_share_potential(spark: SparkSession, root: str, wait_seconds: int = 300) -> DataFrame:
    """Trips per zone pair that another trip the same way could have shared."""
    return demand.ride_share_potential(staging.staged_both(Tables(spark, root)), wait_seconds)


def overnight_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles each zone needs at midnight to serve its day without empty drives."""
    staged = staging.staged_both(Tables(spark, root)).withColumnRenamed("taxitype", "service_type")
    return demand.overnight_positions(staged)


def publishable_trip_groups(spark: SparkSession, root: str, smallest: int = 5) -> DataFrame:
    """Trips in groups that single out no journey, each as detailed as its size allows."""
    t = Tables(spark, root)
    return publishing.publishable_groups(staging.staged_both(t), t.zones, smallest)
