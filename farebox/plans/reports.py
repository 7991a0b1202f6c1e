"""Analytical reports over the fact table and the revenue mart.

Every report is a DataFrame function of its inputs. Aggregations group on low- or
bounded-cardinality keys (service, month, zone, borough), so each is one hash
aggregation whose partial step collapses hot keys before the shuffle; windows run
only over already-aggregated rows, never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.aggregates import count_if, mean_double
from ..functions.expressions import (MONEY, days_in_month, exact_difference, iso_weekday, month_start,
                                     seconds_between, to_day)
from ..operators.joins import is_small, maybe_broadcast
from .serving import known_zones


def _revenue() -> F.Column:
    return F.sum("total_amount").alias("revenue")


def daily_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips and revenue per service and pickup day."""
    return (fact.groupBy("service_type", to_day("pickup_datetime").alias("pickup_day"))
            .agg(F.count(F.lit(1)).alias("trips"), _revenue(),
                 mean_double("total_amount").alias("avg_total")))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix per service: trips, revenue, mean distance."""
    return (fact.groupBy("service_type", "pickup_locationid", "dropoff_locationid")
            .agg(F.count(F.lit(1)).alias("trips"), _revenue(),
                 mean_double("trip_distance").alias("avg_distance")))


def borough_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs per service and month."""
    return (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"),
                         "pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"), _revenue(),
                 mean_double("trip_distance").alias("avg_distance")))


def borough_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue and trips with subtotals: (borough, month, service), (borough, month),
    (month) and the grand total; ``level`` 0 to 3 names the grouping set."""
    keyed = fact.select("pickup_borough", month_start("pickup_datetime").alias("revenue_month"),
                        "service_type", "total_amount")
    sets = [["pickup_borough", "revenue_month", "service_type"],
            ["pickup_borough", "revenue_month"], ["revenue_month"], []]
    grouped = (keyed.groupingSets(sets, "pickup_borough", "revenue_month", "service_type")
               .agg(F.count(F.lit(1)).alias("trips"), _revenue(),
                    F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 5, 2).otherwise(3))
    return grouped.select("pickup_borough", "revenue_month", "service_type",
                          level.cast("int").alias("level"), "trips", "revenue")


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Share of trips per payment label within each service and month."""
    counts = (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"),
                           "payment_desc")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("service_type", "revenue_month")
    return counts.withColumn("share", (F.col("trips") / F.sum("trips").over(w)).cast("double"))


def tip_rate_by_zone(fact: DataFrame) -> DataFrame:
    """Tips over fares of card trips with a positive fare, per pickup zone and service."""
    card = fact.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return (card.groupBy("service_type", "pickup_locationid")
            .agg(F.min("pickup_zone").alias("pickup_zone"),
                 F.count(F.lit(1)).alias("card_trips"),
                 F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"))
            .withColumn("tip_rate", (F.col("tips").cast("double")
                                     / F.col("fares").cast("double"))))


def trip_duration_stats(fact: DataFrame) -> DataFrame:
    """Duration statistics per service and month, with impossible-duration counts."""
    d = seconds_between("pickup_datetime", "dropoff_datetime")
    keyed = fact.select("service_type", month_start("pickup_datetime").alias("revenue_month"),
                        d.alias("seconds"))
    return (keyed.groupBy("service_type", "revenue_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds"),
                 (F.avg("seconds") / 60).cast("double").alias("avg_minutes"),
                 count_if(F.col("seconds") <= 0).alias("non_positive"),
                 count_if(F.col("seconds") > 86_400).alias("over_day")))


def hourly_pickup_profile(fact: DataFrame) -> DataFrame:
    """Trips and mean fare per service, ISO weekday and pickup hour."""
    return (fact.groupBy("service_type", iso_weekday("pickup_datetime").alias("weekday"),
                         F.hour("pickup_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 mean_double("fare_amount").alias("avg_fare")))


def airport_trip_share(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly share of trips starting or ending in an airport zone, per service."""
    airports = (zones.where(F.col("service_zone") == "Airports")
                .select(F.col("locationid").cast("bigint").alias("airport_id")).distinct())
    small = is_small(airports)
    pu = maybe_broadcast(airports.toDF("pu_airport"), small)
    do = maybe_broadcast(airports.toDF("do_airport"), small)
    flagged = (fact.select("service_type", "pickup_datetime", "pickup_locationid",
                           "dropoff_locationid")
               .join(pu, F.col("pickup_locationid") == F.col("pu_airport"), "left")
               .join(do, F.col("dropoff_locationid") == F.col("do_airport"), "left"))
    return (flagged.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 count_if(F.col("pu_airport").isNotNull() | F.col("do_airport").isNotNull())
                 .alias("airport_trips"))
            .withColumn("share", (F.col("airport_trips") / F.col("trips")).cast("double")))


def vendor_monthly_summary(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per vendor, service and month."""
    return (fact.groupBy("vendorid", "service_type",
                         month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("trips"), _revenue(),
                 mean_double("trip_distance").alias("avg_distance")))


def month_over_month_zone_revenue(mart: DataFrame) -> DataFrame:
    """Each mart row's total revenue against the same zone and service one calendar
    month earlier (NULL when that month has no row: gaps are not skipped)."""
    w = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(w)
    prev_value = F.lag("monthly_revenue_total_amount").over(w)
    adjacent = prev_month == F.add_months(F.col("revenue_month").cast("date"), -1).cast("timestamp_ntz")
    out = mart.select("revenue_zone", "revenue_month", "service_type",
                      F.col("monthly_revenue_total_amount").alias("revenue"),
                      F.when(adjacent, prev_value).alias("prev_revenue"))
    return out.withColumn("change", exact_difference("revenue", "prev_revenue"))


def zone_revenue_rank(mart: DataFrame) -> DataFrame:
    """Dense rank of zones by total revenue within month and service, with share."""
    part = Window.partitionBy("revenue_month", "service_type")
    order = part.orderBy(F.col("monthly_revenue_total_amount").desc_nulls_last())
    total = F.col("monthly_revenue_total_amount")
    return mart.select("revenue_zone", "revenue_month", "service_type",
                       F.dense_rank().over(order).cast("int").alias("revenue_rank"),
                       F.try_divide(total.cast("double"), F.sum(total).over(part).cast("double"))
                       .alias("revenue_share"))


def top_zones_by_revenue(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zones with the highest total revenue per month and service."""
    w = (Window.partitionBy("revenue_month", "service_type")
         .orderBy(F.col("monthly_revenue_total_amount").desc_nulls_last(),
                  F.col("revenue_zone").asc()))
    ranked = mart.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "revenue_month", "service_type", "rank", "revenue_zone",
        "monthly_revenue_total_amount", "total_monthly_trips")


def running_daily_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue per service with a month-to-date running total."""
    daily = (fact.groupBy("service_type", to_day("pickup_datetime").alias("pickup_day"))
             .agg(F.coalesce(F.sum("total_amount"), F.lit(0).cast(MONEY)).alias("daily_revenue")))
    w = (Window.partitionBy("service_type", F.trunc("pickup_day", "MM")).orderBy("pickup_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("month_to_date", F.sum("daily_revenue").over(w).cast(MONEY))


def service_share_by_borough(fact: DataFrame) -> DataFrame:
    """Green and yellow trips per pickup borough and month, with green's share."""
    counts = (fact.groupBy("pickup_borough", month_start("pickup_datetime").alias("revenue_month"))
              .agg(count_if(F.col("service_type") == "green").alias("green_trips"),
                   count_if(F.col("service_type") == "yellow").alias("yellow_trips")))
    return counts.withColumn(
        "green_share",
        (F.col("green_trips") / (F.col("green_trips") + F.col("yellow_trips"))).cast("double"))


def congestion_surcharge_by_month(fact: DataFrame) -> DataFrame:
    """Congestion surcharge totals and payer counts per service and month."""
    c = F.col("congestion_surcharge")
    return (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("trips"), count_if(c > 0).alias("charged_trips"),
                 count_if(c.isNull()).alias("null_surcharge"),
                 F.sum(c).alias("surcharge_total")))


def monthly_service_summary(fact: DataFrame) -> DataFrame:
    """Monthly headline figures per service."""
    agg = (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
           .agg(F.count(F.lit(1)).alias("trips"), _revenue(),
                mean_double("fare_amount").alias("avg_fare"),
                mean_double("trip_distance").alias("avg_distance"),
                count_if(F.col("payment_type") == 1).alias("card_trips")))
    return agg.select(
        "service_type", "revenue_month", "trips", "revenue", "avg_fare", "avg_distance",
        (F.col("card_trips") / F.col("trips")).cast("double").alias("card_share"),
        (F.col("trips") / days_in_month("revenue_month")).cast("double").alias("trips_per_day"))


def zone_coverage_gaps(fact: DataFrame, zones: DataFrame,
                       services: tuple = ("green", "yellow")) -> DataFrame:
    """Known zones with no pickups in a month, for each service and each month that
    service has trips.

    Per service the set of months with trips, and per (service, zone) the set of
    months with pickups, are arrays bounded by the calendar; a zone's gaps are the
    difference of the two. No pairs are formed beyond the gaps themselves.
    """
    month = month_start("pickup_datetime").alias("revenue_month")
    pickups = fact.select("service_type", F.col("pickup_locationid").alias("locationid"),
                          month).distinct()
    months = (pickups.groupBy("service_type").agg(F.collect_set("revenue_month").alias("months")))
    seen = (pickups.groupBy("service_type", "locationid")
            .agg(F.collect_set("revenue_month").alias("seen")))
    zone_names = (known_zones(zones)
                  .groupBy(F.col("locationid").cast("bigint").alias("locationid"))
                  .agg(F.min("zone").alias("zone"))
                  .withColumn("service_type", F.explode(F.array(*[F.lit(s) for s in services]))))
    per_zone = (zone_names.join(months, "service_type")
                .join(seen, ["service_type", "locationid"], "left"))
    empty = F.array().cast("array<timestamp_ntz>")
    gaps = per_zone.select("service_type", "locationid", "zone", F.explode(
        F.array_except("months", F.coalesce("seen", empty))).alias("revenue_month"))
    return gaps.select("service_type", "revenue_month", "locationid", "zone")


def approx_distinct_trips_per_zone(fact: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct trip ids per pickup zone, service and month.

    A mergeable HLL sketch per group (lg_k=12, about 1.6% standard error); small groups
    stay in the sketch's exact coupon mode, and the estimate is rounded to a count.
    """
    return (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"),
                         "pickup_locationid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.round(F.hll_sketch_estimate(F.hll_sketch_agg("tripid", lg_k)))
                 .cast("double").alias("approx_distinct_tripids")))


def approx_fare_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the trip total per service and
    month (rank error about 1/accuracy of the group size)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (fact.where(F.col("total_amount").isNotNull())
           .groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("service_type", "revenue_month", "n",
                      *[F.col("q")[i].cast("double").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def top_zone_pairs(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest pickup-dropoff zone pairs per service with their counts.

    Pair cardinality is bounded by the zone seed squared, so counting every pair is a
    partial aggregation that collapses to at most that many rows per scan task; the
    counts are therefore exact, well inside the approximate report's error bounds.
    """
    counts = (fact.groupBy("service_type", "pickup_locationid", "dropoff_locationid")
              .agg(F.count(F.lit(1)).cast("double").alias("approx_trips")))
    w = (Window.partitionBy("service_type")
         .orderBy(F.col("approx_trips").desc(), "pickup_locationid", "dropoff_locationid"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("service_type", "rank", "pickup_locationid", "dropoff_locationid",
                    "approx_trips"))
