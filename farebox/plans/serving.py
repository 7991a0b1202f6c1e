"""Serving models: zone seed, zone dimension, trip fact table and the revenue mart.

The zone dimension is a seed of a few hundred rows. Its row count is checked, and the
fact joins it by broadcast, so the trips are never shuffled for the zone lookups. The
mart is one hash aggregation whose partial step runs before the shuffle, so a hot
zone is pre-aggregated in every scan task.

``corrected`` selects repaired variants of two defects in the models as written:
  - the dropoff names were joined on the pickup id (so they always repeat the pickup
    names and bad dropoff ids survive); corrected joins on the dropoff id;
  - the service-zone relabelling replaced the text ``Bore``, which never occurs;
    corrected replaces ``Boro``, so ``Boro Zone`` reads ``Green Zone``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import mean_decimal, sum_fields
from ..functions.expressions import MONEY, month_start
from ..operators.joins import integral_ids, is_small, maybe_broadcast
from .staging import MONEY_COLUMNS, STAGED_COLUMNS

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
    "dropoff_zone", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "payment_desc", "congestion_surcharge",
]

MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]


def seed_zones(zone_lookup: DataFrame) -> DataFrame:
    """The zone seed as loaded: every row kept, ``locationid`` as decimal(38,9).

    Texts such as ``NA`` and ``N/A`` stay text; nothing is trimmed or re-cased.
    """
    return zone_lookup.select(
        F.col("locationid").cast(MONEY).alias("locationid"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_zones(seed: DataFrame, corrected: bool = False) -> DataFrame:
    """Zone dimension: every seed row, with the service-zone label relabelled.

    As written the text ``Bore`` is replaced by ``Green`` (a no-op on real labels);
    corrected replaces ``Boro``. Both are literal, case-sensitive replacements.
    """
    old = "Boro" if corrected else "Bore"
    return seed.select(
        "locationid", "borough", "zone",
        F.replace(F.col("service_zone"), F.lit(old), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Dimension rows usable for trip lookups: borough not ``Unknown`` (NULL excluded)."""
    return dim.where(F.col("borough") != "Unknown")


def fact_trips(staged_green: DataFrame, staged_yellow: DataFrame, dim: DataFrame,
               corrected: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Green then yellow staged trips, appended by position, with zone names.

    ``carried`` names columns that both staged tables have after the usual ones.

    Each trip pairs with every known zone row matching its pickup id (pickup names)
    and again with every known zone row matching, as written, its pickup id or,
    corrected, its dropoff id (dropoff names). A zone id listed m times therefore
    yields m x m rows; trips whose id matches no known zone disappear.
    """
    names = [*STAGED_COLUMNS, *carried]
    trips = staged_green.toDF(*names).union(staged_yellow.toDF(*names))
    zones = integral_ids(known_zones(dim)).select("zone_id", "borough", "zone")
    small = is_small(zones)
    pu = maybe_broadcast(zones.toDF("pu_zone_id", "pickup_borough", "pickup_zone"), small)
    do = maybe_broadcast(zones.toDF("do_zone_id", "dropoff_borough", "dropoff_zone"), small)
    dropoff_key = "dropoff_locationid" if corrected else "pickup_locationid"
    joined = (trips
              .join(pu, F.col("pickup_locationid") == F.col("pu_zone_id"))
              .join(do, F.col(dropoff_key) == F.col("do_zone_id")))
    return joined.select(
        *[F.col("taxitype").alias("service_type") if c == "service_type" else F.col(c)
          for c in [*FACT_COLUMNS, *carried]])


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, pickup month and service: eight money sums, the trip
    count and the mean passengers and distance.

    Zone names group exactly as stored, so ids sharing a name merge.
    """
    return (fact
            .groupBy(F.col("pickup_zone").alias("revenue_zone"),
                     month_start("pickup_datetime").alias("revenue_month"),
                     F.col("service_type"))
            .agg(*sum_fields(MONEY_COLUMNS, "monthly_revenue"),
                 F.count("tripid").alias("total_monthly_trips"),
                 F.avg("passenger_count").cast("double").alias("avg_passenger_count"),
                 mean_decimal("trip_distance").alias("avg_trip_distance")))
