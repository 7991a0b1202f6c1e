"""Fact table of for-hire trips: clean base numbers and zone names for every trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import normalise_base, to_bigint
from ..operators.joins import integral_ids, is_small, maybe_broadcast


def fact_fhv_trips(current: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per current for-hire trip, whatever its zones.

    Zone names are NULL when the id is NULL or unknown. A zone that the seed lists more
    than once gives its first texts in alphabetical order and never multiplies trips.
    """
    zones = (integral_ids(seed).groupBy("zone_id")
             .agg(F.min(F.struct("borough", "zone")).alias("names")))
    small = is_small(zones)
    trips = current.select(
        normalise_base("dispatching_base_num").alias("base_number"),
        normalise_base("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        to_bigint("PUlocationID").alias("pickup_locationid"),
        to_bigint("DOlocationID").alias("dropoff_locationid"),
        F.coalesce(F.col("SR_Flag") == 1, F.lit(False)).alias("shared_ride"))
    for end in ("pickup", "dropoff"):
        side = maybe_broadcast(zones.toDF(f"{end}_locationid", f"{end}_names"), small)
        trips = trips.join(side, f"{end}_locationid", "left")
    return trips.select(
        "base_number", "affiliated_base_number", "pickup_datetime", "dropoff_datetime",
        *[c for end in ("pickup", "dropoff") for c in
          (F.col(f"{end}_locationid"), F.col(f"{end}_names.borough").alias(f"{end}_borough"),
           F.col(f"{end}_names.zone").alias(f"{end}_zone"))],
        "shared_ride")
