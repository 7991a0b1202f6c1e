"""Trips summed up for publication, in groups too large to single out one journey.

Groups get coarser level by level. Those with enough trips are published where they are; the
trips of the others move on to the next level. Only the first level groups trips. All later ones
sum up the small groups that are left, so busy places never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import MONEY, month_start, to_day
from ..operators.joins import broadcast_if_small

ZONES = ["pickup_locationid", "dropoff_locationid"]
BOROUGHS = ["pickup_borough", "dropoff_borough"]
# Name, start of the period that a time falls in, and columns no longer told apart.
LEVELS = [("zone_day", lambda t: to_day(t).cast("timestamp_ntz"), []),
          ("zone_month", month_start, []),
          ("borough_month", month_start, ZONES)]


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with the boroughs of both zones; one row stays one row however often an id is listed."""
    first = broadcast_if_small(zones.groupBy(F.col("locationid").cast("bigint").alias("id"))
                               .agg(F.min("borough").alias("borough")))
    for zone, borough in zip(ZONES, BOROUGHS):
        trips = trips.join(first.toDF(f"{zone}_listed", borough),
                           F.col(zone) == F.col(f"{zone}_listed"), "left").drop(f"{zone}_listed")
    return trips


def publishable_groups(trips: DataFrame, zones: DataFrame, smallest: int = 5) -> DataFrame:
    """Groups of at least ``smallest`` trips, each trip in the finest such group it fits in.

    Levels are zone pair by hour, by day and by month, then borough pair by month. Trips that
    are too few even there are withheld. NULL zones, boroughs and times group together.
    """
    hour = (to_day("pickup_datetime").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.hour("pickup_datetime")))
    keys = ["period_start", *BOROUGHS, *ZONES]
    totals = [F.sum("trips").alias("trips"), F.sum("total_amount").cast(MONEY).alias("total_amount")]
    groups = (trips.select(hour.alias("period_start"), *ZONES, "total_amount", F.lit(1).alias("trips"))
              .groupBy("period_start", *ZONES).agg(*totals))
    groups = with_boroughs(groups, zones).select(*keys, "trips", "total_amount")
    enough = F.col("trips") >= smallest
    published = groups.where(enough).withColumn("level", F.lit("zone_hour"))
    for level, start, merged in LEVELS:
        coarser = {c: F.lit(None).cast("bigint") for c in merged}
        groups = (groups.where(~enough).withColumns({"period_start": start("period_start"), **coarser})
                  .groupBy(*keys).agg(*totals))
        published = published.unionByName(groups.where(enough).withColumn("level", F.lit(level)))
    return published.select("level", *keys, "trips", "total_amount")
