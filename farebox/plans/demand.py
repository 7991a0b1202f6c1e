"""How trips overlap: fleets needed at the busiest moments, and rides that could be shared.

Both reports first sum trips up per moment or per short time slot, so that no window ever
holds the trips of a busy service or zone pair, only its moments of one day or its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import seconds_between, to_day


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """The greatest number of trips under way at once per service and day, and when first.

    ``trips`` has service_type, pickup_datetime and dropoff_datetime. A trip counts from its
    pickup up to, but not including, its dropoff; one that doesn't end after it began never
    counts. Days on which trips are under way without any beginning or ending are included.
    """
    real = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    steps = F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("step"))))
    changes = (real.select("service_type", steps.alias("s"))
               .groupBy("service_type", F.col("s.moment").alias("moment"))
               .agg(F.sum("s.step").alias("step"))
               .withColumn("day", to_day("moment")))
    by_day = Window.partitionBy("service_type").orderBy("day")
    # What is still under way after a day is carried to midnight of every day up to the next
    # one with changes.
    carried = (changes.groupBy("service_type", "day").agg(F.sum("step").alias("step"))
               .select("service_type", "day", F.sum("step").over(by_day).alias("step"),
                       F.lead("day").over(by_day).alias("next_day"))
               .where("step > 0")
               .select("service_type", "step",
                       F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("day"))
               .withColumn("moment", F.col("day").cast("timestamp_ntz")))
    one_day = Window.partitionBy("service_type", "day")
    # Two rows may fall on midnight; a range frame sums both before either is looked at.
    running = F.sum("step").over(one_day.orderBy("moment"))
    return (changes.unionByName(carried)
            .withColumn("in_progress", running)
            .withColumn("peak_trips", F.max("in_progress").over(one_day))
            .where("in_progress = peak_trips and peak_trips > 0")
            .groupBy("service_type", "day", "peak_trips")
            .agg(F.min("moment").alias("peak_at")))


def ride_share_potential(trips: DataFrame, wait_seconds: int = 300) -> DataFrame:
    """Per zone pair: trips, and those with another trip the same way within the wait.

    Time is cut into slots as long as the wait. Trips sharing a slot can share a ride; a
    trip alone in its slot needs only the last trip of the slot before and the first of the
    slot after. Trips without a pickup time or with an unknown zone are never shareable.
    """
    if wait_seconds <= 0:
        raise ValueError("the longest wait must be positive")
    pair = ["pickup_locationid", "dropoff_locationid"]
    at = seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), "pickup_datetime")
    slots = (trips.select(*pair, at.alias("at"))
             .groupBy(*pair, F.floor(F.col("at") / wait_seconds).alias("slot"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"),
                  F.max("at").alias("last")))
    near = Window.partitionBy(*pair).orderBy("slot")
    close = ((F.col("n") > 1)
             | (F.col("first") - F.lag("last").over(near) <= wait_seconds)
             | (F.lead("first").over(near) - F.col("last") <= wait_seconds))
    known = F.col("slot").isNotNull()
    for zone in pair:
        known &= F.col(zone).isNotNull()
    return (slots.withColumn("shareable", F.when(known & close, F.col("n")).otherwise(0))
            .groupBy(*pair)
            .agg(F.sum("n").alias("trips"), F.sum("shareable").alias("shareable_trips"))
            .withColumn("shareable_share", F.col("shareable_trips") / F.col("trips")))


def overnight_positions(trips: DataFrame) -> DataFrame:
    """Vehicles that must stand in each zone at midnight so that no pickup of the day lacks one.

    A vehicle leaves its zone at a pickup and is free where it drops off, from that moment on;
    it is never moved empty and stays with its service. So a zone needs as many vehicles as
    its pickups ever run ahead of its dropoffs during the day. One row per service, zone and
    day with a pickup; trips that don't end after they began are left out.
    """
    real = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    event = lambda zone, moment, pickups: F.struct(
        F.col(zone).alias("locationid"), F.col(moment).alias("moment"),
        F.lit(pickups).alias("pickups"), F.lit(1 - pickups).alias("dropoffs"))
    events = F.explode(F.array(event("pickup_locationid", "pickup_datetime", 1),
                               event("dropoff_locationid", "dropoff_datetime", 0)))
    moments = (real.select("service_type", events.alias("e"))
               .groupBy("service_type", "e.locationid", "e.moment")
               .agg(F.sum("e.pickups").alias("pickups"), F.sum("e.dropoffs").alias("dropoffs"))
               .withColumn("day", to_day("moment")))
    so_far = Window.partitionBy("service_type", "locationid", "day").orderBy("moment")
    return (moments.withColumn("ahead", F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far))
            .groupBy("service_type", "locationid", "day")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
                 F.greatest(F.max("ahead"), F.lit(0)).alias("vehicles_needed"))
            .where("pickups > 0"))
