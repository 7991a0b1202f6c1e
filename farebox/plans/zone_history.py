"""The history of the zone list, and the trips that fall under each version of a zone.

The list arrives as full copies. Every copy is kept in its own folder of the history, so taking
one in, in any order or again after a stop, never touches the others. A zone's versions follow
from the copies: each starts with the copy that brings new texts and ends with the next one that
changes or lacks the zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import MONEY
from ..operators.joins import broadcast_if_small

TEXTS = ["borough", "zone", "service_zone"]


def take_in(deliveries: DataFrame, root: str) -> None:
    """Add the delivered copies to the history under ``root``.

    A copy that is there already is written anew. If it lists a zone more than once, the row with
    the greatest ``row_id`` counts.
    """
    listed = (deliveries.groupBy("delivered_at", F.col("locationid").cast("bigint").alias("locationid"))
              .agg(F.max_by(F.struct(*TEXTS), "row_id").alias("texts"))
              .select(F.date_format("delivered_at", "'at-'yyyyMMdd-HHmmss-SSSSSS").alias("delivery"),
                      "delivered_at", "locationid", "texts.*"))
    (listed.hint("rebalance", "delivery").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(root))


def zone_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every zone in the history: its texts, ``valid_from`` and ``valid_to``.

    ``valid_to`` is NULL for a version still in force. Texts compare exactly, so a changed letter
    case or space makes a version, and texts that come back after a change make another one.
    """
    copies = spark.read.parquet(root).drop("delivery")
    # One row per delivery, so a window over all of them stays small.
    following = copies.select("delivered_at").distinct().withColumn(
        "next_delivery", F.lead("delivered_at").over(Window.orderBy("delivered_at")))
    by_time = Window.partitionBy("locationid").orderBy("delivered_at")
    texts = F.struct(*TEXTS)
    goes_on = (F.lag("next_delivery").over(by_time).eqNullSafe(F.col("delivered_at"))
               & F.lag(texts).over(by_time).eqNullSafe(texts))
    return (copies.join(broadcast_if_small(following), "delivered_at")
            .withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("version", F.sum("starts").over(by_time))
            .groupBy("locationid", "version", *TEXTS)
            .agg(F.min("delivered_at").alias("valid_from"),
                 F.max_by("next_delivery", "delivered_at").alias("valid_to"))
            .select("locationid", "valid_from", "valid_to", *TEXTS))


def revenue_by_version(versions: DataFrame, staged: DataFrame) -> DataFrame:
    """Trips and revenue of each zone version, by the version in force at the pickup.

    The versions are few, so they go to the trips; what is shuffled is one sum per version and
    task. A version without trips has 0 trips and no revenue.
    """
    key = ["locationid", "valid_from"]
    periods = broadcast_if_small(versions.select(*key, "valid_to"))
    in_force = ((F.col("pickup_locationid") == F.col("locationid"))
                & (F.col("pickup_datetime") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("pickup_datetime") < F.col("valid_to"))))
    totals = (staged.select("pickup_locationid", "pickup_datetime", "total_amount")
              .join(periods, in_force).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.sum("total_amount").cast(MONEY).alias("total_amount")))
    return (versions.join(totals, key, "left")
            .select("locationid", "valid_from", "valid_to", *TEXTS,
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "total_amount"))
