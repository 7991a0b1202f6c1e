"""Which pickup months each landed file and load covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import file_service, month_start


def month_manifest(trips: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per file, load and pickup month with its trips.

    ``trips`` has source_file, load_id and pickup_datetime. ``in_lake`` marks a file's latest
    load present, the one that the lake holds. The trips are read once, and only the counts
    are compared with the landing log.
    """
    counts = (trips.groupBy("source_file", "load_id",
                            month_start("pickup_datetime").alias("pickup_month"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    log = landed.groupBy("load_id").agg(F.max("landed_at").alias("landed_at"))
    latest = F.max(F.struct("landed_at", "load_id")).over(Window.partitionBy("source_file"))
    return (counts.join(log, "load_id", "left")
            .withColumn("latest", latest)
            .select(file_service("source_file").alias("service"), "source_file", "load_id",
                    "pickup_month", "row_count",
                    (F.col("load_id") == F.col("latest.load_id")).alias("in_lake")))
