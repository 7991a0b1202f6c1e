"""Keeping a stored revenue mart current when trip files land again.

The mart is stored by revenue month, next to the list of the loads that it was built from. When
files have landed again, only the pickup months of their old and new rows can have changed: those
are built anew from the trips picked up in them, compared with what is stored, and replaced where
a figure differs. All other months keep their files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import month_start
from ..operators.joins import broadcast_if_small
from ..operators.loads import current_rows, latest_loads
from ..session import work_dir
from ..sources.lake import replace_partitions
from . import serving, staging
from .build import store

SERVICES = {"green": staging.GREEN, "yellow": staging.YELLOW}
TOTALS = {"trips": "total_monthly_trips", "total_amount": "monthly_revenue_total_amount"}


def current_loads(trips: dict[str, DataFrame], landed: DataFrame) -> DataFrame:
    """``(service, source_file, load_id)`` of every file's latest load."""
    return reduce(DataFrame.unionByName, [
        latest_loads(rows, landed).select(F.lit(s).alias("service"), "source_file", "load_id")
        for s, rows in trips.items()])


def build_mart(trips: dict[str, DataFrame], landed: DataFrame, zones: DataFrame,
               months: DataFrame | None = None) -> DataFrame:
    """The revenue mart with its ``month``, of all trips or of those picked up in ``months``."""
    staged = {}
    for service, spec in SERVICES.items():
        rows = current_rows(trips[service], landed)
        if months is not None:
            rows = (rows.withColumn("month", month_start(spec.pickup).cast("date"))
                    .join(F.broadcast(months), "month", "left_semi").drop("month"))
        staged[service] = staging.shape_staged(staging.kept_rows(rows, spec), spec)
    dim = serving.dim_zones(serving.seed_zones(zones))
    mart = serving.monthly_zone_revenue(serving.fact_trips(staged["green"], staged["yellow"], dim))
    return mart.withColumn("month", F.col("revenue_month").cast("date"))


def store_mart(trips: dict[str, DataFrame], landed: DataFrame, zones: DataFrame, root: str) -> None:
    """Build the whole mart and store it, with its loads, under ``root``."""
    store(build_mart(trips, landed, zones), f"{root}/mart", ["month"])
    store(current_loads(trips, landed), f"{root}/loads")


def touched_months(trips: dict[str, DataFrame], before: DataFrame, now: DataFrame) -> DataFrame:
    """The pickup months of all rows, old and new, of files whose current load has changed."""
    changed = broadcast_if_small(before.exceptAll(now).unionByName(now.exceptAll(before)))
    months = [rows.join(changed.where(F.col("service") == s), ["source_file", "load_id"], "left_semi").select(month_start(SERVICES[s].pickup).cast("date").alias("month"))
              for s, rows in trips.items()]
    return reduce(DataFrame.unionByName, months).distinct()


def refresh_mart(trips: dict[str, DataFrame], landed: DataFrame, zones: DataFrame,
                 root: str) -> DataFrame:
    """Bring the mart under ``root`` up to date; returns every published figure that changed.

    One row for each zone, month and service of which a column differs or which only one state
    has, with the trips and total amount before and after. Refreshing again returns no row.
    """
    spark, folder = landed.sparkSession, work_dir(landed.sparkSession, "refresh")
    now = store(current_loads(trips, landed), f"{folder}/loads")
    months = store(touched_months(trips, spark.read.parquet(f"{root}/loads"), now), f"{folder}/months")
    fresh = store(build_mart(trips, landed, zones, months), f"{folder}/mart")
    stored = spark.read.schema(fresh.schema).parquet(f"{root}/mart")

    values = [c for c in fresh.columns if c not in (*serving.MART_KEYS, "month")]
    old, new = (rows.select(*[F.col(k).alias(f"{k}_{side}") for k in serving.MART_KEYS],
                            F.struct(*values).alias(side))
                for side, rows in (("before", stored.join(F.broadcast(months), "month", "left_semi")),
                                   ("after", fresh)))
    same_row = reduce(lambda a, b: a & b, [
        F.col(f"{k}_before").eqNullSafe(F.col(f"{k}_after")) for k in serving.MART_KEYS])
    changes = (old.join(new, same_row, "full").where(~F.col("before").eqNullSafe(F.col("after")))
               .select(*[F.when(F.col("after").isNull(), F.col(f"{k}_before"))
                         .otherwise(F.col(f"{k}_after")).alias(k) for k in serving.MART_KEYS],
                       *[F.col(f"{side}.{column}").alias(f"{name}_{side}")
                         for name, column in TOTALS.items() for side in ("before", "after")]))
    changes = store(changes, f"{folder}/changes")
    changed = changes.select(F.col("revenue_month").cast("date").alias("month")).distinct()
    replace_partitions(fresh.join(F.broadcast(changed), "month", "left_semi"),
                       [tuple(r) for r in changed.collect()], f"{root}/mart", ["month"])
    store(now, f"{root}/loads")
    return changes
