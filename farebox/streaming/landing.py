"""Landing arriving trip files into the lake, and keeping the revenue mart current.

Each arriving load is a file of one service-month. A batch keeps, per file, its
newest load (by ``landed_at`` in the landing log) and lands it only if it is newer
than the load the lake already holds for that file, according to a manifest of
(file, load, landed_at) rewritten by every batch. Landing is a dynamic partition
overwrite of the file's month, so a newer load replaces an older one whatever order
the loads arrive in, and replaying a batch after a crash rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.expressions import file_month, file_year
from ..operators.joins import is_small, maybe_broadcast
from ..plans import serving, staging
from ..sources import lake as lake_io
from .common import VersionedTable, read_arrivals

MANIFEST_COLUMNS = ["source_file", "load_id", "landed_at", "pickup_months"]


def _newer_loads(batch: DataFrame, landed: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Per file in the batch, its newest load if newer than the manifest's."""
    log = landed.select("load_id", "landed_at")
    loads = (batch.select("source_file", "load_id").distinct()
             .join(maybe_broadcast(log, is_small(log)), "load_id", "left"))
    best = (loads.groupBy("source_file")
            .agg(F.max_by(F.struct("load_id", "landed_at"),
                          F.struct("landed_at", "load_id")).alias("b"))
            .select("source_file", "b.load_id", "b.landed_at"))
    if manifest is None:
        return best
    held = manifest.select("source_file", F.col("load_id").alias("held_load"),
                           F.col("landed_at").alias("held_at"))
    cmp = best.join(held, "source_file", "left")
    newer = (F.col("held_load").isNull()
             | (F.struct("landed_at", "load_id") > F.struct("held_at", "held_load")))
    return cmp.where(newer).select("source_file", "load_id", "landed_at")


def land_batch(batch: DataFrame, batch_id: int, service: str, landed: DataFrame,
               lake_root: str, manifest: VersionedTable) -> tuple[DataFrame, DataFrame | None]:
    """Land a batch's newer loads; returns (winning loads, manifest before the batch).

    The manifest also records the pickup months each landed load holds (a set bounded
    by the calendar), so later batches can find the files of a month without reading
    the lake.
    """
    before = manifest.latest_before(batch_id)
    winners = _newer_loads(batch, landed, before.drop("pickup_months")
                           if before is not None else None)
    keys = winners.select("source_file", "load_id")
    rows = batch.join(maybe_broadcast(keys, is_small(keys)), ["source_file", "load_id"],
                      "left_semi")
    lake_io.write_lake(lake_io.with_file_partitions(lake_io.typed(rows, service)), lake_root)
    pickup = staging.SERVICES[service].pickup
    months = (rows.groupBy("source_file", "load_id")
              .agg(F.collect_set(_month_date(pickup)).alias("pickup_months")))
    winners = winners.join(months, ["source_file", "load_id"], "left")
    after = winners if before is None else (
        before.join(winners.select("source_file"), "source_file", "left_anti")
        .unionByName(winners))
    manifest.write(after.select(*MANIFEST_COLUMNS), batch_id)
    return manifest.read(batch_id).join(keys, ["source_file", "load_id"], "left_semi"), before


def stream_files_to_lake(spark: SparkSession, arrivals: str, schema, service: str,
                         landed: DataFrame, lake_root: str, checkpoint: str,
                         max_files_per_trigger: int = 10,
                         available_now: bool = True) -> StreamingQuery:
    """Start landing one service's arriving files into the lake."""
    manifest = VersionedTable(spark, f"{lake_root}/_manifest/{service}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, service, landed, lake_root, manifest)

    writer = (read_arrivals(spark, arrivals, schema, max_files_per_trigger)
              .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _month_date(pickup: str):
    return F.trunc(F.col(pickup).cast("date"), "MM")


def stream_monthly_zone_revenue(spark: SparkSession, arrivals: str, schema, service: str,
                                landed: DataFrame, zones: DataFrame, lake_root: str,
                                mart_root: str, checkpoint: str,
                                max_files_per_trigger: int = 10,
                                available_now: bool = True) -> StreamingQuery:
    """Keep one service's share of the monthly zone revenue mart current.

    A batch lands its newer loads, then recomputes the mart rows of the pickup months
    those loads touch (months of the new rows and of the rows they replace): a trip's
    dedup key holds its pickup time, so staging a month needs only that month's rows.
    The recomputed months replace their old rows in a new version of the service's
    mart, which withdraws everything a replaced load contributed.
    """
    spec = staging.SERVICES[service]
    manifest = VersionedTable(spark, f"{lake_root}/_manifest/{service}")
    mart = VersionedTable(spark, f"{mart_root}/{service}")
    dim = serving.dim_zones(serving.seed_zones(zones))

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = manifest.latest_before(batch_id)
        winners, _ = land_batch(batch, batch_id, service, landed, lake_root, manifest)
        touched = winners.select("source_file", "pickup_months")
        if prior is not None:
            replaced = prior.join(winners.select("source_file"), "source_file", "left_semi")
            touched = touched.unionByName(replaced.select("source_file", "pickup_months"))
        months = sorted(r.m for r in touched.select(F.explode("pickup_months").alias("m"))
                        .distinct().collect())
        previous = mart.latest_before(batch_id)
        if not months:
            if previous is not None:
                mart.write(previous, batch_id)
            return
        # Files holding any affected month, from the manifest: their month partitions
        # are the only lake folders read.
        holders = (manifest.read(batch_id)
                   .where(F.arrays_overlap("pickup_months",
                                           F.array(*[F.lit(m) for m in months])))
                   .select(file_year("source_file").alias("y"),
                           file_month("source_file").alias("mo")).distinct().collect())
        parts = [(r.y, r.mo) for r in holders]
        part_filter = F.lit(False)
        for y, mo in parts:
            part_filter = part_filter | ((F.col("year") == y) & (F.col("month") == mo))
        lake_rows = (lake_io.read_service(spark, lake_root, service).where(part_filter)
                     .where(_month_date(spec.pickup).isin(months)))
        staged = staging.shape_staged(staging.kept_rows(lake_rows, spec), spec)
        empty = staged.limit(0)
        green, yellow = (staged, empty) if service == "green" else (empty, staged)
        fresh = serving.monthly_zone_revenue(serving.fact_trips(green, yellow, dim))
        if previous is None:
            out = fresh
        else:
            keep = previous.where(~F.col("revenue_month").cast("date").isin(months))
            out = keep.unionByName(fresh)
        mart.write(out, batch_id)

    writer = (read_arrivals(spark, arrivals, schema, max_files_per_trigger)
              .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_mart(spark: SparkSession, mart_root: str, services=("green", "yellow")) -> DataFrame:
    """The latest version of each service's mart, together."""
    parts = [VersionedTable(spark, f"{mart_root}/{s}").latest() for s in services]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
