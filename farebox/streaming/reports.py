"""Streaming reports over arriving trip rows.

  hourly_zone_pickups  tumbling one-hour windows of pickup time per zone, both services
  dedup_trips          the first arrival of each (vendor, pickup) key, never twice
  base_sessions        for-hire dispatch bursts per base, 30 idle minutes apart
  quality_monitor      running check failures per landed file
  late_trip_alerts     rows far behind the stream's event-time watermark

No row is dropped as late: windowed counts and sessions keep their state (RocksDB,
in the checkpoint), so the result counts every row whatever its arrival order.
Counts are emitted in update mode into a log of changed rows; sessions, which Spark
emits only in complete mode, are re-emitted whole into a versioned result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.expressions import ACCEPTED_PAYMENT_TYPES, normalise_base
from ..operators.joins import is_small, maybe_broadcast
from .common import UpdateLog, VersionedTable, use_rocksdb_state


def _start(df: DataFrame, handle, checkpoint: str, mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def _to_versions(table: VersionedTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
    return handle


HOURLY_KEYS = ["window_start", "PULocationID"]
MONITOR_KEYS = ["source_file"]


def _to_log(log: UpdateLog):
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
    return handle


def hourly_zone_pickups(yellow: DataFrame, green: DataFrame, out_root: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pickups per zone and pickup hour, split by service.

    Update mode: each batch emits the (hour, zone) groups it changed with their new
    totals into an ``UpdateLog`` at ``out_root``; ``UpdateLog.current`` is the result.
    """
    use_rocksdb_state(yellow.sparkSession)
    rows = (yellow.select(F.col("tpep_pickup_datetime").alias("pickup"), "PULocationID",
                          F.lit("yellow").alias("service"))
            .unionByName(green.select(F.col("lpep_pickup_datetime").alias("pickup"),
                                      "PULocationID", F.lit("green").alias("service"))))
    agg = (rows.groupBy(F.window("pickup", "1 hour").alias("w"), "PULocationID")
           .agg(F.count(F.when(F.col("service") == "yellow", 1)).alias("yellow_pickups"),
                F.count(F.when(F.col("service") == "green", 1)).alias("green_pickups"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "PULocationID", "yellow_pickups", "green_pickups"))
    log = UpdateLog(yellow.sparkSession, out_root, HOURLY_KEYS)
    return _start(agg, _to_log(log), checkpoint, "update", available_now)


def dedup_trips(yellow: DataFrame, out_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """First arrival of each (VendorID, pickup) key, appended to a Parquet sink.

    The seen keys live in the state store (RocksDB) and the sink's commit log makes
    each batch's files visible exactly once, so no key is emitted twice, also across
    restarts.
    """
    use_rocksdb_state(yellow.sparkSession)
    out = (yellow.where(F.col("VendorID").isNotNull())
           .dropDuplicates(["VendorID", "tpep_pickup_datetime"])
           .select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                   "source_file"))
    w = (out.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def base_sessions(fhv: DataFrame, out_root: str, checkpoint: str, gap: str = "30 minutes",
                  available_now: bool = True) -> StreamingQuery:
    """Sessions of pickups per normalised base: a gap over ``gap`` starts a new one;
    a session ends ``gap`` after its last pickup."""
    use_rocksdb_state(fhv.sparkSession)
    rows = fhv.select(normalise_base("dispatching_base_num").alias("base"), "pickup_datetime")
    agg = (rows.groupBy("base", F.session_window("pickup_datetime", gap).alias("s"))
           .agg(F.count(F.lit(1)).alias("trips"), F.min("pickup_datetime").alias("first"),
                F.max("pickup_datetime").alias("last"))
           .select("base", F.col("first").alias("session_start"),
                   (F.col("last") + F.expr(f"INTERVAL {gap}")).alias("session_end"), "trips"))
    table = VersionedTable(fhv.sparkSession, out_root)
    return _start(agg, _to_versions(table), checkpoint, "complete", available_now)


def quality_monitor(yellow: DataFrame, green: DataFrame, zones: DataFrame, out_root: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running failure counts per landed file (stream-static joins to the zone ids),
    emitted in update mode into an ``UpdateLog`` at ``out_root``."""
    use_rocksdb_state(yellow.sparkSession)
    cols = ["source_file", "VendorID", "PULocationID", "DOLocationID", "payment_type"]
    rows = yellow.select(*cols).unionByName(green.select(*cols))
    ids = (zones.where(F.col("locationid").isNotNull())
           .select(F.col("locationid").cast("bigint").alias("id")).distinct())
    small = is_small(ids)
    pu = maybe_broadcast(ids.toDF("pu_id"), small)
    do = maybe_broadcast(ids.toDF("do_id"), small)
    flagged = (rows.join(pu, F.col("PULocationID") == F.col("pu_id"), "left")
               .join(do, F.col("DOLocationID") == F.col("do_id"), "left"))
    pay = F.col("payment_type")
    agg = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("VendorID").isNull(), 1)).alias("null_vendor"),
        F.count(F.when(F.col("PULocationID").isNotNull() & F.col("pu_id").isNull(), 1))
        .alias("unknown_pickup_zone"),
        F.count(F.when(F.col("DOLocationID").isNotNull() & F.col("do_id").isNull(), 1))
        .alias("unknown_dropoff_zone"),
        F.count(F.when(pay.isNotNull() & ~pay.isin(ACCEPTED_PAYMENT_TYPES), 1))
        .alias("bad_payment_type"))
    log = UpdateLog(yellow.sparkSession, out_root, MONITOR_KEYS)
    return _start(agg, _to_log(log), checkpoint, "update", available_now)


def late_trip_alerts(rows: DataFrame, pickup: str, out_root: str, state_root: str,
                     checkpoint: str, delay: str = "1 hour", lateness: str = "7 days",
                     available_now: bool = True) -> StreamingQuery:
    """Alert on rows whose pickup lies more than ``lateness`` behind the watermark.

    The watermark is the latest pickup seen in earlier batches minus ``delay`` (the
    same rule Spark's event-time watermark follows); it is kept in a versioned state
    table, so a replayed batch sees exactly the watermark it saw before. Alerts of a
    batch are written to their own folder, replaced on replay.
    """
    spark = rows.sparkSession
    state = VersionedTable(spark, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = state.latest_before(batch_id)
        seen = prev.first().max_pickup if prev is not None else None
        batch_max = batch.agg(F.max(pickup).alias("m")).first().m
        if seen is not None:
            seen_text = seen.strftime("%Y-%m-%d %H:%M:%S.%f")
            watermark = F.lit(seen_text).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")
            late = (batch.where(F.col(pickup) < watermark - F.expr(f"INTERVAL {lateness}"))
                    .select("source_file", "load_id", F.col(pickup).alias("pickup_datetime"),
                            watermark.alias("watermark"),
                            (F.timestamp_diff("SECOND", F.col(pickup), watermark) / 3600.0)
                            .alias("hours_behind"),
                            F.lit(batch_id).alias("batch_id")))
            late.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")
        newest = max([m for m in (seen, batch_max) if m is not None], default=None)
        state.write(spark.createDataFrame([(newest,)], "max_pickup timestamp_ntz"), batch_id)

    w = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
