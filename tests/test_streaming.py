"""Streaming building blocks on rows built here: versioned results, landing that
keeps the newest load whatever the arrival order, and first-arrival dedup."""

import datetime as dt
import tempfile


from farebox.streaming import landing, reports
from farebox.streaming.common import VersionedTable, read_arrivals, run_to_completion

FHV = ("dispatching_base_num string, pickup_datetime timestamp_ntz, "
       "dropOff_datetime timestamp_ntz, PUlocationID long, DOlocationID long, SR_Flag long, "
       "Affiliated_base_number string, source_file string, load_id long")
LANDED = "load_id long, landed_at timestamp"


def _fhv_rows(load, n, month=3):
    t = dt.datetime(2019, month, 1, 8, 0)
    return [("B1", t + dt.timedelta(minutes=i), None, 1, 2, None, None,
             f"fhv_tripdata_2019-{month:02d}.csv.gz", load) for i in range(n)]


def test_versioned_table_latest_before(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, root)
    assert table.latest() is None
    for b in (0, 1, 2):
        table.write(spark.createDataFrame([(b,)], "v long"), b)
    assert table.latest().first().v == 2
    assert table.latest_before(2).first().v == 1
    table.write(spark.createDataFrame([(9,)], "v long"), 1)
    assert table.latest_before(2).first().v == 9


def test_landing_keeps_newest_load_in_any_order(spark):
    landed = spark.createDataFrame([(1, dt.datetime(2021, 1, 1)), (2, dt.datetime(2021, 1, 2))],
                                   LANDED)
    for order in ((1, 2), (2, 1)):
        work = tempfile.mkdtemp(prefix="land-")
        manifest = VersionedTable(spark, f"{work}/lake/_manifest/fhv")
        rows = {1: _fhv_rows(1, 3), 2: _fhv_rows(2, 5)}
        for batch_id, load in enumerate(order):
            batch = spark.createDataFrame(rows[load], FHV)
            landing.land_batch(batch, batch_id, "fhv", landed, f"{work}/lake", manifest)
        part = spark.read.parquet(f"{work}/lake/taxitype=fhv/year=2019/month=3")
        assert part.count() == 5 and {r.load_id for r in part.select("load_id").collect()} == {2}
        # Replaying the last batch changes nothing.
        landing.land_batch(spark.createDataFrame(rows[order[-1]], FHV), len(order) - 1, "fhv",
                           landed, f"{work}/lake", manifest)
        assert spark.read.parquet(f"{work}/lake/taxitype=fhv/year=2019/month=3").count() == 5


def test_stream_dedup_and_sessions(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    schema = spark.createDataFrame([], FHV).schema
    rows = _fhv_rows(7, 3) + [("b1 ", dt.datetime(2019, 3, 1, 9, 0), None, None, None, None,
                               None, "fhv_tripdata_2019-03.csv.gz", 7)]
    spark.createDataFrame(rows, FHV).write.parquet(f"{work}/in")
    stream = read_arrivals(spark, f"{work}/in", schema)
    run_to_completion(reports.base_sessions(stream, f"{work}/out", f"{work}/ckpt"))
    got = sorted((r.base, str(r.session_start), str(r.session_end), r.trips)
                 for r in VersionedTable(spark, f"{work}/out").latest().collect())
    assert got == [("B1", "2019-03-01 08:00:00", "2019-03-01 08:32:00", 3),
                   ("B1", "2019-03-01 09:00:00", "2019-03-01 09:30:00", 1)]


def test_update_log_keeps_latest_row_per_key(spark):
    from farebox.streaming.common import UpdateLog
    root = tempfile.mkdtemp(prefix="updates-")
    log = UpdateLog(spark, root, ["k"])
    log.write(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], "k string, n long"), 0)
    log.write(spark.createDataFrame([("a", 3), (None, 6)], "k string, n long"), 1)
    log.write(spark.createDataFrame([("b", 2)], "k string, n long"), 2)
    log.write(spark.createDataFrame([("b", 2)], "k string, n long"), 2)
    got = sorted((r.k or "", r.n) for r in log.current().collect())
    assert got == [("", 6), ("a", 3), ("b", 2)]


def test_update_log_compacts_without_losing_rows(spark):
    from farebox.streaming.common import UpdateLog
    root = tempfile.mkdtemp(prefix="updates-")
    log = UpdateLog(spark, root, ["k"], compact_every=2)
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    log.write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    log.write(spark.createDataFrame([("c", 1)], "k string, n long"), 2)
    log.write(spark.createDataFrame([("b", 5)], "k string, n long"), 3)
    log.write(spark.createDataFrame([("b", 5)], "k string, n long"), 3)
    import os
    assert {"base=1", "base=3"} <= set(os.listdir(root))
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 2), ("b", 5), ("c", 1)]
