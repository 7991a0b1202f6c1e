"""Raw and staged trip checks against reference SQL and hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from farebox.jobs import raw_checks as jobs
from farebox.jobs import serving
from farebox.plans import raw_checks as rc
from farebox.plans import raw_checks_sql as sql

from .conftest import assert_same

CASES = [
    ("duplicate_trip_keys", sql.DUPLICATE_TRIP_KEYS_SQL),
    ("cross_service_key_collisions", sql.CROSS_SERVICE_KEY_COLLISIONS_SQL),
    ("stray_pickup_dates", sql.STRAY_PICKUP_DATES_SQL),
    ("reconcile_file_counts", sql.RECONCILE_FILE_COUNTS_SQL),
    ("speed_outliers", sql.SPEED_OUTLIERS_SQL),
    ("fare_consistency_check", sql.FARE_CONSISTENCY_CHECK_SQL),
    ("fhv_base_monthly_trips", sql.FHV_BASE_MONTHLY_TRIPS_SQL),
    ("fhv_borough_pickups", sql.FHV_BOROUGH_PICKUPS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, root_small, name, query):
    assert_same(getattr(jobs, name)(spark, root_small), query, root_small)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql_on_odd_rows(spark, root_odd, name, query):
    assert_same(getattr(jobs, name)(spark, root_odd), query, root_odd)


def test_reconcile_laws(spark, root_small):
    rows = jobs.reconcile_file_counts(spark, root_small).collect()
    for r in rows:
        assert r.staged_rows + r.null_vendor_rows <= r.lake_rows <= r.raw_rows
    for service, stage in (("green", serving.stage_green_trips),
                           ("yellow", serving.stage_yellow_trips)):
        assert sum(r.staged_rows for r in rows if r.service == service) == \
            stage(spark, root_small).count()


def test_stratified_sample_bounds_and_repeatability(spark, root_mid):
    staged = jobs.staging.staged_both(jobs.Tables(spark, root_mid))
    a = jobs.stratified_trip_sample(spark, root_mid)
    b = jobs.stratified_trip_sample(spark, root_mid)
    assert sorted(r.tripid + r.taxitype for r in a.collect()) == \
        sorted(r.tripid + r.taxitype for r in b.collect())
    assert a.subtract(staged).count() == 0
    month = F.trunc(F.col("pickup_datetime").cast("date"), "MM")
    n = {(r.taxitype, r.m): r["count"] for r in staged.groupBy("taxitype", month.alias("m")).count().collect()}
    k = {(r.taxitype, r.m): r["count"] for r in a.groupBy("taxitype", month.alias("m")).count().collect()}
    for key, total in n.items():
        assert abs(k.get(key, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 2
    other = jobs.stratified_trip_sample(spark, root_mid, seed=7)
    assert sorted(r.tripid for r in other.collect()) != sorted(r.tripid for r in a.collect())


def test_validate_and_quarantine_adds_up(spark, root_small):
    got = {(r.taxitype, r.reason): r.row_count
           for r in jobs.validate_and_quarantine_trips(spark, root_small).collect()}
    t = jobs.Tables(spark, root_small)
    for spec in rc.SERVICES_WITH_STAGING:
        current = rc.current_by_service(t, spec).count()
        assert sum(v for (s, _), v in got.items() if s == spec.name) == current
        assert got[(spec.name, "null_vendor")] == \
            rc.current_by_service(t, spec).where(F.col("VendorID").isNull()).count()


def test_classify_hand_rows(spark):
    cols = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
            "passenger_count long, trip_distance double, RatecodeID long, store_and_fwd_flag string, "
            "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
            "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
            "total_amount double, congestion_surcharge double, source_file string, load_id long")
    import datetime as dt
    t0 = dt.datetime(2020, 1, 1, 8, 0, 0)
    t1 = dt.datetime(2020, 1, 1, 8, 10, 0)
    base = [1, t0, t1, 1, 1.0, 1, "N", 1, 1, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 0.0,
            "yellow_tripdata_2020-01.csv.gz", 1]

    def row(**kw):
        r = list(base)
        names = [c.split()[0] for c in cols.split(", ")]
        for k, v in kw.items():
            r[names.index(k)] = v
        return tuple(r)

    rows = [row(), row(),                      # exact repeat: one kept, one duplicate
            row(VendorID=None),                # no vendor
            row(tpep_pickup_datetime=t1, PULocationID=999),     # unknown pickup
            row(tpep_pickup_datetime=t1, fare_amount=1.0),      # same key, kept? no: 999 row sorts after
            row(tpep_pickup_datetime=dt.datetime(2020, 1, 2), payment_type=7)]
    df = spark.createDataFrame(rows, cols).withColumn("_row_id", F.monotonically_increasing_id())
    zones = spark.createDataFrame([(1,), (264,)], "locationid long")
    got = sorted(r.reason for r in rc.classify_trips(df, zones, rc.YELLOW).collect())
    assert got == sorted(["accepted", "duplicate_key", "null_vendor", "unknown_pickup_zone",
                          "accepted", "bad_payment_type"])


@pytest.mark.parametrize("root_name", ["root_small", "root_odd"])
def test_quarantine_counts_match_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(jobs.validate_and_quarantine_trips(spark, root),
                sql.VALIDATE_AND_QUARANTINE_TRIPS_SQL, root)


def test_quarantine_keeps_the_same_repeat_in_every_reading(spark, root_small):
    green = spark.read.parquet(f"{root_small}/green_trips.parquet").where("VendorID = 1").limit(1)
    fees = [green.withColumn("ehail_fee", F.lit(fee).cast("double")) for fee in (2.0, 1.0, None)]
    zones = green.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("locationid"))
    for order in (fees, fees[::-1]):
        rows = order[0].unionByName(order[1]).unionByName(order[2]).withColumn("payment_type", F.lit(1))
        got = {r.ehail_fee: r.reason for r in rc.classify_trips(rows, zones.distinct(), rc.GREEN).collect()}
        assert got == {1.0: "accepted", 2.0: "duplicate_key", None: "duplicate_key"}


def test_duplicate_keys_uses_more_tasks_for_more_trips(spark, root_small, monkeypatch):
    current = spark.read.parquet(f"{root_small}/green_trips.parquet")
    monkeypatch.setattr(rc, "ROWS_PER_RANGE", 50)
    tasks = -(-current.count() // 50)
    assert tasks > 8 and rc.duplicate_keys(current, rc.GREEN).rdd.getNumPartitions() == tasks
