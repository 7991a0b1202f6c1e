"""A lasting staging view shows each load as it lands, and the log says what the load did."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

from farebox.plans import landing_effects, staging, staging_views
from farebox.sources.tables import Tables

JAN, FEB = "green_tripdata_2020-01.csv.gz", "green_tripdata_2020-02.csv.gz"


def test_a_shorter_reload_shows_as_lost_trips(spark, root_small):
    arrived = Tables(spark, tempfile.mkdtemp(prefix="arrived-"))
    columns = spark.read.parquet(f"{root_small}/green_trips.parquet").limit(0)
    columns.write.parquet(arrived.path("green_trips"))
    spark.createDataFrame([(i, datetime(2021, 1, i)) for i in (1, 2, 3)],
                          "load_id long, landed_at timestamp").write.parquet(arrived.path("landed_files"))
    view = staging_views.publish(arrived, staging.GREEN, database="landing_test")
    log = landing_effects.LandingLog(spark, view, "green")

    loads = {1: (JAN, [1, 2, 3]), 2: (FEB, [4]), 3: (JAN, [1])}
    for load, (file, days) in loads.items():
        rows = [(1, datetime(2020, 1, day), 10.0 * day, file, load) for day in days]
        given = spark.createDataFrame(rows, "VendorID long, lpep_pickup_datetime timestamp_ntz, "
                                      "total_amount double, source_file string, load_id long")
        (columns.unionByName(given, allowMissingColumns=True)
         .write.mode("append").parquet(arrived.path("green_trips")))
        log.note(load)
    files = spark.createDataFrame([(load, file, datetime(2021, 1, load)) for load, (file, _) in loads.items()],
                                  "load_id long, source_file string, landed_at timestamp")
    got = log.effects(files).orderBy("load_id").collect()
    assert [(r.load_id, r.staged_rows, r.staged_total_amount, r.rows_added) for r in got] == [
        (1, 3, 60, 3), (2, 4, 100, 1), (3, 2, 50, -2)]


def test_a_landing_reads_only_the_months_it_touches(spark):
    columns = "tripid string, pickup_datetime timestamp_ntz, total_amount decimal(38,9)"
    view = lambda rows: spark.createDataFrame(rows, columns).createOrReplaceTempView("noted_trips")
    log = landing_effects.LandingLog(spark, "noted_trips", "green")
    view([("a", datetime(2020, 1, 31, 23), Decimal(1)), ("b", None, Decimal(2))])
    log.note(1, {date(2020, 1, 1), None})
    # February lands; the made-up change to January must not be read again.
    view([("c", datetime(2020, 2, 1), Decimal(4)), ("d", datetime(2020, 1, 1), Decimal(64))])
    log.note(2, {date(2020, 2, 1)})
    files = spark.createDataFrame([(i, JAN, datetime(2021, 1, i)) for i in (1, 2)],
                                  "load_id long, source_file string, landed_at timestamp")
    got = log.effects(files).orderBy("load_id").collect()
    assert [(r.staged_rows, r.staged_total_amount, r.rows_added) for r in got] == [(2, 3, 2), (3, 7, 1)]
