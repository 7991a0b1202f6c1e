"""From CSV files to the mart: stored, named and repeatable."""

import tempfile

from pyspark.sql import functions as F

from farebox.jobs import feed as jobs


def test_a_second_run_changes_no_table(spark, root_small):
    out = tempfile.mkdtemp(prefix="from-csv-")
    first = sorted(map(tuple, jobs.csv_files_to_revenue_mart(spark, root_small, out).collect()), key=str)
    tables = {s: spark.table(f"trips.{s}_tripdata").count() for s in ("yellow", "green", "fhv")}
    again = sorted(map(tuple, jobs.csv_files_to_revenue_mart(spark, root_small, out).collect()), key=str)
    assert first == again and first
    landed = jobs.land_csv_files(spark, root_small)
    assert tables == {r.taxitype: r["count"] for r in landed.groupBy("taxitype").count().collect()}
    assert "pickup_day" in spark.table("trips.green_tripdata").columns


def test_mart_adds_up_to_the_landed_rows(spark, root_small):
    """Each landed trip with a vendor and a known zone counts once per key."""
    out = tempfile.mkdtemp(prefix="from-csv-")
    mart = jobs.csv_files_to_revenue_mart(spark, root_small, out)
    seed = spark.read.parquet(f"{out}/seed_zone_lookup").where("borough <> 'Unknown'")
    times = {int(r.locationid): r["count"] ** 2 for r in seed.groupBy("locationid").count().collect()}
    keys = {}
    for r in jobs.land_csv_files(spark, root_small).where("taxitype <> 'fhv' and VendorID is not null").collect():
        row = [getattr(r, c) for c in ("dropoff_datetime", "PULocationID", "DOLocationID", "RatecodeID",
                                       "store_and_fwd_flag", "passenger_count", "trip_distance")]
        order = [(v is None, v if v is not None else 0) for v in row]
        key = (r.taxitype, r.VendorID, r.pickup_datetime)
        keys[key] = min(keys.get(key, (order, r.PULocationID)), (order, r.PULocationID))
    want = sum(times.get(zone, 0) for _, zone in keys.values())
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == want
