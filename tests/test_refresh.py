"""A refreshed mart equals a fresh one, and only months that changed are written."""

import os
import tempfile
from datetime import datetime

from farebox.plans import refresh

JAN, FEB = "green_tripdata_2020-01.csv.gz", "green_tripdata_2020-02.csv.gz"


def files(root, month):
    folder = f"{root}/mart/month={month}"
    return {f for f in os.listdir(folder) if f.endswith(".parquet")}


def test_refresh_after_a_file_landed_again(spark, root_small):
    read = lambda name: spark.read.parquet(f"{root_small}/{name}.parquet")
    empty, zones = read("yellow_trips").limit(0), read("zone_lookup")
    all_columns = read("green_trips").limit(0)
    landed = spark.createDataFrame([(i, datetime(2021, 1, i)) for i in (1, 2, 3)],
                                   "load_id long, landed_at timestamp")

    def trips(*rows):
        given = spark.createDataFrame(rows, "VendorID long, lpep_pickup_datetime timestamp_ntz, "
                                      "PULocationID long, total_amount double, source_file string, load_id long")
        return {"green": all_columns.unionByName(given, allowMissingColumns=True), "yellow": empty}

    jan, stray, feb = datetime(2020, 1, 5), datetime(2019, 12, 31), datetime(2020, 2, 1)
    old = [(1, jan, 4, 10.0, JAN, 1), (1, stray, 4, 5.0, JAN, 1), (1, feb, 4, 7.0, FEB, 2)]
    root = tempfile.mkdtemp(prefix="mart-")
    refresh.store_mart(trips(*old), landed, zones, root)
    kept = files(root, "2020-02-01")

    new = trips(*old, (1, jan, 4, 10.0, JAN, 3), (2, jan, 4, 1.0, JAN, 3))
    got = refresh.refresh_mart(new, landed, zones, root)
    assert got.columns == ["revenue_zone", "revenue_month", "service_type", "trips_before",
                           "trips_after", "total_amount_before", "total_amount_after"]
    assert {tuple(r)[1:] for r in got.collect()} == {
        (datetime(2020, 1, 1), "green", 1, 2, 10, 11), (datetime(2019, 12, 1), "green", 1, None, 5, None)}
    stored = spark.read.parquet(f"{root}/mart")
    fresh = refresh.build_mart(new, landed, zones)
    assert stored.select(*fresh.columns).exceptAll(fresh).isEmpty() and stored.count() == fresh.count()
    assert files(root, "2020-02-01") == kept
    assert refresh.refresh_mart(new, landed, zones, root).isEmpty()
