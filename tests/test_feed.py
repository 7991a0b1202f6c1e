"""Landing and loading whole CSV files from hand-written lines."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.sources import feed, sampled_load

JAN, FEB = "raw/b1/green_tripdata_2019-01.csv.gz", "raw/b1/green_tripdata_2019-02.csv.gz"
AGAIN, CAR = "raw/b2/green_tripdata_2019-01.csv.gz", "raw/b1/fhv_tripdata_2019-01.csv.gz"
# Made-up files: other column orders, quotes, carriage returns, and lines that do not load.
FILES = {
    JAN: ['"Trip_Type","vendorid","lpep_pickup_datetime","store_and_fwd_flag","total_amount"\r',
          '1.0,2,2019-01-05 10:00:00,"N",12.50\r', 'NA,,2019-01-05 10:00:01,"a,""b""",\r', "\r",
          "1,2,2019-01-05 10:00:00,N,ERR\r", "1,2,2019-01-05\r", "1.5,2,2019-01-05 10:00:00,N,1\r"],
    AGAIN: ["VendorID,total_amount", "7,1", "7,1", ""],
    FEB: ["VendorID,total_amount"],
    CAR: ["dispatching_base_num,pickup_datetime,SR_Flag", "b1 ,2019-01-31 23:59:59,1",
          ",2019-02-30 00:00:00,1"],
}


def lines_of(spark, files):
    return spark.createDataFrame([(f, i, line) for f, lines in files.items()
                                  for i, line in enumerate(lines, 1)],
                                 "file_name string, line_no long, line string")


def test_landing_binds_by_name_and_quarantines_the_rest(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    feed.land_files(lines_of(spark, FILES), f"{root}/lake", f"{root}/quarantine")
    got = {(r.file_name, r.line_no): r for r in feed.landed_rows(spark, f"{root}/lake").collect()}
    assert set(got) == {(JAN, 2), (JAN, 3), (AGAIN, 2), (AGAIN, 3), (CAR, 2)}
    row = got[JAN, 2]
    assert (row.taxitype, row.year, row.month, row.VendorID, row.trip_type, row.total_amount,
            row.store_and_fwd_flag) == ("green", 2019, 1, 2, 1, 12.5, "N")
    assert row.pickup_datetime == datetime(2019, 1, 5, 10) and row.dropoff_datetime is None
    row = got[JAN, 3]
    assert (row.trip_type, row.VendorID, row.total_amount, row.store_and_fwd_flag) == (
        None, None, None, 'a,"b"')
    assert (got[CAR, 2].dispatching_base_num, got[CAR, 2].SR_Flag) == ("b1 ", 1)
    bad = {(r.file_name, r.line_no): r.reason
           for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert bad == {(JAN, 5): "unparsable", (JAN, 6): "field_count", (JAN, 7): "unparsable",
                   (CAR, 3): "unparsable"}


def test_landing_a_month_again_replaces_only_that_month(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    land = lambda files: feed.land_files(lines_of(spark, files), f"{root}/lake", f"{root}/quarantine")
    land(FILES | {FEB: ["VendorID", "3"]})
    land({JAN: ["VendorID", "x"], FEB: ["VendorID"]})  # nothing of these months loads now
    assert {(r.file_name, r.line_no) for r in feed.landed_rows(spark, f"{root}/lake").collect()} == {
        (CAR, 2)}
    bad = spark.read.parquet(f"{root}/quarantine").where("taxitype = 'green'").collect()
    assert [(r.file_name, r.line) for r in bad] == [(JAN, "x")]


@pytest.mark.parametrize("text", ["", ",", "a,b", ",a,", '"a,b",c', '"",""', '"a""b"', '"a"b,c', 'x"y"'])
def test_split_fields(spark, text):
    got = spark.createDataFrame([(text + "\r",)], "line string").select(
        feed.split_fields(F.col("line"))).first()[0]
    want = {'"a,b",c': ["a,b", "c"], '"",""': ["", ""], '"a""b"': ['a"b'], '"a"b,c': ['"a"b', "c"]}
    assert got == want.get(text, text.split(","))


def test_a_file_loads_whole_or_not_at_all(spark):
    files = {"a": ["n,t,x", *["1,2019-01-01 00:00:00,"] * 3, "1.0,2019-01-01 00:00:01,z", "cut"],
             "b": ["n,t", "1,x", "2,y", "3,z", "1.5,w"], "c": ["n"], "d": ['"T","N"', "2.5,7"]}
    root = tempfile.mkdtemp(prefix="sampled-")
    report = sampled_load.load_files(lines_of(spark, files), root, sample=3)
    got = {(r.file_name, r.column_name): tuple(r)[3:] for r in report.collect()}
    assert got == {
        ("a", "n"): ("bigint", 0, True, 4), ("a", "t"): ("timestamp_ntz", 0, True, 4),
        ("a", "x"): ("string", 0, True, 1), ("b", "n"): ("bigint", 1, False, 0),
        ("b", "t"): ("string", 0, False, 0), ("c", "n"): ("string", 0, True, 0),
        ("d", "T"): ("double", 0, True, 1), ("d", "N"): ("bigint", 0, True, 1)}
    stored = {}
    for number in range(3):
        for r in spark.read.parquet(f"{root}/schema={number}").collect():
            stored.setdefault(r.file_name, []).append(r.asDict())
    assert len(stored["a"]) == 4 and set(stored) == {"a", "d"}
    assert {r["n"] for r in stored["a"]} == {1}
    assert stored["d"] == [{"file_name": "d", "N": 7, "T": 2.5}]
