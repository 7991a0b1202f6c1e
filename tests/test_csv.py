"""CSV line parsing, profiling and loading: reference SQL, laws and hand-made lines."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.jobs import csv as jobs
from farebox.sources import csv_files, csv_lines, csv_sql as sql, relational

from .conftest import assert_same

CASES = [
    ("csv_scan", sql.CSV_SCAN_SQL),
    ("csv_row_count", sql.CSV_ROW_COUNT_SQL),
    ("csv_sampled_schema", sql.CSV_SAMPLED_SCHEMA_SQL),
    ("csv_to_relational_append", sql.CSV_TO_RELATIONAL_SQL),
    ("csv_to_relational_replace", sql.CSV_TO_RELATIONAL_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root_small, name, query):
    assert_same(getattr(jobs, name)(spark, root_small), query, root_small)


@pytest.mark.parametrize("name,query", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, root_odd, name, query):
    assert_same(getattr(jobs, name)(spark, root_odd), query, root_odd)


def test_row_count_laws(spark, root_small):
    for r in jobs.csv_row_count(spark, root_small).collect():
        assert r.valid_count <= r.record_count < r.line_count


HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
          "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
GOOD = "1,2020-01-01 10:00:00,2020-01-01 10:10:00,1.0,2.5,1,N,10,20,1,9.5,0.5,0.5,2,0,0.3,12.8,"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, line) for i, (f, n, line) in enumerate(rows)],
        "line_id long, file_name string, line_no long, line string")


def test_hand_lines(spark):
    # Lines made up for the test: a good record, CR ending, NA nulls, a short line,
    # a repeated header, a junk line, a bad date and a reordered header in file b.
    cols = HEADER.split(",")
    reordered = [cols[1], cols[0]] + cols[2:]
    good_b = GOOD.split(",")
    good_b[0], good_b[1] = good_b[1], good_b[0]
    rows = [("a", 1, HEADER), ("a", 2, GOOD + "\r"), ("a", 3, GOOD.replace("1.0,", "NA,", 1)),
            ("a", 4, "1,2020-01-01 10:00:00,x"), ("a", 5, HEADER), ("a", 6, "# junk " + "z" * 50),
            ("a", 7, GOOD.replace("2020-01-01 10:10:00", "2020-02-30 10:10:00")), ("a", 8, ""),
            ("b", 1, ",".join(reordered)), ("b", 2, ",".join(good_b))]
    lines = _lines(spark, rows)
    recs = {(r.file_name, r.line_no): r for r in csv_lines.scan_records(lines).collect()}
    assert set(recs) == {("a", 2), ("a", 3), ("b", 2)}
    assert recs[("a", 2)].passenger_count == 1 and recs[("a", 2)].congestion_surcharge is None
    assert recs[("a", 3)].passenger_count is None
    assert recs[("b", 2)].VendorID == 1 and str(recs[("b", 2)].tpep_pickup_datetime) == \
        "2020-01-01 10:00:00"
    reasons = {(r.file_name, r.line_no): r.reason for r in csv_lines.quarantine(lines).collect()}
    assert reasons == {("a", 1): "header", ("a", 4): "field_count", ("a", 5): "repeated_header",
                       ("a", 6): "field_count", ("a", 7): "unparsable", ("a", 8): "empty",
                       ("b", 1): "header"}
    counts = {r.file_name: tuple(r)[1:] for r in csv_lines.row_counts(lines).collect()}
    assert counts == {"a": (8, 6, 2), "b": (2, 1, 1)}


def test_sampled_schema_values_decide(spark):
    # Made-up lines: the column named like a date holds text, 1.0 makes a double.
    rows = [("f", 1, "id,updated_by,amount,when"), ("f", 2, "1,alice,1.0,2020-01-01 00:00:00"),
            ("f", 3, "2,bob,3,NA"), ("f", 4, "x,y")]
    got = {r.column_name: r.inferred_type
           for r in csv_lines.sampled_schema(_lines(spark, rows)).collect()}
    assert got == {"id": "bigint", "updated_by": "string", "amount": "double",
                   "when": "timestamp_ntz"}
    loaded = csv_lines.load_with_inferred_schema(_lines(spark, rows), "f")
    assert dict(loaded.dtypes)["amount"] == "double" and loaded.count() == 2


def test_append_twice_then_replace(spark):
    db = relational.create_database(spark, "t_rel", tempfile.mkdtemp(prefix="db-"))
    df = spark.createDataFrame([(1, "a"), (2, None)], "VendorID long, Flag string")
    relational.append_rows(df, "trips", database=db)
    relational.append_rows(df, "trips", database=db)
    assert relational.read_table(spark, "trips", database=db).count() == 4
    relational.replace_table(df, "trips", database=db)
    t = relational.read_table(spark, "trips", database=db)
    assert t.count() == 2 and t.columns == ["VendorID", "Flag"]


def test_csv_files_round_trip(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "yellow_tripdata_2020-01.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + "\n" + GOOD + "\n" + GOOD.replace("1.0,", "NA,", 1))
    df = csv_files.read_trip_csv(spark, path, csv_files.service_schema("yellow"))
    rows = df.orderBy(F.col("passenger_count").asc_nulls_last()).collect()
    assert [r.passenger_count for r in rows] == [1, None]
    assert rows[0].source_file == "yellow_tripdata_2020-01.csv"
    out = csv_files.csv_to_parquet(spark, path, os.path.join(d, "out"),
                                   csv_files.service_schema("yellow"))
    assert spark.read.parquet(out).count() == 2
    assert {r.rows for r in csv_files.record_counts(df).collect()} == {2}


def test_csv_files_keep_what_does_not_parse(spark):
    # Records made up for the test: a good one, a bad count and date, and a short one.
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "yellow_tripdata_2020-02.csv")
    bad = GOOD.replace("1.0,", "1.5,", 1).replace("2020-01-01 10:10:00", "2020-02-30 10:10:00")
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, GOOD, bad, "7,2020-01-01 10:00:00"]))
    out = csv_files.csv_to_parquet(spark, path, os.path.join(d, "out"),
                                   csv_files.service_schema("yellow"))
    rows = spark.read.parquet(out)
    assert {(r.VendorID, r.passenger_count, r.trip_distance): r.unparsed for r in rows.collect()} == {
        (1, 1, 2.5): None,
        (1, None, 2.5): {"passenger_count": "1.5", "tpep_dropoff_datetime": "2020-02-30 10:10:00"},
        (7, None, None): {csv_files.BAD_RECORD: "7,2020-01-01 10:00:00"}}
    assert {r.column_name: r.fields for r in csv_files.unparsed_counts(rows).collect()} == {
        "passenger_count": 1, "tpep_dropoff_datetime": 1, csv_files.BAD_RECORD: 1}


@pytest.mark.parametrize("root_name", ["root_small", "root_odd"])
def test_quarantine_matches_reference_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(jobs.csv_quarantine(spark, root), sql.CSV_QUARANTINE_SQL, root)
