"""Data checks against reference SQL, and planted failures on rows built here."""

import pytest

from farebox.jobs import quality as jobs
from farebox.plans import quality, quality_sql as sql

from .conftest import assert_same

CASES = [
    ("quality_report", sql.QUALITY_REPORT_SQL),
    ("check_zone_relationship", sql.CHECK_ZONE_RELATIONSHIP_SQL),
    ("check_payment_type_values", sql.CHECK_PAYMENT_TYPE_VALUES_SQL),
    ("check_seed_unique", sql.CHECK_SEED_UNIQUE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, root_small, name, query):
    assert_same(getattr(jobs, name)(spark, root_small), query, root_small)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql_on_odd_rows(spark, root_odd, name, query):
    assert_same(getattr(jobs, name)(spark, root_odd), query, root_odd)


STAGED_SCHEMA = ("taxitype string, tripid string, pickup_locationid bigint, "
                 "dropoff_locationid bigint, payment_type bigint")


def test_planted_failures(spark):
    zones = spark.createDataFrame(
        [(1, "A", "a", "Boro Zone"), (264, "Unknown", "NV", "N/A"),
         (264, "Unknown", "NV", "N/A")],
        "locationid long, borough string, zone string, service_zone string")
    green = spark.createDataFrame(
        [("green", "a", 1, 1, 5), ("green", "a", 264, 999, 7),
         ("green", "a", None, 1, 7), ("green", None, 999, 1, None),
         ("green", None, 1, 1, 1)], STAGED_SCHEMA)
    yellow = spark.createDataFrame([], STAGED_SCHEMA)
    report = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status)
              for r in quality.quality_report(green, yellow, zones).collect()}
    assert len(report) == 11
    assert report[("staged_green", "tripid", "unique")] == (1, "warn")
    assert report[("staged_green", "tripid", "not_null")] == (2, "warn")
    assert report[("staged_green", "pickup_locationid", "relationships")] == (1, "warn")
    assert report[("staged_green", "dropoff_locationid", "relationships")] == (1, "warn")
    assert report[("staged_green", "payment_type", "accepted_values")] == (1, "warn")
    assert report[("staged_yellow", "tripid", "unique")] == (0, "pass")
    assert report[("zone_lookup", "locationid", "unique")] == (1, "error")
    with pytest.raises(quality.QualityCheckFailed, match="zone_lookup.locationid"):
        quality.raise_on_errors(quality.quality_report(green, yellow, zones))


def test_seed_duplicates_reports_disagreement(spark):
    zones = spark.createDataFrame(
        [(7, "A", "x", "Boro Zone"), (7, "A", "x", "Boro Zone"),
         (8, "A", "x", "Boro Zone"), (8, "A", "y", "Boro Zone"), (9, "B", "z", "N/A")],
        "locationid long, borough string, zone string, service_zone string")
    got = {r.locationid: (r.row_count, r.identical)
           for r in quality.seed_duplicates(zones).collect()}
    assert got == {7: (2, True), 8: (2, False)}


def test_relationship_roles(spark):
    zones = spark.createDataFrame([(1,), (264,)], "locationid long")
    staged = spark.createDataFrame(
        [("green", "t1", 264, 999, 1), ("yellow", "t2", None, 266, 1),
         ("yellow", "t3", 1, 1, 1)], STAGED_SCHEMA)
    got = sorted(tuple(r) for r in quality.zone_relationship_failures(staged, zones)
                 .select("taxitype", "tripid", "role", "locationid").collect())
    assert got == [("green", "t1", "dropoff", 999), ("yellow", "t2", "dropoff", 266)]
