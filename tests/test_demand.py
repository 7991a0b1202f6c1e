"""Overlapping trips, for-hire facts, the month manifest and the seed file, on small rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from farebox.jobs import ingest, reports, serving
from farebox.plans import demand, for_hire, publishing
from farebox.sources import manifest, seed_csv

MIDNIGHT = datetime(2020, 3, 7)
TRIPS = ("service_type string, pickup_locationid bigint, dropoff_locationid bigint, "
         "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")


def at(hours: float) -> datetime:
    return MIDNIGHT + timedelta(hours=hours)


@pytest.fixture(scope="module")
def random_trips():
    rng, rows = random.Random(5), []
    for _ in range(150):
        start = at(rng.randrange(0, 96 * 4) / 4)
        end = start + timedelta(minutes=15 * rng.choice([-1, 0, 1, 2, 3, 9, 200]))
        rows.append((rng.choice(["green", "yellow"]), rng.choice([1, 1, 2]), rng.choice([1, 2, None]),
                     rng.choice([start] * 9 + [None]), rng.choice([end] * 9 + [None])))
    return rows + rows[:5]


def peaks(df) -> dict:
    return {(r.service_type, r.day): (r.peak_trips, r.peak_at) for r in df.collect()}


def test_peaks_match_a_count_at_every_quarter_hour(spark, random_trips):
    expected = {}
    for service in ("green", "yellow"):
        for quarter in range(0, 24 * 4 * 8):
            moment = at(quarter / 4)
            n = sum(s == service and a is not None and b is not None and a <= moment < b
                    for s, _, _, a, b in random_trips)
            if n > expected.get((service, moment.date()), (0,))[0]:
                expected[service, moment.date()] = n, moment
    assert peaks(demand.peak_in_progress(spark.createDataFrame(random_trips, TRIPS))) == expected


def test_long_trip_counts_on_days_without_changes(spark):
    trips = spark.createDataFrame([("fhv", 1, 1, at(23), at(24 * 3)), ("fhv", 1, 1, at(1), at(1))],
                                  TRIPS)
    days = [MIDNIGHT + timedelta(days=i) for i in range(3)]
    assert peaks(demand.peak_in_progress(trips)) == {
        ("fhv", days[0].date()): (1, at(23)), ("fhv", days[1].date()): (1, days[1]),
        ("fhv", days[2].date()): (1, days[2])}


@pytest.mark.parametrize("wait", [300, 900, 3600])
def test_shareable_trips_match_all_pairs(spark, random_trips, wait):
    trips, shared = Counter(), Counter()
    for i, (_, a, b, t, _) in enumerate(random_trips):
        trips[a, b] += 1
        shared[a, b] += b is not None and t is not None and any(
            i != j and (a, b) == (c, d) and u is not None and abs((t - u).total_seconds()) <= wait
            for j, (_, c, d, u, _) in enumerate(random_trips))
    found = demand.ride_share_potential(spark.createDataFrame(random_trips, TRIPS), wait).collect()
    assert {(r.pickup_locationid, r.dropoff_locationid): (r.trips, r.shareable_trips)
            for r in found} == {k: (n, shared[k]) for k, n in trips.items()}


def test_for_hire_trips_are_kept_once_each(spark):
    trips = spark.createDataFrame(
        [(" b1 ", at(1), at(2), 7, None, 1, "B2"), ("B1", at(1), None, 99, 7, None, None)],
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
        "PUlocationID bigint, DOlocationID bigint, SR_Flag bigint, Affiliated_base_number string")
    seed = spark.createDataFrame([(Decimal(7), "Queens", "Astoria", "x")] * 2,
                                 "locationid decimal(38,9), borough string, zone string, "
                                 "service_zone string")
    assert sorted(map(tuple, for_hire.fact_fhv_trips(trips, seed).collect()), key=str) == [
        ("B1", "B2", at(1), at(2), 7, "Queens", "Astoria", None, None, None, True),
        ("B1", None, at(1), None, 99, None, None, 7, "Queens", "Astoria", False)]


def test_manifest_marks_the_latest_load(spark):
    name = "yellow_tripdata_2020-03.csv.gz"
    trips = spark.createDataFrame([(name, 1, at(1)), (name, 2, at(1)), (name, 2, at(2)),
                                   (name, 2, at(24 * 40))],
                                  "source_file string, load_id bigint, pickup_datetime timestamp_ntz")
    landed = spark.createDataFrame([(1, at(50)), (2, at(60)), (3, at(70))],
                                   "load_id bigint, landed_at timestamp_ntz")
    rows = manifest.month_manifest(trips, landed).orderBy("load_id", "pickup_month").collect()
    assert [tuple(r) for r in rows] == [
        ("yellow", name, 1, datetime(2020, 3, 1), 1, False),
        ("yellow", name, 2, datetime(2020, 3, 1), 2, True),
        ("yellow", name, 2, datetime(2020, 4, 1), 1, True)]


def test_seed_file_keeps_texts_as_written(spark):
    lines = ['"Zone","LocationID",Borough,"service_zone"\r', '"A, ""B""",1,NA," N/A "\r', "",
             'Église,2,"",x', 'Église,2,"",x']
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    assert [tuple(r) for r in seed_csv.zone_seed(df).orderBy("locationid").collect()] == [
        (Decimal(1), "NA", 'A, "B"', " N/A "), (Decimal(2), None, "Église", "x"),
        (Decimal(2), None, "Église", "x")]
    assert seed_csv.zone_seed(df.limit(0)).count() == 0


def test_jobs_run_on_odd_rows(spark, root_odd):
    fact = serving.fact_fhv_trips(spark, root_odd)
    months = ingest.lake_month_manifest(spark, root_odd)
    kept = months.where("in_lake and service = 'fhv'").agg({"row_count": "sum"}).first()[0]
    assert fact.count() == kept > 0
    assert serving.load_zone_seed_csv(spark, root_odd).count() > 0
    assert reports.peak_trips_in_progress(spark, root_odd).count() > 0
    share = reports.ride_share_potential(spark, root_odd)
    assert share.where("shareable_trips = 1 or shareable_trips > trips").count() == 0


def test_overnight_positions_match_a_replay(spark, random_trips):
    """Replays each day's events in order, dropoffs first, counting the vehicles that lack."""
    events = {}
    for service, pickup, dropoff, a, b in random_trips:
        if a is not None and b is not None and a < b:
            events.setdefault((service, pickup, a.date()), []).append((a, 1))
            events.setdefault((service, dropoff, b.date()), []).append((b, 0))
    expected = {}
    for key, moments in events.items():
        free = needed = 0
        for _, is_pickup in sorted(moments):
            free += -1 if is_pickup else 1
            needed = max(needed, -free)
        pickups = sum(p for _, p in moments)
        if pickups:
            expected[key] = pickups, len(moments) - pickups, needed
    got = demand.overnight_positions(spark.createDataFrame(random_trips, TRIPS))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == expected


def test_published_groups(spark):
    """Three trips a group: two hours of one day join up, boroughs catch the rest."""
    trips = [(1, 2, at(8.1), 1)] * 3 + [(1, 2, at(9), 1)] * 2 + [(1, 2, at(10), 1)]
    trips += [(1, 2, at(40), 1), (3, 2, at(50), 1), (3, 2, at(60), None), (9, None, None, 1)]
    trips = spark.createDataFrame(trips, "pickup_locationid long, dropoff_locationid long, "
                                  "pickup_datetime timestamp_ntz, total_amount long")
    trips = trips.withColumn("total_amount", trips.total_amount.cast("decimal(38,9)"))
    zones = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (3, "A")], "locationid long, borough string")
    got = publishing.publishable_groups(trips, zones, smallest=3)
    assert {tuple(r) for r in got.collect()} == {
        ("zone_hour", at(8), "A", "B", 1, 2, 3, 3), ("zone_day", at(0), "A", "B", 1, 2, 3, 3),
        ("borough_month", datetime(2020, 3, 1), "A", "B", None, None, 3, 2)}
