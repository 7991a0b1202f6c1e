"""Zone versions: against reference SQL, and a history that grows by one delivery at a time."""

import tempfile
from datetime import datetime

import pytest

from farebox.jobs import serving
from farebox.plans import zone_history
from farebox.plans.zone_history_sql import ZONE_HISTORY_REVENUE_SQL

from .conftest import assert_same, data_dir

DAYS = [datetime(2020, 1, day) for day in (1, 2, 3, 4)]
LISTED = "row_id long, delivered_at timestamp_ntz, locationid long, borough string, zone string, service_zone string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same(serving.zone_history_revenue(spark, data_dir(scale)), ZONE_HISTORY_REVENUE_SQL,
                data_dir(scale))


def copies(spark):
    """Four deliveries: zone 1 is renamed and renamed back, zone 2 is missing once."""
    one = ["Docks", "Docks ", "Docks", "Docks"]
    rows = [(10 * i, day, 1, "Queens", name, "Boro Zone") for i, (day, name) in enumerate(zip(DAYS, one))]
    rows += [(10 * i + 1, DAYS[i], 2, "Bronx", "Hill", "Boro Zone") for i in (0, 2, 3)]
    rows += [(-1, DAYS[3], 1, "Queens", "Old name", "Boro Zone")]  # listed twice: the later row counts
    return spark.createDataFrame(rows, LISTED)


EXPECTED = {(1, DAYS[0], DAYS[1], "Docks"), (1, DAYS[1], DAYS[2], "Docks "), (1, DAYS[2], None, "Docks"),
            (2, DAYS[0], DAYS[1], "Hill"), (2, DAYS[2], None, "Hill")}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 1, 0, 2, 3]])
def test_deliveries_taken_in_one_by_one_in_any_order(spark, order):
    root = tempfile.mkdtemp(prefix="zones-") + "/copies"
    for i in order:
        zone_history.take_in(copies(spark).where(f"delivered_at = '{DAYS[i]}'"), root)
    versions = zone_history.zone_versions(spark, root)
    got = versions.select("locationid", "valid_from", "valid_to", "zone").collect()
    assert len(got) == len(EXPECTED) and {tuple(r) for r in got} == EXPECTED


def test_a_trip_at_the_change_belongs_to_the_new_version(spark):
    root = tempfile.mkdtemp(prefix="zones-") + "/copies"
    zone_history.take_in(copies(spark), root)
    trips = spark.createDataFrame(
        [(1, DAYS[1], 2), (1, datetime(2019, 1, 1), 4), (2, DAYS[1], 8), (1, DAYS[3], 16), (None, DAYS[3], 32)],
        "pickup_locationid long, pickup_datetime timestamp_ntz, total_amount int")
    got = zone_history.revenue_by_version(zone_history.zone_versions(spark, root), trips).collect()
    assert {(r.locationid, r.valid_from, r.trips, r.total_amount) for r in got} == {
        (1, DAYS[0], 0, None), (1, DAYS[1], 1, 2), (1, DAYS[2], 1, 16), (2, DAYS[0], 0, None), (2, DAYS[2], 0, None)}
