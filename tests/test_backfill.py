"""A stopped backfill goes on where it was: same lake, finished months untouched."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.sources import backfill, lake
from farebox.sources.tables import Tables


class FewTrips(Tables):
    """Four made-up months of green trips: one file landed twice, one month without a file."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        rows = [(datetime(2020, m, d), f"green_tripdata_2020-0{m}.csv.gz", load)
                for m, d, load in [(1, 1, 1), (1, 2, 1), (2, 1, 2), (2, 1, 3), (2, 1, 3), (4, 9, 4)]]
        given = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, source_file string, load_id long")
        green = super().table("green_trips").limit(0).unionByName(given, allowMissingColumns=True)
        landed = spark.createDataFrame([(i, datetime(2021, 1, i)) for i in (1, 2, 3, 4)],
                                       "load_id long, landed_at timestamp")
        self._cache = {"green_trips": green, "landed_files": landed}


def run(tables, root, last="2020-04"):
    out = backfill.continue_backfill(tables, root, "2020-01", last, services=("green",))
    return sorted((r.period, r.load_id, r.row_count, r.landed_by_run) for r in out.collect())


def files(root):
    return {(d, f, os.path.getmtime(f"{d}/{f}")) for d, _, names in os.walk(root) for f in names}


@pytest.fixture
def tables(spark, root_small):
    return FewTrips(spark, root_small)


def test_continue_after_a_stop(spark, tables):
    root = tempfile.mkdtemp(prefix="backfill-")
    assert run(tables, root, "2020-01") == [("2020-01", 1, 2, 1)]
    # The run was stopped while it wrote February: one of its two rows is there, uncommitted.
    part = tables.green.where("load_id = 3").limit(1)
    lake.write_lake(lake.with_file_partitions(lake.typed(part, "green")), f"{root}/lake")
    january = files(f"{root}/lake/taxitype=green/year=2020/month=1")

    assert run(tables, root) == [("2020-01", 1, 2, 1), ("2020-02", 3, 2, 2), ("2020-04", 4, 1, 2)]
    assert files(f"{root}/lake/taxitype=green/year=2020/month=1") == january

    everything = files(root)
    assert len(run(tables, root)) == 3
    assert files(root) == everything

    unbroken = tempfile.mkdtemp(prefix="backfill-")
    assert [r[:3] for r in run(tables, unbroken)] == [r[:3] for r in run(tables, root)]
    assert {r[3] for r in run(tables, unbroken)} == {1}


def test_no_file_in_the_window(spark, tables):
    root = tempfile.mkdtemp(prefix="backfill-")
    out = backfill.continue_backfill(tables, root, "2018-01", "2018-02", services=("green",))
    assert out.where(F.lit(True)).count() == 0


def test_the_trips_are_read_as_often_for_many_months_as_for_one(spark, tables, monkeypatch):
    reads = []
    trips = Tables.trips
    monkeypatch.setattr(Tables, "trips", lambda self, service: reads.append(service) or trips(self, service))
    for last in ("2020-01", "2020-04"):
        reads.append(last)
        run(tables, tempfile.mkdtemp(prefix="backfill-"), last)
    assert reads == ["2020-01", "green", "2020-04", "green"]
