"""Reports read the stored fact, which follows its input tables."""

import os
import shutil
import tempfile

from farebox.jobs import reports, serving
from farebox.plans import models
from farebox.session import tables_root
from farebox.sources.tables import Tables


def fact_files(spark):
    folder = f"{tables_root(spark)}/fact_trips_corrected"
    return {f for _, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_fact_is_built_once_and_again_after_its_inputs_change(spark, root_small):
    root = tempfile.mkdtemp(prefix="inputs-")
    for name in serving.FACT_INPUTS:
        shutil.copy(f"{root_small}/{name}.parquet", f"{root}/{name}.parquet")
    trips = lambda: sum(r.trips for r in reports.daily_trip_counts(spark, root).collect())
    before, files = trips(), fact_files(spark)
    assert trips() == before and fact_files(spark) == files

    green = spark.read.parquet(f"{root_small}/green_trips.parquet")
    os.remove(f"{root}/green_trips.parquet")
    green.limit(0).write.parquet(f"{root}/green_trips.parquet")
    assert 0 < trips() < before and not fact_files(spark) & files


def test_stored_fact_equals_a_fresh_one(spark, root_odd):
    stored = serving.current_fact(spark, root_odd)
    fresh = models.fact(Tables(spark, root_odd), corrected=True)
    assert stored.dtypes == fresh.dtypes
    assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()


def test_fact_moves_and_stores_no_more_than_it_needs(spark, root_small):
    tables = Tables(spark, root_small)
    rows = models.fact(tables)._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in rows.splitlines() if "RepartitionByExpression" in line]
    ordered = [line for line in rows.splitlines() if "Window [" in line]
    assert len(moved) == len(ordered) == 2 and not any("source_file" in line for line in ordered)
    serving.fact_trips_corrected(spark, root_small)
    assert all(f.endswith(".zstd.parquet") for f in fact_files(spark))
