"""Building the serving layer: stored tables, rebuilds and the failing error check."""

import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.jobs import serving as jobs
from farebox.plans import quality, quality_sql, serving_sql, staging, staging_views
from farebox.sources.tables import Tables

from .conftest import assert_same


def test_build_writes_models_then_fails_on_repeated_seed_id(spark, root_small):
    out = tempfile.mkdtemp(prefix="serving-")
    report = jobs.build_serving_models(spark, root_small, out_root=out)
    assert_same(report, quality_sql.QUALITY_REPORT_SQL, root_small)
    assert_same(spark.read.parquet(f"{out}/dm_monthly_zone_revenue"),
                serving_sql.MONTHLY_ZONE_REVENUE_SQL, root_small)
    assert_same(spark.read.parquet(f"{out}/dim_zones"), serving_sql.DIM_ZONES_SQL, root_small)
    fact = spark.read.parquet(f"{out}/fact_trips")
    assert "pickup_month" in fact.columns
    assert_same(fact.drop("pickup_month"), serving_sql.FACT_TRIPS_SQL, root_small)
    first = sorted(tuple(r) for r in fact.collect())
    with pytest.raises(quality.QualityCheckFailed, match="zone_lookup.locationid"):
        quality.raise_on_errors(jobs.build_serving_models(spark, root_small, out_root=out))
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/fact_trips").collect()) == first


def test_staging_views_show_loads_that_land_later(spark, root_small):
    root = tempfile.mkdtemp(prefix="views-")
    for name in ("green_trips", "landed_files"):
        spark.read.parquet(f"{root_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    view = staging_views.publish(Tables(spark, root), staging.GREEN)
    before = spark.table(view).count()
    late = spark.read.parquet(f"{root}/green_trips.parquet").limit(1).select("*").withColumns(
        {"VendorID": F.lit(9).cast("bigint"), "source_file": F.lit("green_tripdata_2022-01.csv.gz")})
    late.write.mode("append").parquet(f"{root}/green_trips.parquet")
    assert spark.table(view).count() == before + 1


def test_staging_views_equal_staging(spark, root_small, root_odd):
    for root in (root_small, root_odd):
        t = Tables(spark, root)
        for spec, staged in ((staging.GREEN, staging.stage_green), (staging.YELLOW, staging.stage_yellow)):
            view, want = spark.table(staging_views.publish(t, spec)), staged(t)
            assert view.dtypes == want.dtypes
            assert view.exceptAll(want).isEmpty() and view.count() == want.count()


def test_dev_build_caps_staging(spark, root_small):
    out = tempfile.mkdtemp(prefix="serving-")
    report = jobs.build_serving_models(spark, root_small, environment="dev", corrected=True,
                                       out_root=out)
    assert spark.table("stg_green_tripdata").count() == 100
    fact = spark.read.parquet(f"{out}/fact_trips")
    assert fact.count() <= 200
    dim = spark.read.parquet(f"{out}/dim_zones")
    assert dim.where(F.col("service_zone") == "Green Zone").count() > 0
    rows = {(r.table_name, r.column_name, r.check_name): r.failures
            for r in report.collect()}
    assert rows[("staged_green", "tripid", "not_null")] == 0


def test_staging_by_time_stores_the_fact_without_a_second_shuffle(spark, root_small, monkeypatch):
    monkeypatch.setattr(staging_views, "ROWS_PER_RANGE", 100)
    tables = Tables(spark, root_small)
    staged = spark.table(staging_views.publish(tables, staging.YELLOW, by_time=True))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(tpep_pickup_datetime" in plan
    assert "hashpartitioning(VendorID" not in plan
    assert staged.exceptAll(staging.stage_yellow(tables)).isEmpty()
