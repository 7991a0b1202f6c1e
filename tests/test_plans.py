"""Physical plans: joins to small sides are broadcast, the dedup limit runs before its
shuffle, filters reach the scan, and no Python runs inside the core queries."""

import pytest

from farebox.jobs import quality, reports, serving
from farebox.plans import models, staging
from farebox.plans.reports import daily_trip_counts
from farebox.sources.tables import Tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_zones_by_broadcast(spark, root_small):
    plan = _plan(models.fact(Tables(spark, root_small), corrected=True))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 4


def test_dedup_limits_before_shuffle(spark, root_small):
    plan = _plan(serving.stage_yellow_trips(spark, root_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(VendorID)" in plan


def test_fact_is_shuffled_once_for_dedup_and_months(spark, root_small, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_RANGE", 100)
    plan = _plan(models.fact(Tables(spark, root_small)))
    assert plan.count("Exchange rangepartitioning(") == 2  # green and yellow
    assert "hashpartitioning(VendorID" not in plan


def fact_as_built(spark, root):
    return models.fact(Tables(spark, root))


@pytest.mark.parametrize("job", [fact_as_built, serving.monthly_zone_revenue, quality.quality_report,
                                 reports.daily_trip_counts, reports.zone_coverage_gaps])
def test_no_python_in_core_plans(spark, root_small, job):
    plan = _plan(job(spark, root_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, root_small):
    plan = _plan(daily_trip_counts(fact_as_built(spark, root_small)))
    assert "ehail_fee" not in plan


def test_reports_read_the_stored_fact(spark, root_small):
    plan = _plan(reports.daily_trip_counts(spark, root_small))
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Window" not in plan
    assert "ReadSchema: struct<service_type:string,pickup_datetime" in plan and "tolls_amount" not in plan


def test_broadcast_budget_counts_bytes(spark):
    from farebox.operators import joins
    narrow = spark.range(1000).select("id")
    wide = spark.range(1000).selectExpr("id", "array_repeat(repeat('x', 10), 50) AS a")
    assert joins.is_small(narrow)
    assert joins.row_bound(wide) < joins.row_bound(narrow)
    assert not joins.is_small(wide, max_rows=10)
    assert not joins.is_small(spark.range(3_000_000))
