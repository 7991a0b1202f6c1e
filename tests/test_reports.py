"""Reports against reference SQL; approximate reports against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from farebox.jobs import reports as jobs
from farebox.plans import reports_sql as sql

from .conftest import assert_same

CASES = [
    ("daily_trip_counts", sql.DAILY_TRIP_COUNTS_SQL),
    ("zone_pair_flows", sql.ZONE_PAIR_FLOWS_SQL),
    ("borough_pair_flows", sql.BOROUGH_PAIR_FLOWS_SQL),
    ("borough_revenue_rollup", sql.BOROUGH_REVENUE_ROLLUP_SQL),
    ("payment_mix_by_month", sql.PAYMENT_MIX_BY_MONTH_SQL),
    ("tip_rate_by_zone", sql.TIP_RATE_BY_ZONE_SQL),
    ("trip_duration_stats", sql.TRIP_DURATION_STATS_SQL),
    ("hourly_pickup_profile", sql.HOURLY_PICKUP_PROFILE_SQL),
    ("airport_trip_share", sql.AIRPORT_TRIP_SHARE_SQL),
    ("vendor_monthly_summary", sql.VENDOR_MONTHLY_SUMMARY_SQL),
    ("month_over_month_zone_revenue", sql.MONTH_OVER_MONTH_ZONE_REVENUE_SQL),
    ("zone_revenue_rank", sql.ZONE_REVENUE_RANK_SQL),
    ("top_zones_by_revenue", sql.TOP_ZONES_BY_REVENUE_SQL),
    ("running_daily_revenue", sql.RUNNING_DAILY_REVENUE_SQL),
    ("service_share_by_borough", sql.SERVICE_SHARE_BY_BOROUGH_SQL),
    ("congestion_surcharge_by_month", sql.CONGESTION_SURCHARGE_BY_MONTH_SQL),
    ("monthly_service_summary", sql.MONTHLY_SERVICE_SUMMARY_SQL),
    ("zone_coverage_gaps", sql.ZONE_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, root_small, name, query):
    assert_same(getattr(jobs, name)(spark, root_small), query, root_small)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, root_odd, name, query):
    assert_same(getattr(jobs, name)(spark, root_odd), query, root_odd)


def _fact(spark, root):
    return jobs._fact(spark, root)


def test_approx_distinct_within_bounds(spark, root_mid):
    got = jobs.approx_distinct_trips_per_zone(spark, root_mid)
    exact = (_fact(spark, root_mid)
             .groupBy("service_type",
                      F.trunc(F.col("pickup_datetime").cast("date"), "MM")
                      .cast("timestamp_ntz").alias("revenue_month"), "pickup_locationid")
             .agg(F.count_distinct("tripid").alias("exact"), F.count("*").alias("trips")))
    rows = got.join(exact, ["service_type", "revenue_month", "pickup_locationid"]).collect()
    assert len(rows) == got.count() == exact.count()
    errs = []
    for r in rows:
        assert r.trips == r["trips"]
        if r.exact <= 100:
            assert r.approx_distinct_tripids == r.exact
        err = abs(r.approx_distinct_tripids - r.exact) / r.exact
        assert err <= 0.15
        errs.append(err)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_error(spark, root_mid):
    got = {(r.service_type, r.revenue_month): r
           for r in jobs.approx_fare_quantiles(spark, root_mid).collect()}
    fact = _fact(spark, root_mid).where(F.col("total_amount").isNotNull())
    groups = (fact.groupBy("service_type",
                           F.trunc(F.col("pickup_datetime").cast("date"), "MM")
                           .cast("timestamp_ntz").alias("revenue_month"))
              .agg(F.sort_array(F.collect_list(F.col("total_amount").cast("double"))).alias("v"))
              .collect())
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.service_type, g.revenue_month)]
        n = len(g.v)
        assert r.n == n
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_zone_pairs_exact_counts(spark, root_mid):
    got = jobs.approx_top_zone_pairs(spark, root_mid).collect()
    exact = {(r.service_type, r.pickup_locationid, r.dropoff_locationid): r["count"]
             for r in _fact(spark, root_mid)
             .groupBy("service_type", "pickup_locationid", "dropoff_locationid").count().collect()}
    for service in {k[0] for k in exact}:
        mine = sorted((r for r in got if r.service_type == service), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        counts = sorted((v for k, v in exact.items() if k[0] == service), reverse=True)
        assert [r.approx_trips for r in mine] == counts[:20]
        for r in mine:
            assert exact[(service, r.pickup_locationid, r.dropoff_locationid)] == r.approx_trips
