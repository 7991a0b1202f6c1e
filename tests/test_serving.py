"""Staging and serving models against their reference SQL, plus hand-made edge cases."""

import pytest

from farebox.jobs import serving as jobs
from farebox.plans import serving_sql as sql

from .conftest import assert_same

CASES = [
    ("stage_green_trips", sql.STAGED_GREEN_SQL),
    ("stage_yellow_trips", sql.STAGED_YELLOW_SQL),
    ("seed_zone_lookup", sql.SEED_ZONES_SQL),
    ("dim_zones", sql.DIM_ZONES_SQL),
    ("dim_zones_corrected", sql.DIM_ZONES_CORRECTED_SQL),
    ("fact_trips", sql.FACT_TRIPS_SQL),
    ("fact_trips_corrected", sql.FACT_TRIPS_CORRECTED_SQL),
    ("monthly_zone_revenue", sql.MONTHLY_ZONE_REVENUE_SQL),
    ("monthly_zone_revenue_corrected", sql.MONTHLY_ZONE_REVENUE_CORRECTED_SQL),
    ("staging_dev_sample", sql.STAGING_DEV_SAMPLE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, root_small, name, query):
    assert_same(getattr(jobs, name)(spark, root_small), query, root_small)


@pytest.mark.parametrize("name,query", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_model_matches_reference_sql_on_odd_rows(spark, root_odd, name, query):
    assert_same(getattr(jobs, name)(spark, root_odd), query, root_odd)


def test_dedup_keeps_first_row_under_any_partitioning(spark):
    import datetime as dt
    from farebox.plans import staging

    t0 = dt.datetime(2020, 1, 1, 8, 0)
    cols = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
            "passenger_count long, trip_distance double, RatecodeID long, store_and_fwd_flag string, "
            "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
            "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
            "total_amount double, congestion_surcharge double, source_file string, load_id long")
    base = [1, t0, t0, 1, 1.0, 1, "N", 1, 1, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, None, "f", 1]
    rows = []
    for fare in (9.0, 5.0, None, 7.0):
        r = list(base)
        r[10] = fare
        rows.append(tuple(r))
    df = spark.createDataFrame(rows, cols)
    for n in (1, 3, 7):
        kept = staging.kept_rows(df.repartition(n), staging.YELLOW).collect()
        assert len(kept) == 1 and kept[0].fare_amount == 5.0
    staged = staging.shape_staged(staging.kept_rows(df, staging.YELLOW), staging.YELLOW).first()
    assert staged.tripid == staged.tripid.lower() and len(staged.tripid) == 32
    assert staged.trip_type == 1 and staged.payment_type_description == "CC"


def test_trip_key_known_value(spark):
    import datetime as dt
    from farebox.functions.expressions import trip_key
    df = spark.createDataFrame([(1, dt.datetime(2019, 1, 1, 0, 46, 40))],
                               "v long, t timestamp_ntz")
    assert df.select(trip_key("v", "t").alias("k")).first().k == "9f9bcd97bcc55c380be321291f7973d5"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dst = spark.createDataFrame([(1, dt.datetime(2020, 3, 8, 2, 30))], "v long, t timestamp_ntz")
        k_ny = dst.select(trip_key("v", "t").alias("k")).first().k
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    k_utc = dst.select(trip_key("v", "t").alias("k")).first().k
    assert k_ny == k_utc


def test_mean_distance_rounds_half_up(spark):
    from decimal import Decimal
    from farebox.functions.aggregates import mean_decimal
    df = spark.createDataFrame([(Decimal("1"),), (Decimal("1"),), (Decimal("0"),)],
                               "x decimal(38,9)")
    assert df.agg(mean_decimal("x").alias("m")).first().m == Decimal("0.666666667")
