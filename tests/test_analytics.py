"""Graph ranking against a brute-force power iteration; models against their
baselines on held-out 2021 trips; forecasts and anomaly scores for shape and sense."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.jobs import analytics as jobs
from farebox.operators.graph import pagerank
from farebox.plans import ml


def brute_pagerank(edges, d=0.85, tol=1e-12):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += r[i] * m[i] / out[i]
        dangling = r[out == 0].sum()
        new = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(new - r).sum() < tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_matches_brute_force(spark):
    # A small made-up graph with a self-loop, parallel weights and a dangling node.
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (3, 4, 5), (1, 4, 1), (5, 1, 2)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_zone_flow_pagerank_reads_the_trips_once(spark, root_small):
    assert jobs.zone_flow_pagerank(spark, root_small).inputFiles() == []


def test_zone_flow_pagerank_counts_and_sum(spark, root_small):
    out = jobs.zone_flow_pagerank(spark, root_small).collect()
    fact = jobs._fact(spark, root_small)
    assert abs(sum(r["rank"] for r in out) - 1) < 1e-8
    assert sum(r.pickups for r in out) == fact.count() == sum(r.dropoffs for r in out)
    edges = [(r.pickup_locationid, r.dropoff_locationid, r["count"]) for r in
             fact.groupBy("pickup_locationid", "dropoff_locationid").count().collect()]
    want = brute_pagerank(edges)
    for r in out:
        assert abs(r["rank"] - want[r.locationid]) < 1e-8


def _median_baseline(train, test, col):
    med = train.agg(F.percentile(F.col(col).cast("double"), 0.5)).first()[0]
    return test.agg(F.avg(F.abs(F.col(col).cast("double") - med))).first()[0]


@pytest.mark.parametrize("name,actual,predicted,label_filter,ratio", [
    ("tip_amount_model", "actual_tip", "predicted_tip", "tip", 0.8),
    ("trip_duration_model", "actual_seconds", "predicted_seconds", "duration", 0.7),
])
def test_model_beats_median_baseline(spark, root_mid, name, actual, predicted, label_filter,
                                     ratio):
    out = getattr(jobs, name)(spark, root_mid).cache()
    fact = jobs._fact(spark, root_mid)
    cut = F.lit(ml.SPLIT).cast("timestamp_ntz")
    if label_filter == "tip":
        rows = fact.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
        col = "tip_amount"
    else:
        rows = fact.withColumn("secs", F.timestamp_diff("SECOND", "pickup_datetime",
                                                        "dropoff_datetime")) \
            .where(F.col("secs").between(1, 14_400))
        col = "secs"
    train, test = rows.where(F.col("pickup_datetime") < cut), rows.where(F.col("pickup_datetime") >= cut)
    assert out.count() == test.count()
    assert ml.mean_absolute_error(out, actual, predicted) <= ratio * _median_baseline(train, test, col)


def test_forecast_covers_next_month(spark, root_small):
    out = jobs.zone_hour_demand_forecast(spark, root_small)
    r = out.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"),
                F.min("forecast_pickups").alias("lo")).first()
    assert r.lo >= 0
    assert r.a.day == 1 and r.a.hour == 0 and r.b.hour == 23
    per_zone = out.groupBy("locationid").count().select("count").distinct().collect()
    assert len(per_zone) == 1


def test_anomaly_scores_flag_planted_fare(spark, root_small):
    scores = jobs.fare_anomaly_scores(spark, root_small)
    assert scores.count() == jobs._fact(spark, root_small).where(
        F.col("fare_amount").isNotNull()).count()
    assert scores.where(F.col("anomaly_score") < 0).count() == 0
    neg = scores.where(F.col("fare_amount") < -10).select("anomaly_score").collect()
    assert all(r.anomaly_score > 3 for r in neg)
