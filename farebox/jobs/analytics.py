"""Jobs for the graph ranking and the learned models, which read the stored corrected fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import graph, ml
from ..session import checkpoint_root
from .serving import current_fact


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return current_fact(spark, root)


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of zones in the pickup-to-dropoff trip graph."""
    checkpoint_root(spark)
    return graph.zone_flow_pagerank(_fact(spark, root))


def tip_amount_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted tips of 2021 card trips (model trained on earlier trips)."""
    return ml.tip_amount_model(_fact(spark, root))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted durations of 2021 trips (model trained on earlier trips)."""
    return ml.trip_duration_model(_fact(spark, root))


def fare_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly score of every trip's fare given distance, duration and zone."""
    return ml.fare_anomaly_scores(_fact(spark, root))


def zone_hour_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per zone forecast for the month after the data ends."""
    return ml.zone_hour_demand_forecast(_fact(spark, root))
