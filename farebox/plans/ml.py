"""Learned models over the fact table, trained and scored with Spark MLlib.

Models train on trips picked up before 2021 and are evaluated on 2021 trips. Trees
(gradient-boosted) need no feature scaling and handle the zone ids and hours as
ordered numeric splits; MLlib bins features and grows trees with distributed
aggregations, so training runs over every training row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import iso_weekday, seconds_between

SPLIT = "2021-01-01 00:00:00"


def _time_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("hour", F.hour("pickup_datetime").cast("double"))
            .withColumn("weekday", iso_weekday("pickup_datetime").cast("double")))


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    return df.where(F.col("pickup_datetime") < cut), df.where(F.col("pickup_datetime") >= cut)


def _gbt_pipeline(features: list[str], label: str, max_iter: int = 20,
                  max_depth: int = 6) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="service_type", outputCol="service_index",
                      handleInvalid="keep"),
        VectorAssembler(inputCols=features + ["service_index"], outputCol="features",
                        handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                     maxIter=max_iter, maxDepth=max_depth, maxBins=64, seed=7),
    ])


TIP_FEATURES = ["fare_amount_d", "trip_distance_d", "extra_d", "mta_tax_d", "tolls_amount_d",
                "improvement_surcharge_d", "congestion_surcharge_d", "passenger_count_d",
                "pickup_locationid_d", "dropoff_locationid_d", "vendorid_d", "ratecodeid_d",
                "hour", "weekday"]


def _as_double(df: DataFrame, cols: list[str], missing: float = -1.0) -> DataFrame:
    """Numeric feature copies; a missing value becomes ``missing``, which trees split
    off as its own branch."""
    for c in cols:
        df = df.withColumn(f"{c}_d", F.coalesce(F.col(c).cast("double"), F.lit(missing)))
    return df


def tip_amount_model(fact: DataFrame) -> DataFrame:
    """Predicted tips of 2021 card trips from a model trained on earlier card trips."""
    card = fact.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    rows = _time_features(_as_double(card, [
        "fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "passenger_count",
        "pickup_locationid", "dropoff_locationid", "vendorid", "ratecodeid"]))
    rows = rows.withColumn("label", F.col("tip_amount").cast("double"))
    train, test = _split(rows)
    model = _gbt_pipeline(TIP_FEATURES, "label").fit(train)
    return model.transform(test).select(
        "service_type", "tripid", "pickup_datetime", F.col("tip_amount").alias("actual_tip"),
        F.col("prediction").cast("double").alias("predicted_tip"))


DURATION_FEATURES = ["pickup_locationid_d", "dropoff_locationid_d", "hour", "weekday",
                     "trip_distance_d", "vendorid_d"]


def trip_duration_model(fact: DataFrame) -> DataFrame:
    """Predicted durations (seconds) of 2021 trips from a model trained on earlier ones."""
    secs = seconds_between("pickup_datetime", "dropoff_datetime")
    rows = fact.withColumn("duration", secs).where(F.col("duration").between(1, 14_400))
    rows = _time_features(_as_double(rows, ["pickup_locationid", "dropoff_locationid",
                                            "trip_distance", "vendorid"]))
    rows = rows.withColumn("label", F.col("duration").cast("double"))
    train, test = _split(rows)
    model = _gbt_pipeline(DURATION_FEATURES, "label").fit(train)
    return model.transform(test).select(
        "service_type", "tripid", "pickup_datetime",
        F.col("duration").cast("bigint").alias("actual_seconds"),
        F.col("prediction").cast("double").alias("predicted_seconds"))


def mean_absolute_error(df: DataFrame, actual: str, predicted: str) -> float:
    """Mean absolute difference between the actual and predicted columns."""
    return df.agg(F.avg(F.abs(F.col(actual).cast("double") - F.col(predicted)))).first()[0]


def fare_anomaly_scores(fact: DataFrame, threshold: float = 6.0) -> DataFrame:
    """How unusual each trip's fare is given distance, duration, zones and time.

    Per service a linear model of the fare on distance, duration and hour gives the
    expected fare; the residual is scaled by the median absolute residual of trips
    from the same pickup zone (a robust, zone-aware spread), so a score of k means k
    typical deviations. Trips scoring above ``threshold`` are flagged as suspect.
    """
    secs = seconds_between("pickup_datetime", "dropoff_datetime")
    rows = (_time_features(fact)
            .withColumn("distance", F.col("trip_distance").cast("double"))
            .withColumn("minutes", (secs / 60.0).cast("double"))
            .withColumn("fare", F.col("fare_amount").cast("double"))
            .where(F.col("fare").isNotNull()))
    scored = None
    for service in ("green", "yellow"):
        part = rows.where(F.col("service_type") == service)
        pipe = Pipeline(stages=[
            VectorAssembler(inputCols=["distance", "minutes", "hour"], outputCol="features",
                            handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="fare",
                             predictionCol="expected_fare", loss="huber", maxIter=50)])
        # Huber loss bears with refunds and absurd distances; only missing values are left out.
        fitted = pipe.fit(part.dropna(subset=["distance", "minutes", "hour"]))
        out = fitted.transform(part)
        scored = out if scored is None else scored.unionByName(out)
    resid = F.col("fare") - F.col("expected_fare")
    spread = (scored.groupBy("service_type", "pickup_locationid")
              .agg(F.percentile_approx(F.abs(resid), 0.5, 1000).alias("mad")))
    joined = scored.join(spread, ["service_type", "pickup_locationid"], "left")
    score = F.abs(resid) / F.greatest(F.col("mad"), F.lit(0.5))
    return joined.select(
        "service_type", "tripid", "pickup_datetime", "pickup_locationid", "dropoff_locationid",
        F.col("fare_amount"), F.col("expected_fare").cast("double").alias("expected_fare"),
        score.cast("double").alias("anomaly_score"),
        (score > threshold).alias("suspect"))


def zone_hour_demand_forecast(fact: DataFrame, half_life_weeks: float = 4.0) -> DataFrame:
    """Hourly pickups per zone for the month after the data ends.

    The data's end is the latest pickup month holding at least 1% of the monthly
    average volume (so stray far-future timestamps do not move it). Each zone's
    forecast for an hour is its weighted mean pickups in the same weekday and hour over
    the whole history, hours without pickups counted as zero. A week's weight halves every
    ``half_life_weeks``, so recent demand leads but no zone with a past pickup is left out.
    """
    month = F.trunc(F.col("pickup_datetime").cast("date"), "MM")
    monthly = fact.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("n"))
    avg_n = monthly.agg(F.avg("n").alias("avg_n"))
    end_month = (monthly.join(avg_n).where(F.col("n") >= 0.01 * F.col("avg_n"))
                 .agg(F.max("m").alias("end_month")))
    end = end_month.first().end_month
    f_start = F.add_months(F.lit(end), 1).cast("timestamp_ntz")
    f_end = F.add_months(F.lit(end), 2).cast("timestamp_ntz")
    known = fact.select(F.col("pickup_locationid").alias("zone"), "pickup_datetime")
    hist = known.where(F.col("pickup_datetime") < f_start)
    age = F.floor((F.datediff(f_start, "pickup_datetime") - 1) / 7)
    fade = 0.5 ** (1 / half_life_weeks)
    profile = (hist.groupBy("zone", iso_weekday("pickup_datetime").alias("weekday"),
                            F.hour("pickup_datetime").alias("hour"))
               .agg((F.sum(F.pow(F.lit(fade), age)) * (1 - fade)).alias("forecast")))
    zones = known.select("zone").where("zone IS NOT NULL").distinct()
    hours = (zones.select("zone", F.explode(F.sequence(f_start, f_end, F.expr("INTERVAL 1 HOUR")))
                          .alias("hour_start"))
             .where(F.col("hour_start") < f_end))
    keyed = hours.select("zone", "hour_start", iso_weekday("hour_start").alias("weekday"),
                         F.hour("hour_start").alias("hour"))
    return (keyed.join(profile, ["zone", "weekday", "hour"], "left")
            .select(F.col("zone").cast("bigint").alias("locationid"), "hour_start",
                    F.coalesce("forecast", F.lit(0.0)).cast("double").alias("forecast_pickups")))

