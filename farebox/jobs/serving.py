"""Jobs for the staging and serving models.

Staging is published as views. Every other model is stored under ``session.tables_root``, where
each build replaces the one before, and returned as stored. What is derived from the fact or the
mart reads the stored table, which is built anew only after its input tables have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.loads import current_rows
from ..plans import (build, for_hire, models, revenue_lineage, serving, staging,
                     staging_views, zone_history)
from ..session import tables_root, work_dir
from ..sources import seed_csv
from ..sources.tables import Tables


def stored(model: DataFrame, name: str) -> DataFrame:
    """The model, stored in place of its last build."""
    return build.store_model(model, name, tables_root(model.sparkSession))


FACT_INPUTS = ["green_trips", "yellow_trips", "zone_lookup", "landed_files"]


def build_fact(spark: SparkSession, root: str, corrected: bool) -> DataFrame:
    """Build the fact table and store it in place of its last build."""
    t = Tables(spark, root)
    state = build.input_state(t, FACT_INPUTS)
    return build.rebuild_model(models.fact(t, corrected), _named("fact_trips", corrected),
                               tables_root(spark), state)


def current_fact(spark: SparkSession, root: str, corrected: bool = True) -> DataFrame:
    """The stored fact table, built first if it is missing or its inputs have changed."""
    t = Tables(spark, root)
    return build.current_model(spark, _named("fact_trips", corrected), tables_root(spark),
                               build.input_state(t, FACT_INPUTS), lambda: models.fact(t, corrected))


def build_mart(spark: SparkSession, root: str, corrected: bool) -> DataFrame:
    """Build the revenue mart from the stored fact and store it in place of its last build."""
    return stored(serving.monthly_zone_revenue(current_fact(spark, root, corrected)),
                  _named("monthly_zone_revenue", corrected))


def _named(model: str, corrected: bool) -> str:
    return f"{model}_corrected" if corrected else model


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green trips in the 22-column staging shape, published as the view ``stg_green_tripdata``."""
    return spark.table(staging_views.publish(Tables(spark, root), staging.GREEN))


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips in the 22-column staging shape, published as the view ``stg_yellow_tripdata``."""
    return spark.table(staging_views.publish(Tables(spark, root), staging.YELLOW))


def staging_dev_sample(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Development staging: the 100 lowest trip ids of each service."""
    return staging.staged_both(Tables(spark, root), dev_limit=n)


def seed_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone seed with ``locationid`` as decimal(38,9), as stored."""
    return stored(serving.seed_zones(Tables(spark, root).zones), "seed_zone_lookup")


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension as written (relabels ``Bore``, a no-op)."""
    return stored(models.dim(Tables(spark, root), corrected=False), "dim_zones")


def dim_zones_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension relabelling ``Boro Zone`` as ``Green Zone``."""
    return stored(models.dim(Tables(spark, root), corrected=True), "dim_zones_corrected")


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact table as written: dropoff names joined on the pickup id."""
    return build_fact(spark, root, corrected=False)


def fact_trips_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Fact table with dropoff names joined on the dropoff id."""
    return build_fact(spark, root, corrected=True)


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service, from the fact as modelled."""
    return build_mart(spark, root, corrected=False)


def monthly_zone_revenue_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service, from the corrected fact."""
    return build_mart(spark, root, corrected=True)


def revenue_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The landed files behind every revenue figure of the mart as modelled, stored."""
    t = Tables(spark, root)
    return stored(revenue_lineage.revenue_by_file(revenue_lineage.traced_fact(t), t.landed),
                  "revenue_file_lineage")


def zone_history_revenue(spark: SparkSession, root: str,
                         history_root: str | None = None) -> DataFrame:
    """Trips and revenue of every version of every zone, by the version in force at the pickup.

    The delivered zone lists are added to the history under ``history_root``, or to a new one.
    """
    t, history_root = Tables(spark, root), history_root or work_dir(spark, "zone_history")
    zone_history.take_in(t.table("zone_deliveries"), f"{history_root}/copies")
    versions = build.store(zone_history.zone_versions(spark, f"{history_root}/copies"),
                           f"{history_root}/versions")
    return zone_history.revenue_by_version(versions, staging.staged_both(t))


def build_serving_models(spark: SparkSession, root: str, corrected: bool = False,
                         environment: str = "prod", out_root: str | None = None) -> DataFrame:
    """Build the serving layer and run the checks; returns their report.

    Deliver the report, then call ``plans.quality.raise_on_errors`` on it, as the command
    line does: an error-severity failure fails the run that asked for the build.
    """
    out_root = out_root or work_dir(spark, "serving")
    return build.build_serving_models(spark, Tables(spark, root), out_root, corrected,
                                      environment)


def fact_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the for-hire fact table by pickup month; returns the stored rows."""
    t = Tables(spark, root)
    fact = for_hire.fact_fhv_trips(current_rows(t.fhv, t.landed), serving.seed_zones(t.zones))
    return stored(fact, "fact_fhv_trips")


def load_zone_seed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the zone seed from its CSV lines and store it; returns the stored table."""
    seed = seed_csv.zone_seed(Tables(spark, root).table("seed_csv_lines"))
    return stored(seed, "seed_zone_lookup_csv")
