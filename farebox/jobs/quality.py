"""Jobs for the data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import quality, staging
from ..sources.tables import Tables


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The eleven checks on staged trips and the zone seed, one row each."""
    t = Tables(spark, root)
    return quality.quality_report(staging.stage_green(t), staging.stage_yellow(t), t.zones)


def check_zone_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose pickup or dropoff id is missing from the seed, one per role."""
    t = Tables(spark, root)
    return quality.zone_relationship_failures(staging.staged_both(t), t.zones)


def check_payment_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Payment codes outside 1..6 per service, with their staged row counts."""
    return quality.payment_type_failures(staging.staged_both(Tables(spark, root)))


def check_seed_unique(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids listed more than once in the seed."""
    return quality.seed_duplicates(Tables(spark, root).zones)
