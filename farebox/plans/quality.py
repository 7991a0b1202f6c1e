"""The project's data checks on staged trips and the zone seed.

Ten checks (severity warn) cover each staged service: unique and not-NULL trip ids,
pickup and dropoff ids present in the seed, and payment codes in 1..6. One check
(severity error) requires unique seed ids. ``quality_report`` evaluates all eleven.

The staged trips are produced by a shuffle, so the report reads them once: both
services are tagged and unioned, zone lookups are broadcast left joins that flag
orphans, and one grouping-sets aggregation counts per trip id (uniqueness, NULL ids,
orphans) and per bad payment code (accepted values) behind a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ACCEPTED_PAYMENT_TYPES
from ..operators.quality import failure_status, flag_missing_parent, parent_keys

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "severity", "failures",
                  "status"]


class QualityCheckFailed(RuntimeError):
    """Raised when an error-severity check has failures."""


def staged_checks(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """The ten warn checks over staged rows carrying a ``table_name`` column."""
    keys = parent_keys(zones, "locationid")
    flagged = flag_missing_parent(staged, "pickup_locationid", keys, "pu_orphan")
    flagged = flag_missing_parent(flagged, "dropoff_locationid", keys, "do_orphan")
    bad = F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES)
    rows = flagged.select(
        "table_name", "tripid", "pu_orphan", "do_orphan",
        F.when(bad, F.col("payment_type")).alias("bad_payment"))
    grouped = (rows.groupingSets([["table_name", "tripid"], ["table_name", "bad_payment"]],
                                 "table_name", "tripid", "bad_payment")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum("pu_orphan").alias("pu_orphans"),
                    F.sum("do_orphan").alias("do_orphans"),
                    F.grouping_id().alias("gid")))
    by_id = F.col("gid") == 1          # (table_name, tripid) set: bad_payment rolled up
    by_payment = F.col("gid") == 2     # (table_name, bad_payment) set
    totals = grouped.groupBy("table_name").agg(
        F.count(F.when(by_id & F.col("tripid").isNotNull() & (F.col("n") > 1), 1))
        .alias("unique"),
        F.coalesce(F.sum(F.when(by_id & F.col("tripid").isNull(), F.col("n"))), F.lit(0))
        .alias("not_null"),
        F.coalesce(F.sum(F.when(by_id, F.col("pu_orphans"))), F.lit(0))
        .alias("pickup_relationships"),
        F.coalesce(F.sum(F.when(by_id, F.col("do_orphans"))), F.lit(0))
        .alias("dropoff_relationships"),
        F.count(F.when(by_payment & F.col("bad_payment").isNotNull(), 1))
        .alias("accepted_values"),
    )
    stacked = totals.select("table_name", F.expr(
        "stack(5, 'tripid', 'unique', `unique`, 'tripid', 'not_null', not_null, "
        "'pickup_locationid', 'relationships', pickup_relationships, "
        "'dropoff_locationid', 'relationships', dropoff_relationships, "
        "'payment_type', 'accepted_values', accepted_values) "
        "AS (column_name, check_name, failures)"))
    return stacked.select("table_name", "column_name", "check_name",
                          F.lit("warn").alias("severity"),
                          F.col("failures").cast("bigint").alias("failures"))


def seed_check(zones: DataFrame) -> DataFrame:
    """The error check: seed ids held by more than one row."""
    repeated = (zones.where(F.col("locationid").isNotNull()).groupBy("locationid").count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit("zone_lookup").alias("table_name"), F.lit("locationid").alias("column_name"),
        F.lit("unique").alias("check_name"), F.lit("error").alias("severity"), "failures")


def quality_report(staged_green: DataFrame, staged_yellow: DataFrame,
                   zones: DataFrame) -> DataFrame:
    """Eleven rows: failures, severity and status per check."""
    cols = ["tripid", "pickup_locationid", "dropoff_locationid", "payment_type"]
    staged = (staged_green.select(F.lit("staged_green").alias("table_name"), *cols)
              .unionByName(staged_yellow.select(F.lit("staged_yellow").alias("table_name"),
                                                *cols)))
    checks = staged_checks(staged, zones)
    expected = (checks.sparkSession.createDataFrame(
        [(t, c, k) for t in ("staged_green", "staged_yellow")
         for c, k in (("tripid", "unique"), ("tripid", "not_null"),
                      ("pickup_locationid", "relationships"),
                      ("dropoff_locationid", "relationships"),
                      ("payment_type", "accepted_values"))],
        "table_name string, column_name string, check_name string"))
    # An empty staged table still reports its five checks, with no failures.
    warn = (expected.join(checks, ["table_name", "column_name", "check_name"], "left")
            .select("table_name", "column_name", "check_name",
                    F.lit("warn").alias("severity"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    report = warn.unionByName(seed_check(zones))
    return report.withColumn("status", failure_status()).select(*REPORT_COLUMNS)


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Fail when an error-severity check has failures; otherwise return the report."""
    rows = report.where((F.col("severity") == "error") & (F.col("failures") > 0)).collect()
    if rows:
        names = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name} "
                          f"({r.failures} failures)" for r in rows)
        raise QualityCheckFailed(f"error-severity checks failed: {names}")
    return report


def zone_relationship_failures(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (staged row, role) whose zone id is missing from the seed."""
    roles = staged.select("taxitype", "tripid", F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pickup_locationid").alias("locationid")),
        F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_locationid").alias("locationid")),
    )).alias("r")).select("taxitype", "tripid", "r.role", "r.locationid")
    keys = parent_keys(zones, "locationid")
    return (roles.where(F.col("locationid").isNotNull())
            .join(keys, F.col("locationid") == F.col("_parent_key"), "left_anti"))


def payment_type_failures(staged: DataFrame) -> DataFrame:
    """Per service, each payment code outside 1..6 with its staged row count."""
    bad = F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES)
    return (staged.where(bad).groupBy("taxitype", "payment_type")
            .agg(F.count(F.lit(1)).alias("row_count")))


def seed_duplicates(zones: DataFrame) -> DataFrame:
    """Seed ids held by two or more rows, and whether those rows agree exactly."""
    return (zones.where(F.col("locationid").isNotNull())
            .groupBy(F.col("locationid").cast("bigint").alias("locationid"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 (F.count_distinct(F.struct("borough", "zone", "service_zone")) == 1)
                 .alias("identical"))
            .where(F.col("row_count") > 1))

