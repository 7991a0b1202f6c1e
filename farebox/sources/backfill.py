"""Backfill: load every expected service-month file and report gaps.

The expected files are generated from the calendar (one per service and month of
the backfill window); the landing log says which of them landed (an ``ok`` or
``partial`` attempt) and the trip tables how many rows each latest landing holds.
Present months are written to the lake. A missing file never holds the report back: whoever
runs the backfill delivers the report and then calls ``raise_on_gaps``, which fails naming
every missing file.

``continue_backfill`` lands month by month and records each finished one, so that a stopped
backfill goes on where it was. The trips are read once to sort them by month, however many
months there are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import file_period
from ..operators.joins import is_small, maybe_broadcast
from ..operators.loads import latest_loads
from . import lake as lake_io
from .lake import path_exists
from .tables import Tables

SERVICES = ("yellow", "green", "fhv")
COMMIT = "period string, run int"


class BackfillGapError(RuntimeError):
    """Expected files never landed."""


def expected_files(spark: SparkSession, first_month: str, last_month: str,
                   services=SERVICES) -> DataFrame:
    """(service, period, file_name) for every service and month in the window."""
    months = F.explode(F.sequence(F.to_date(F.lit(first_month + "-01")),
                                  F.to_date(F.lit(last_month + "-01")),
                                  F.expr("INTERVAL 1 MONTH")))
    svc = F.explode(F.array(*[F.lit(s) for s in services]))
    grid = spark.range(1).select(svc.alias("service")).select("service", months.alias("m"))
    period = F.date_format("m", "yyyy-MM")
    return grid.select("service", period.alias("period"),
                       F.concat("service", F.lit("_tripdata_"), period, F.lit(".csv.gz"))
                       .alias("file_name"))


def backfill_report(tables: Tables, first_month: str, last_month: str,
                    services=SERVICES) -> DataFrame:
    """One row per expected file: loaded or missing, its latest landing and rows."""
    spark = tables.spark
    attempts = (tables.landed.where(F.col("status").isin("ok", "partial"))
                .groupBy("file_name")
                .agg(F.max_by("load_id", F.struct("landed_at", "load_id")).alias("load_id")))
    counts = None
    for s in services:
        c = tables.trips(s).groupBy("load_id").agg(F.count(F.lit(1)).alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    expected = expected_files(spark, first_month, last_month, services)
    report = (expected.join(maybe_broadcast(attempts, is_small(attempts)), "file_name", "left")
              .join(counts, "load_id", "left"))
    return report.select(
        "service", "period", "file_name",
        F.when(F.col("load_id").isNotNull(), "loaded").otherwise("missing").alias("status"),
        "load_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def run_backfill(tables: Tables, lake_root: str, first_month: str = "2019-01",
                 last_month: str = "2021-07", services=SERVICES) -> DataFrame:
    """Land every present month of each service; returns the report on all expected files."""
    for s in services:
        trips = tables.trips(s)
        in_window = file_period("source_file").between(first_month, last_month)
        lake_io.land_service(trips.where(in_window), tables.landed, s, lake_root)
    return backfill_report(tables, first_month, last_month, services)


def raise_on_gaps(report: DataFrame) -> DataFrame:
    """Fail when the report has missing files, naming each; otherwise return it."""
    missing = [r.file_name for r in report.where(F.col("status") == "missing")
               .select("file_name").orderBy("file_name").collect()]
    if missing:
        raise BackfillGapError("missing files: " + ", ".join(missing))
    return report


def _months_committed(spark: SparkSession, root: str) -> dict[str | None, int]:
    """The run that committed each month; the key None holds the latest run started."""
    record = f"{root}/commits"
    if not path_exists(spark, record):
        return {}
    rows = spark.read.schema(COMMIT).parquet(record).groupBy("period").agg(F.max("run")).collect()
    return dict(map(tuple, rows))


def _commit(spark: SparkSession, root: str, period: str | None, run: int) -> None:
    """Add one line to the record: a month that is complete, or (None) a run that starts."""
    (spark.range(1).coalesce(1).select(F.lit(period).cast("string").alias("period"),
                                       F.lit(run).cast("int").alias("run"))
     .write.mode("append").parquet(f"{root}/commits"))


def _sort_by_month(tables: Tables, service: str, months: list[str], folder: str) -> set[str]:
    """Write the current rows of a service's monthly files to ``<folder>/period=<month>``.

    Returns the months that have any.
    """
    names = [f"{service}_tripdata_{month}.csv.gz" for month in months]
    trips = tables.trips(service).where(F.col("source_file").isin(names))
    # One row per expected file, so the list is bounded by the calendar.
    loads = [(file_name, load) for file_name, load, _ in latest_loads(trips, tables.landed).collect()]
    if not loads:
        return set()
    latest = tables.spark.createDataFrame(loads, "file_name string, latest bigint")
    rows = trips.join(F.broadcast(latest), (F.col("source_file") == F.col("file_name"))
                      & F.col("load_id").eqNullSafe(F.col("latest")), "left_semi")
    (lake_io.typed(rows, service).withColumn("period", file_period("source_file"))
     .hint("rebalance", "period").write.partitionBy("period").parquet(folder))
    return {month for month, name in zip(months, names) if name in dict(loads)}


def continue_backfill(tables: Tables, root: str, first_month: str = "2019-01",
                      last_month: str = "2021-07", services=SERVICES) -> DataFrame:
    """Land the months not yet committed, in calendar order, and return ``landed_by_run``.

    The lake is ``<root>/lake``; ``<root>/commits`` records every month whose files are all in
    it, and ``<root>/waiting`` keeps each run's rows sorted by month. A run that was stopped is continued by calling this again: committed months keep their
    files, the month it was stopped in is written anew, and once all are committed a further
    run writes nothing. Missing files hold nothing up.
    """
    spark = tables.spark
    done = _months_committed(spark, root)
    months = [r.period for r in expected_files(spark, first_month, last_month, services[:1])
              .orderBy("period").collect() if r.period not in done]
    if not months:
        return landed_by_run(spark, root)
    run = max(done.values(), default=0) + 1
    _commit(spark, root, None, run)
    waiting = {s: f"{root}/waiting/run={run}/{s}" for s in services}

    def land(service: str, month: str) -> None:
        rows = (spark.read.schema(lake_io.raw_schema(service))
                .parquet(f"{waiting[service]}/period={month}"))
        lake_io.write_lake(lake_io.with_file_partitions(rows), f"{root}/lake", arranged=True)

    with ThreadPoolExecutor(len(services)) as side_by_side:
        present = dict(zip(services, side_by_side.map(
            lambda s: _sort_by_month(tables, s, months, waiting[s]), services)))
        for month in months:
            list(side_by_side.map(lambda s: land(s, month),
                                  [s for s in services if month in present[s]]))
            _commit(spark, root, month, run)
    return landed_by_run(spark, root)


def landed_by_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per file in the backfill's lake: its load, rows, and the run that landed it."""
    lake = f"{root}/lake"
    columns = "source_file string, load_id bigint, taxitype string, year int, month int"
    rows = (spark.read.schema(columns).parquet(lake) if path_exists(spark, lake)
            else spark.createDataFrame([], columns))
    files = (rows.groupBy("taxitype", file_period("source_file").alias("period"),
                          "source_file", "load_id").agg(F.count(F.lit(1)).alias("row_count")))
    record = spark.createDataFrame(
        [(p, r) for p, r in _months_committed(spark, root).items() if p], COMMIT)
    return (files.join(F.broadcast(record), "period")
            .select("taxitype", "period", "source_file", "load_id", "row_count",
                    F.col("run").alias("landed_by_run")))
