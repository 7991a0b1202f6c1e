"""Jobs over the monthly CSV files of all services, as downloaded, and the zone seed's file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import serving, staging
from ..plans.build import store_model
from ..session import tables_root, work_dir
from ..sources import feed, sampled_load, seed_csv
from ..sources import warehouse as wh_io
from ..sources.lake import RAW_TYPES
from ..sources.tables import Tables, read_table


def land_csv_files(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land every CSV file in the typed lake, quarantine what doesn't load, and return the lake's
    rows with the columns of all services."""
    lake_root = lake_root or work_dir(spark, "lake")
    lines = read_table(spark, root, "feed_csv_lines")
    feed.land_files(lines, f"{lake_root}/trips", f"{lake_root}/quarantine")
    return feed.landed_rows(spark, f"{lake_root}/trips")


def load_csv_with_sampled_schema(spark: SparkSession, root: str,
                                 out_root: str | None = None) -> DataFrame:
    """Load every CSV file under the types of its first 100 records, whole or not at all; returns
    the report by file and column."""
    return sampled_load.load_files(read_table(spark, root, "feed_csv_lines"),
                                   out_root or work_dir(spark, "sampled"))


def csv_files_to_revenue_mart(spark: SparkSession, root: str,
                              out_root: str | None = None) -> DataFrame:
    """From CSV files to monthly zone revenue; returns the stored mart.

    In order: land the files in the lake, replace the warehouse table of each service, load the
    zone seed, and build dimension, fact and mart from the lake's yellow and green rows. Every
    table is replaced, so a second run over the same files changes nothing.
    """
    out_root = out_root or f"{tables_root(spark)}/from_csv"
    land_csv_files(spark, root, f"{out_root}/lake")
    landed = {s: feed.landed_service(spark, f"{out_root}/lake/trips", s) for s in RAW_TYPES}
    for service, rows in landed.items():
        wh_io.store_warehouse(rows, service, f"{out_root}/warehouse")
    seed = store_model(seed_csv.zone_seed(Tables(spark, root).table("seed_csv_lines")),
                       "seed_zone_lookup", out_root)
    dim = store_model(serving.dim_zones(seed), "dim_zones", out_root)
    green, yellow = (staging.shape_staged(staging.kept_rows(landed[spec.name], spec), spec)
                     for spec in (staging.GREEN, staging.YELLOW))
    fact = store_model(serving.fact_trips(green, yellow, dim), "fact_trips", out_root)
    return store_model(serving.monthly_zone_revenue(fact), "monthly_zone_revenue", out_root)
