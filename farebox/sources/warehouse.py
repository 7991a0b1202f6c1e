"""Warehouse tables: one per service, rebuilt from the lake, partitioned by pickup day.

Each service's lake folder is exposed as an external table (taxitype and year from
the path). The warehouse table keeps every lake row and raw column, drops the
lake's month level (and ``ehail_fee`` for green), adds ``pickup_day`` (calendar date
of the pickup as written) and is replaced whole on every run. Rows of yellow and
green are sorted by VendorID inside each written file, which clusters the vendor
within a day for row-group skipping without a shuffle; no day is ever gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import lake as lake_io

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
          "fhv": "pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime",
           "fhv": "dropOff_datetime"}
CLUSTER_BY = {"yellow": ["VendorID"], "green": ["VendorID"], "fhv": []}
#: The database whose tables ``yellow_tripdata``, ``green_tripdata`` and ``fhv_tripdata`` are.
DATABASE = "trips"
DROP = {"green": ["ehail_fee"]}


def external_table(spark: SparkSession, lake_root: str, service: str,
                   view_name: str | None = None) -> DataFrame:
    """Register (as a temporary view) and return a service's lake files as a table."""
    df = lake_io.read_service(spark, lake_root, service)
    df.createOrReplaceTempView(view_name or f"lake_{service}_tripdata")
    return df


def warehouse_rows(lake_rows: DataFrame, service: str) -> DataFrame:
    """Lake rows shaped for the warehouse: no month level or ehail_fee, plus pickup_day."""
    rows = lake_rows.drop("month", *DROP.get(service, []))
    return rows.withColumn("pickup_day", F.col(PICKUP[service]).cast("date"))


def store_warehouse(lake_rows: DataFrame, service: str, wh_root: str,
                    database: str = DATABASE) -> str:
    """Create or replace ``<database>.<service>_tripdata``, stored by pickup day under ``wh_root``;
    returns the table's name."""
    spark, name = lake_rows.sparkSession, f"{database}.{service}_tripdata"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    (warehouse_rows(lake_rows, service).hint("rebalance", "pickup_day")
     .sortWithinPartitions("pickup_day", *CLUSTER_BY[service])
     .write.mode("overwrite").format("parquet").option("compression", "snappy")
     .option("path", f"{wh_root}/{service}_tripdata").partitionBy("pickup_day").saveAsTable(name))
    return name


def write_warehouse(spark: SparkSession, lake_root: str, service: str, wh_root: str) -> str:
    """Rebuild one service's day-partitioned warehouse table; return its folder."""
    store_warehouse(external_table(spark, lake_root, service), service, wh_root)
    return f"{wh_root}/{service}_tripdata"


def read_warehouse(spark: SparkSession, wh_root: str, service: str) -> DataFrame:
    """One service's warehouse table."""
    return spark.read.parquet(f"{wh_root}/{service}_tripdata")


def day_summary(wh: DataFrame, service: str) -> DataFrame:
    """Rows and distinct vendors per pickup day of a warehouse table."""
    vendors = (F.count_distinct("VendorID") if "VendorID" in wh.columns
               else F.lit(0).cast("bigint"))
    return (wh.groupBy("pickup_day")
            .agg(F.count(F.lit(1)).alias("row_count"), vendors.alias("vendors"))
            .select(F.lit(service).alias("taxitype"), F.col("pickup_day").cast("date"),
                    "row_count", F.col("vendors").cast("bigint")))


def day_range(spark: SparkSession, wh_root: str, service: str, first_day: str,
              last_day: str) -> DataFrame:
    """Rows of one service whose pickup day lies in [first_day, last_day].

    The predicate is on the partition column, so only the folders of those days are
    listed and read (``PartitionFilters`` in the scan).
    """
    wh = read_warehouse(spark, wh_root, service)
    picked = wh.where(F.col("pickup_day").between(F.lit(first_day).cast("date"),
                                                  F.lit(last_day).cast("date")))
    has_vendor = "VendorID" in wh.columns
    return picked.select(
        "source_file", "load_id",
        F.col(PICKUP[service]).alias("pickup_datetime"),
        F.col(DROPOFF[service]).alias("dropoff_datetime"),
        (F.col("VendorID") if has_vendor else F.lit(None)).cast("bigint").alias("VendorID"),
        (F.col("total_amount") if has_vendor else F.lit(None)).cast("double").alias("total_amount"))
