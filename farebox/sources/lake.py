"""The Parquet lake: one folder per service, year and month of the landed file.

Layout: ``<lake>/taxitype=<service>/year=<YYYY>/month=<M>/part-*.snappy.parquet``.
Writes use dynamic partition overwrite, so loading a file replaces exactly its
month's folder and leaves every other month, and every other service, untouched; a
rerun after a stop or failure therefore never doubles rows. The year and month come
from the file name, not from pickup times, so late and stray rows stay with the file
that delivered them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, NullType,
                               StructType)

from ..functions.expressions import file_month, file_service, file_year
from ..operators.loads import current_rows

PARTITION_COLUMNS = ["taxitype", "year", "month"]

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
          "improvement_surcharge", "total_amount", "congestion_surcharge"]

# Declared raw column types of each service, in file order.
RAW_TYPES = {
    "yellow": [("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"),
               ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
               ("trip_distance", "double"), ("RatecodeID", "bigint"),
               ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"),
               ("DOLocationID", "bigint"), ("payment_type", "bigint")]
              + [(c, "double") for c in _MONEY],
    "green": [("VendorID", "bigint"), ("lpep_pickup_datetime", "timestamp_ntz"),
              ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
              ("RatecodeID", "bigint"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
              ("passenger_count", "bigint"), ("trip_distance", "double"),
              ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
              ("tip_amount", "double"), ("tolls_amount", "double"), ("ehail_fee", "double"),
              ("improvement_surcharge", "double"), ("total_amount", "double"),
              ("payment_type", "bigint"), ("trip_type", "bigint"),
              ("congestion_surcharge", "double")],
    "fhv": [("dispatching_base_num", "string"), ("pickup_datetime", "timestamp_ntz"),
            ("dropOff_datetime", "timestamp_ntz"), ("PUlocationID", "bigint"),
            ("DOlocationID", "bigint"), ("SR_Flag", "bigint"),
            ("Affiliated_base_number", "string")],
}
LINEAGE_TYPES = [("source_file", "string"), ("load_id", "bigint")]


def typed(df: DataFrame, service: str) -> DataFrame:
    """Raw rows cast to the service's declared column types, in file order."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_TYPES[service] + LINEAGE_TYPES])


def raw_schema(service: str) -> str:
    """The schema of ``typed`` rows of a service."""
    return ", ".join(f"{c} {t}" for c, t in RAW_TYPES[service] + LINEAGE_TYPES)


def with_file_partitions(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``taxitype``, ``year`` and ``month`` read from each row's file name."""
    return (df.withColumn("taxitype", file_service(file_col))
            .withColumn("year", file_year(file_col))
            .withColumn("month", file_month(file_col)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever storage the path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def write_lake(rows: DataFrame, lake_root: str, arranged: bool = False) -> None:
    """Write rows (with partition columns) replacing only the months they cover.

    Rows are rebalanced on the partition columns first, so a month becomes a few
    right-sized files (a large month split over several tasks) rather than one small
    file per scan task, unless they are ``arranged`` in such files already.
    """
    if not arranged:
        rows = rows.hint("rebalance", *PARTITION_COLUMNS)
    (rows.sortWithinPartitions(*PARTITION_COLUMNS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(lake_root))


def replace_partitions(rows: DataFrame, parts: Iterable[tuple], root: str,
                       columns: Sequence[str] = tuple(PARTITION_COLUMNS)) -> None:
    """Replace the given partitions of the table at ``root`` with ``rows``, and no other.

    A given partition that has no rows any more is left empty.
    """
    spark = rows.sparkSession
    (rows.hint("rebalance", *columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*columns).parquet(root))
    filled = {tuple(map(str, r)) for r in rows.select(*columns).distinct().collect()}
    for part in {tuple(map(str, p)) for p in parts} - filled:
        path = root + "".join(f"/{c}={v}" for c, v in zip(columns, part))
        if path_exists(spark, path):
            rows.drop(*columns).limit(0).write.mode("overwrite").parquet(path)


def land_service(raw: DataFrame, landed: DataFrame, service: str, lake_root: str) -> None:
    """Land every file of one service: each file's latest load, typed, partitioned."""
    write_lake(with_file_partitions(typed(current_rows(raw, landed), service)), lake_root)


def read_service(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """A service's lake files as one table, with taxitype, year and month from the path."""
    return (spark.read.option("basePath", lake_root)
            .parquet(f"{lake_root}/taxitype={service}"))


def partition_summary(lake: DataFrame) -> DataFrame:
    """One row per lake partition: the file and load it holds and its row count."""
    return (lake.groupBy(*PARTITION_COLUMNS)
            .agg(F.min("source_file").alias("source_file"), F.min("load_id").alias("load_id"),
                 F.count(F.lit(1)).alias("row_count"))
            .select(F.col("taxitype").cast("string"), F.col("year").cast("int"),
                    F.col("month").cast("int"), "source_file", "load_id", "row_count"))


def reload_file(spark: SparkSession, raw: DataFrame, landed: DataFrame, service: str,
                period: str, lake_root: str) -> str:
    """Replay a service-month's landing attempts in ``landed_at`` order.

    Each attempt that delivered rows replaces the month's partition; an attempt
    without rows writes nothing. Replaying any number of times, or after a stopped
    load, leaves the partition holding exactly the latest attempt's rows. Returns the
    partition's folder.
    """
    file_name = f"{service}_tripdata_{period}.csv.gz"
    attempts = (landed.where(F.col("file_name") == file_name)
                .orderBy("landed_at", "load_id").select("load_id").collect())
    for a in attempts:
        rows = raw.where((F.col("source_file") == file_name) & (F.col("load_id") == a.load_id))
        if rows.limit(1).count():
            write_lake(with_file_partitions(typed(rows, service)), lake_root)
    year, month = period.split("-")
    return f"{lake_root}/taxitype={service}/year={int(year)}/month={int(month)}"


def _wider(a: DataType, b: DataType) -> DataType:
    if isinstance(a, NullType):
        return b
    if isinstance(b, NullType) or a == b:
        return a
    if {type(a), type(b)} <= {IntegerType, LongType}:
        return LongType()
    if {type(a), type(b)} <= {IntegerType, LongType, DoubleType}:
        return DoubleType()
    raise TypeError(f"cannot widen {a.simpleString()} and {b.simpleString()}")


def read_drifting(spark: SparkSession, service_root: str, part_col: str = "month") -> DataFrame:
    """Read a service folder whose months disagree on column types as one table.

    Month folders are grouped by schema and each group read as one scan; the widest
    type of every column across groups is chosen (null < long < double), each group
    is cast to it, and the groups are unioned by name (a column missing in a group
    reads as NULL). Only file footers are inspected on the driver; the data stays
    distributed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = jvm.org.apache.hadoop.fs.Path(service_root)
    fs = root_path.getFileSystem(conf)

    def leaf_dirs(path):
        kids = [s for s in fs.listStatus(path) if s.isDirectory()
                and not s.getPath().getName().startswith(("_", "."))]
        if not kids:
            return [path.toString()]
        out = []
        for k in kids:
            out.extend(leaf_dirs(k.getPath()))
        return out

    # Months sharing a schema are read together as one scan; the union then has one
    # branch per distinct schema, not one per month.
    by_schema: dict[str, list[str]] = {}
    for d in leaf_dirs(root_path):
        schema = spark.read.option("basePath", service_root).parquet(d).schema
        by_schema.setdefault(schema.json(), []).append(d)
    parts = [spark.read.option("basePath", service_root).parquet(*dirs)
             for dirs in by_schema.values()]
    widest: dict[str, DataType] = {}
    order: list[str] = []
    for p in parts:
        for f in p.schema.fields:
            if f.name not in widest:
                order.append(f.name)
                widest[f.name] = f.dataType
            else:
                widest[f.name] = _wider(widest[f.name], f.dataType)
    target = StructType([])
    for name in order:
        dt = widest[name]
        target.add(name, DoubleType() if isinstance(dt, NullType) else dt)
    out = None
    for p in parts:
        cols = [(F.col(f"`{f.name}`") if f.name in p.columns else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in target.fields]
        typed_part = p.select(*cols)
        out = typed_part if out is None else out.unionByName(typed_part)
    return out
