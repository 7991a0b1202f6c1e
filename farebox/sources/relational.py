"""Loading parsed CSV records into a named relational table.

Two targets share one interface:
  - a JDBC database (``url`` given): Spark's JDBC writer, with ``batchsize`` rows per
    insert batch, creating a missing table from the DataFrame's schema with quoted,
    case-preserving column names; ``numPartitions`` caps concurrent connections.
  - a table in Spark's catalog (no ``url``): ``saveAsTable`` in the given database,
    with at most ``batch_rows`` rows per written file.

Append never drops or empties an existing table, so a second run doubles the rows
(appends are not idempotent, and on JDBC a retried task can repeat a partition's
rows, since each partition commits on its own). Replace drops the table if present,
recreates it and loads, so any number of reruns leaves exactly one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 100_000


def _qualified(database: str | None, table: str) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def append_rows(df: DataFrame, table: str, url: str | None = None,
                properties: dict | None = None, database: str | None = None,
                batch_rows: int = BATCH_ROWS, max_connections: int = 8) -> None:
    """Append rows to ``table``, creating it when missing."""
    if url:
        props = dict(properties or {}, batchsize=str(batch_rows))
        (df.repartition(max_connections).write
         .option("numPartitions", max_connections)
         .jdbc(url, table, mode="append", properties=props))
        return
    (df.write.mode("append").format("parquet").option("maxRecordsPerFile", batch_rows)
     .saveAsTable(_qualified(database, table)))


def replace_table(df: DataFrame, table: str, url: str | None = None,
                  properties: dict | None = None, database: str | None = None,
                  batch_rows: int = BATCH_ROWS, max_connections: int = 8) -> None:
    """Drop ``table`` if present, recreate it and load the rows."""
    if url:
        props = dict(properties or {}, batchsize=str(batch_rows))
        (df.repartition(max_connections).write
         .option("numPartitions", max_connections).option("truncate", False)
         .jdbc(url, table, mode="overwrite", properties=props))
        return
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, table)}")
    (df.write.mode("overwrite").format("parquet").option("maxRecordsPerFile", batch_rows)
     .saveAsTable(_qualified(database, table)))


def read_table(spark: SparkSession, table: str, url: str | None = None,
               properties: dict | None = None, database: str | None = None) -> DataFrame:
    """The contents of ``table`` (JDBC when ``url`` is given, else the catalog)."""
    if url:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.table(_qualified(database, table))


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a catalog database stored at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
