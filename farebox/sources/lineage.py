"""Row lineage: which landed file and load each row came from, and when.

``attach_lineage`` adds the publisher's modification time and the ingest time of a
row's load (from the landing log, a small size-checked broadcast side).
``lake_file_lineage`` adds the path, name and modification time of the lake file a
row was read from, from Spark's hidden file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import file_service
from ..operators.joins import is_small, maybe_broadcast
from .declared import require_per_row

REQUIRED = ["source_file", "landed_at"]


def attach_lineage(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows with their load's publisher modification time and ingest time."""
    log = landed.select(F.col("load_id").alias("_lineage_load"), "file_modified_at",
                        "landed_at")
    log = maybe_broadcast(log, is_small(log))
    return (rows.join(log, F.col("load_id") == F.col("_lineage_load"), "left")
            .drop("_lineage_load"))


def lake_file_lineage(lake_rows: DataFrame, ingested_at) -> DataFrame:
    """Lake rows with the file path, name and modification time they were read from,
    and the ingest time of this run."""
    return (lake_rows
            .withColumn("lake_file_path", F.col("_metadata.file_path"))
            .withColumn("lake_file_name", F.col("_metadata.file_name"))
            .withColumn("lake_file_modified_at", F.col("_metadata.file_modification_time"))
            .withColumn("ingested_at", F.lit(ingested_at).cast("timestamp")))


def lineage_summary(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per (file, load) with the service, both times and the row count; a row
    with no file or no ingest time fails the job, naming the column."""
    checked = require_per_row(attach_lineage(rows.select("source_file", "load_id"), landed),
                              REQUIRED)
    return (checked.groupBy("source_file", "load_id")
            .agg(F.max("file_modified_at").alias("file_modified_at"),
                 F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"))
            .select(file_service("source_file").alias("service"), "source_file", "load_id",
                    "file_modified_at", "landed_at", "row_count"))
