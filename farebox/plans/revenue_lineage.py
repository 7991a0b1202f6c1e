"""Which landed files stand behind every published revenue figure.

The fact is built with the file and load of each raw row that staging kept, and grouped as the
revenue mart is, with the file as one more key. Partial aggregation leaves a few rows per task,
so the landing log is joined to figures, never to trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import MONEY, month_start
from ..operators.joins import broadcast_if_small
from ..operators.loads import current_rows
from ..sources.tables import Tables
from . import models, serving, staging

ORIGIN = ["source_file", "load_id"]


def traced_fact(tables: Tables, corrected: bool = False) -> DataFrame:
    """The fact's rows with the file and load that each came from."""
    green, yellow = (
        staging.shape_staged(staging.kept_rows(current_rows(raw, tables.landed), spec), spec, ORIGIN)
        for raw, spec in ((tables.green, staging.GREEN), (tables.yellow, staging.YELLOW)))
    return serving.fact_trips(green, yellow, models.dim(tables, corrected), corrected, ORIGIN)


def revenue_by_file(fact: DataFrame, landed: DataFrame) -> DataFrame:
    """Trips and revenue of each mart row by source file, with the file's publishing time.

    The time is NULL for a load that the landing log lacks, or lists without one.
    """
    figures = (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                            month_start("pickup_datetime").alias("revenue_month"),
                            "service_type", *ORIGIN)
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.sum("total_amount").cast(MONEY).alias("total_amount")))
    published = landed.groupBy("load_id").agg(F.max("file_modified_at").alias("file_modified_at"))
    return (figures.join(broadcast_if_small(published), "load_id", "left")
            .select(*serving.MART_KEYS, *ORIGIN, "file_modified_at", "trips", "total_amount"))
