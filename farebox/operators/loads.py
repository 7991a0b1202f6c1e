"""Selecting the current rows of re-landed files.

A trip file can land more than once: a stopped attempt appends the first part of the
file, and a later attempt appends the whole file again under a new ``load_id``. A
file's current rows are those of its latest load present in the trip table, latest by
``landed_at`` in the landing log.

Plan: the distinct (file, load) pairs are an aggregate over two columns whose partial
aggregation collapses each scan task to a handful of rows; their latest-load table
has one row per file, is size-checked, and is broadcast into a semi join, so the big
table is never shuffled for this step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small, is_small, maybe_broadcast


def latest_loads(trips: DataFrame, landed: DataFrame,
                 file_col: str = "source_file", load_col: str = "load_id") -> DataFrame:
    """One row per file: (file_col, load_col, landed_at) of its latest load present.

    Loads missing from the landing log rank below every logged load; ties on
    ``landed_at`` go to the larger load id, so the choice is deterministic.
    """
    pairs = trips.select(file_col, load_col).distinct()
    log = landed.select(F.col("load_id").alias(load_col), "landed_at")
    ranked = pairs.join(broadcast_if_small(log), load_col, "left")
    return (ranked.groupBy(file_col)
            .agg(F.max_by(F.struct(F.col(load_col), F.col("landed_at")),
                          F.struct(F.col("landed_at"), F.col(load_col))).alias("latest"))
            .select(file_col, f"latest.{load_col}", "latest.landed_at"))


def current_rows(trips: DataFrame, landed: DataFrame,
                 file_col: str = "source_file", load_col: str = "load_id") -> DataFrame:
    """Rows of each file's latest load present; repeated rows within it are kept.

    The selection is part of the plan, never cached: a query planned after a newer load
    landed sees that load. It has about a row per landed file, so the landing log's size
    decides whether it may be broadcast.
    """
    latest = latest_loads(trips, landed, file_col, load_col).select(file_col, load_col)
    return trips.join(maybe_broadcast(latest, is_small(landed)), [file_col, load_col],
                      "left_semi")
