"""Data-quality checks. Each check returns its failures; none means the check passes.

The unit of one failure follows the usual data-test conventions:
  unique           one failure per repeated non-NULL value
  not_null         one failure per row holding NULL
  relationships    one failure per row whose non-NULL key has no parent
  accepted_values  one failure per distinct non-NULL value outside the accepted list
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import is_small, maybe_broadcast


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values of ``col`` with their row counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1).withColumnRenamed("count", "row_count"))


def not_null_failures(df: DataFrame, col: str) -> DataFrame:
    """Rows holding NULL in ``col``."""
    return df.where(F.col(col).isNull())


def parent_keys(parent: DataFrame, field: str, alias: str = "_parent_key") -> DataFrame:
    """Distinct non-NULL parent keys, broadcast when their count is small."""
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(alias)).distinct()
    return maybe_broadcast(keys, is_small(keys))


def relationship_failures(child: DataFrame, col: str, parent: DataFrame,
                          field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``field`` of the parent."""
    keys = parent_keys(parent, field)
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def accepted_values_failures(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).count().withColumnRenamed("count", "row_count"))


def flag_missing_parent(df: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag`` (1/0): ``col`` is non-NULL and equals no key of ``keys``.

    ``keys`` must hold distinct values in column ``_parent_key``; the left join then
    keeps exactly one output row per input row.
    """
    k = keys.withColumnRenamed("_parent_key", f"_{flag}_key")
    joined = df.join(k, F.col(col) == F.col(f"_{flag}_key"), "left")
    return (joined.withColumn(flag, (F.col(col).isNotNull()
                                     & F.col(f"_{flag}_key").isNull()).cast("int"))
            .drop(f"_{flag}_key"))


def failure_status(failures_col: str = "failures", severity_col: str = "severity"):
    """``pass`` when a check has no failures, else its severity."""
    return (F.when(F.col(failures_col) == 0, F.lit("pass"))
            .otherwise(F.col(severity_col)))

