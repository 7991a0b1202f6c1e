"""Aggregate helpers built from Spark's declarative aggregates (partial + final)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expressions import MONEY, col_or_name


def sum_fields(fields: list[str], prefix: str) -> list[Column]:
    """One ``sum`` per field, named ``<prefix>_<field>``; NULL when a group has no values."""
    return [F.sum(f).alias(f"{prefix}_{f}") for f in fields]


def mean_decimal(c: Column | str) -> Column:
    """Exact mean of a decimal(38,9) column, rounded half up to 9 decimals.

    ``avg`` would widen the scale to 13; sum over count keeps scale 9, with Spark
    rounding the quotient half up. NULL when the group has no values.
    """
    c = col_or_name(c)
    return (F.sum(c) / F.count(c)).cast(MONEY)


def mean_double(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double."""
    return F.avg(col_or_name(c)).cast("double")


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
