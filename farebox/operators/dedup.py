"""Keeping one whole row per key.

``first_per_key`` numbers the rows of each key with ``row_number`` over a total
order and keeps number 1. Catalyst turns the ``rn = 1`` filter into a window group
limit that runs before the shuffle as well as after it, so a hot key is cut down to
one row per scan task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordering(cols: list[str], nulls_last: bool = True) -> list[Column]:
    """Ascending sort expressions, NULLs last by default."""
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first()
            for c in cols]


def number_by_key(df: DataFrame, keys: list[str], order: list[Column],
                  out_col: str = "rn") -> DataFrame:
    """Add ``row_number`` within each key under the given total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out_col, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One whole row per key: the first under ``order``."""
    return number_by_key(df, keys, order, "_rn").where(F.col("_rn") == 1).drop("_rn")
