"""Join helpers: broadcast a side only after its size has been checked.

A broadcast side is collected to the driver and shipped to every executor, so it
must have a known bound. ``is_small`` checks a side against a byte budget: the row
bound is the budget divided by an estimate of the row width from the schema. The
sides checked are seeds and small aggregates (one row per file, zone or load), so
counting them is cheap. Under the bound the side is hinted for broadcast; above it the
join falls back to a shuffle join, which adaptive execution can re-plan and split when
a key is skewed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DataType, MapType, StringType,
                               StructType)

# Largest side, in rows, that we are willing to broadcast.
MAX_BROADCAST_ROWS = 2_000_000
# Largest side, in estimated bytes, that we are willing to broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_width(dt: DataType) -> int:
    """A generous estimate of the bytes one value of ``dt`` takes in a broadcast."""
    if isinstance(dt, StructType):
        return sum(estimated_width(f.dataType) for f in dt.fields) + 8
    if isinstance(dt, ArrayType):
        return 16 * estimated_width(dt.elementType) + 16
    if isinstance(dt, MapType):
        return 16 * (estimated_width(dt.keyType) + estimated_width(dt.valueType)) + 16
    if isinstance(dt, (StringType, BinaryType)):
        return 48
    return 8


def row_bound(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES,
              max_rows: int = MAX_BROADCAST_ROWS) -> int:
    """Most rows a broadcast side of this schema may have under the byte budget."""
    return max(1, min(max_rows, max_bytes // estimated_width(df.schema)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       persist: bool = False) -> DataFrame:
    """Return ``df`` with a broadcast hint when it fits the broadcast budget.

    With ``persist`` the side is cached first, so the checking job also computes
    the rows the join then reads (useful when the side is derived from a big scan).
    """
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` fits the broadcast budget (one counting job)."""
    bound = row_bound(df, max_rows=max_rows)
    return df.count() <= bound


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``df`` with a broadcast hint when ``small`` is true."""
    return F.broadcast(df) if small else df


def integral_ids(zones: DataFrame, id_col: str = "locationid",
                 out_col: str = "zone_id") -> DataFrame:
    """Zone rows whose decimal id is a whole number, with that id as a bigint.

    Trip ids are bigints; joining on a bigint key (rather than casting every trip id
    to decimal) keeps the hash join on a primitive key.
    """
    c = F.col(id_col)
    return (zones.where(c.isNotNull() & (c == F.floor(c)))
            .withColumn(out_col, c.cast("bigint")))
