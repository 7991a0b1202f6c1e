"""Staging: clean, deduplicate, type and key the raw green and yellow trips.

Each service is described once (``ServiceSpec``); one function stages any of them:

1. keep each file's current load (``operators.loads.current_rows``);
2. drop rows with no vendor;
3. keep one whole row per (vendor, pickup time), the first in a fixed order of the
   other staged columns, ascending with NULLs last, so the survivor never depends on
   partitioning;
4. one ``select`` that types every column, derives the MD5 trip id and the payment
   label from the raw columns, and fixes the 22-column order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..functions.expressions import payment_label, to_bigint, to_money, trip_key
from ..operators.dedup import first_per_key, ordering
from ..operators.loads import current_rows
from ..sources.tables import Tables

# Rows that one task sorts, at most about 150 MB, where staging comes in ranges of pickup times.
ROWS_PER_RANGE = 500_000

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge"]

STAGED_COLUMNS = [
    "taxitype", "tripid", "vendorid", "ratecodeid", "pickup_locationid",
    "dropoff_locationid", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "payment_desc", "congestion_surcharge",
]


@dataclass(frozen=True)
class ServiceSpec:
    """What differs between the trip feeds."""

    name: str
    pickup: str
    dropoff: str
    trip_type_from_data: bool
    payment_desc_name: str
    vendor: str = "VendorID"

    @property
    def dedup_keys(self) -> list[str]:
        return [self.vendor, self.pickup]

    @property
    def tiebreak(self) -> list[str]:
        """Raw columns ordering duplicates of one key (the other staged columns)."""
        cols = [self.dropoff, "PULocationID", "DOLocationID", "RatecodeID",
                "store_and_fwd_flag", "passenger_count", "trip_distance"]
        if self.trip_type_from_data:
            cols.append("trip_type")
        cols += ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "payment_type",
                 "congestion_surcharge"]
        return cols


GREEN = ServiceSpec("green", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                    trip_type_from_data=True, payment_desc_name="payment_desc")
YELLOW = ServiceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     trip_type_from_data=False,
                     payment_desc_name="payment_type_description")
FHV = ServiceSpec("fhv", "pickup_datetime", "dropOff_datetime",
                  trip_type_from_data=False, payment_desc_name="payment_desc",
                  vendor="dispatching_base_num")

SERVICES = {"green": GREEN, "yellow": YELLOW, "fhv": FHV}


def _bigint(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, IntegralType):
        return F.col(name).cast("bigint")
    return to_bigint(name)


def dedup_order(df: DataFrame, spec: ServiceSpec) -> list[Column]:
    """Tie-break order; the file and load come last so a tie is still deterministic."""
    extra = [c for c in ("source_file", "load_id") if c in df.columns]
    return ordering(spec.tiebreak + extra)


def kept_rows(current: DataFrame, spec: ServiceSpec) -> DataFrame:
    """The raw rows staging keeps: non-NULL vendor, first row per (vendor, pickup)."""
    with_vendor = current.where(F.col(spec.vendor).isNotNull())
    return first_per_key(with_vendor, spec.dedup_keys, dedup_order(current, spec))


def shape_staged(kept: DataFrame, spec: ServiceSpec, carried: Sequence[str] = ()) -> DataFrame:
    """Type, key and label kept raw rows into the 22 staging columns, then the ``carried`` ones."""
    trip_type = (_bigint(kept, "trip_type") if spec.trip_type_from_data
                 else F.lit(1).cast("bigint"))
    cols = [
        F.lit(spec.name).alias("taxitype"),
        trip_key(spec.vendor, spec.pickup).alias("tripid"),
        _bigint(kept, spec.vendor).alias("vendorid"),
        _bigint(kept, "RatecodeID").alias("ratecodeid"),
        _bigint(kept, "PULocationID").alias("pickup_locationid"),
        _bigint(kept, "DOLocationID").alias("dropoff_locationid"),
        F.col(spec.pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(spec.dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        _bigint(kept, "passenger_count").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS[:7]],
        _bigint(kept, "payment_type").alias("payment_type"),
        payment_label("payment_type").alias(spec.payment_desc_name),
        to_money("congestion_surcharge").alias("congestion_surcharge"),
        *carried,
    ]
    return kept.select(*cols)


def stage_trips(raw: DataFrame, landed: DataFrame, spec: ServiceSpec,
                by_time: bool = False) -> DataFrame:
    """Staged trips of one service from its raw table and the landing log.

    With ``by_time`` each partition holds a range of pickup times. The rows of one dedup key are
    then together as well, so a table stored by pickup month needs no second shuffle.

    File and load are dropped before the shuffle: rows that differ in nothing else are staged alike.
    """
    current = current_rows(raw, landed).drop("source_file", "load_id")
    if by_time:
        current = current.repartitionByRange(-(-raw.count() // ROWS_PER_RANGE) or 1, spec.pickup)
    return shape_staged(kept_rows(current, spec), spec)


def stage_green(tables: Tables, by_time: bool = False) -> DataFrame:
    """Staged green trips from the tables under ``tables``."""
    return stage_trips(tables.green, tables.landed, GREEN, by_time)


def stage_yellow(tables: Tables, by_time: bool = False) -> DataFrame:
    """Staged yellow trips from the tables under ``tables``."""
    return stage_trips(tables.yellow, tables.landed, YELLOW, by_time)


def with_common_names(staged: DataFrame) -> DataFrame:
    """Staged rows with column 21 under the green name ``payment_desc``."""
    return staged.toDF(*STAGED_COLUMNS)


def dev_sample(staged: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` rows with the smallest trip ids (all rows when ``n`` is None).

    Spark plans ``orderBy().limit()`` as a per-partition top-n and a final merge, so
    no task ever sorts the whole table.
    """
    return staged if n is None else staged.orderBy("tripid").limit(n)


def staged_both(tables: Tables, dev_limit: int | None = None) -> DataFrame:
    """Green then yellow staged rows together, with the common column names."""
    green = with_common_names(dev_sample(stage_green(tables), dev_limit))
    yellow = with_common_names(dev_sample(stage_yellow(tables), dev_limit))
    return green.unionByName(yellow)
