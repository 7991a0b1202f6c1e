"""What each landing did to staging, to find the one that lost or doubled trips."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal, localcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import MONEY, month_start

NOTED = (f"load_id bigint, staged_rows bigint, staged_total_amount {MONEY.simpleString()}, "
         "rows_added bigint")


def _in_month(month: date | None) -> Column:
    """Whether a trip was picked up in the month, as a range that lets the scan skip files."""
    pickup = F.col("pickup_datetime")
    if month is None:
        return pickup.isNull()
    first = F.lit(month)
    return ((pickup >= first.cast("timestamp_ntz"))
            & (pickup < F.add_months(first, 1).cast("timestamp_ntz")))


@dataclass
class LandingLog:
    """The totals of one service's staging view, noted after every landing.

    The view has to be one that shows new loads (``plans.staging_views``). The log holds one row
    per landing and the latest totals of every pickup month.
    """

    spark: SparkSession
    view: str
    service: str
    _noted: list[tuple] = field(default_factory=list, repr=False)
    _months: dict[date | None, tuple[int, Decimal | None]] = field(default_factory=dict, repr=False)

    def note(self, load_id: int, months: Collection[date | None] | None = None) -> None:
        """Read the view after the load has landed; an empty view has no total amount.

        ``months`` names the pickup months (by their first day) of the load's trips and of those
        that it replaces. Staging compares only trips picked up at the same time, so no other month
        can have changed and only these are read; without ``months`` the whole view is.
        """
        staged = self.spark.table(self.view)
        if months is None:
            self._months = {}
        else:
            staged = staged.where(reduce(lambda a, b: a | b, map(_in_month, months), F.lit(False)))
            self._months = {m: v for m, v in self._months.items() if m not in months}
        totals = staged.groupBy(month_start("pickup_datetime").cast("date")).agg(
            F.count(F.lit(1)), F.sum("total_amount").cast(MONEY))
        self._months |= {month: (rows, amount) for month, rows, amount in totals.collect()}
        rows = sum(n for n, _ in self._months.values())
        amounts = [a for _, a in self._months.values() if a is not None]
        with localcontext(prec=38):
            amount = sum(amounts) if amounts else None
        before = self._noted[-1][1] if self._noted else 0
        self._noted.append((load_id, rows, amount, rows - before))

    def effects(self, loads: DataFrame) -> DataFrame:
        """One row per landing, with the rows that it added to staging or took from it.

        ``loads`` gives each load's source_file and landed_at.
        """
        return (self.spark.createDataFrame(self._noted, NOTED).join(loads, "load_id")
                .select(F.lit(self.service).alias("service_type"), "load_id", "source_file",
                        "landed_at", "staged_rows", "staged_total_amount", "rows_added"))
