"""Scalar column expressions shared by the models and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 9)

# Payment codes and their labels, as the trip feeds' staging layer labels them.
PAYMENT_LABELS = {
    1: "CC",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknowns",
    6: "Voided trip",
}

# Accepted payment codes for the accepted-values check.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]

# File names look like <service>_tripdata_<YYYY-MM>.csv.gz.
FILE_NAME_PATTERN = r"^(?:.*/)?([A-Za-z]+)_tripdata_(\d{4})-(\d{2})"


def col_or_name(c: Column | str) -> Column:
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a wall-clock timestamp, independent of the session zone."""
    return F.substring(col_or_name(ts).cast("string"), 1, 19)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; NULL parts count as ''.

    Timestamp parts are rendered as ``yyyy-MM-dd HH:mm:ss+00`` (UTC-style text of a
    wall-clock value), so the key does not depend on the session time zone.
    """
    texts = [F.coalesce(col_or_name(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def trip_key(vendor: Column | str, pickup: Column | str) -> Column:
    """Trip id: MD5 of the vendor number and the pickup time text with a ``+00`` suffix."""
    pickup_text = F.concat(timestamp_text(pickup), F.lit("+00"))
    return surrogate_key(col_or_name(vendor), pickup_text)


def payment_label(code: Column | str) -> Column:
    """Label of a payment code; NULL for codes outside the known list."""
    code = col_or_name(code)
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when(code == value, label) if expr is None
                else expr.when(code == value, label))
    return expr


def to_bigint(c: Column | str) -> Column:
    """Integer cast that rounds fractional input half away from zero first."""
    c = col_or_name(c)
    return F.round(c.cast("decimal(38,9)"), 0).cast("bigint")


def to_money(c: Column | str) -> Column:
    """Exact decimal(38,9) for distance and money columns."""
    return col_or_name(c).cast(MONEY)


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """Difference of two amounts with all nine decimals.

    Subtracting two decimal(38,9) values leaves eight decimals, as the result needs one
    more digit before the point; amounts fit decimal(30,9).
    """
    narrow = lambda c: col_or_name(c).cast("decimal(30,9)")
    return (narrow(a) - narrow(b)).cast(MONEY)


def month_start(ts: Column | str) -> Column:
    """Midnight on the first day of the timestamp's month, as timestamp_ntz."""
    return F.trunc(col_or_name(ts).cast("date"), "MM").cast("timestamp_ntz")


def to_day(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return col_or_name(ts).cast("date")


def file_service(name: Column | str) -> Column:
    """Service named by a trip file: the word before ``_tripdata_``."""
    return F.regexp_extract(col_or_name(name), FILE_NAME_PATTERN, 1)


def file_year(name: Column | str) -> Column:
    """Year named by a trip file."""
    return F.regexp_extract(col_or_name(name), FILE_NAME_PATTERN, 2).cast("int")


def file_month(name: Column | str) -> Column:
    """Month named by a trip file."""
    return F.regexp_extract(col_or_name(name), FILE_NAME_PATTERN, 3).cast("int")


def file_period(name: Column | str) -> Column:
    """``YYYY-MM`` named by a trip file."""
    name = col_or_name(name)
    return F.concat_ws("-", F.regexp_extract(name, FILE_NAME_PATTERN, 2),
                       F.regexp_extract(name, FILE_NAME_PATTERN, 3))


def normalise_base(c: Column | str) -> Column:
    """Dispatching base licence with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col_or_name(c), r"^\s+|\s+$", ""))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end of two wall-clock timestamps (NULL if either is).

    Computed on the wall-clock values themselves, so no session time zone or daylight
    saving change enters the difference.
    """
    gap = col_or_name(end) - col_or_name(start)
    part = lambda unit: F.extract(F.lit(unit), gap).cast("bigint")
    return 86400 * part("DAY") + 3600 * part("HOUR") + 60 * part("MINUTE") + part("SECOND")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of the week, 1 Monday to 7 Sunday."""
    return (F.weekday(col_or_name(ts)) + 1).cast("int")


def days_in_month(month: Column | str) -> Column:
    """Number of days in the month of a date or timestamp."""
    return F.dayofmonth(F.last_day(col_or_name(month).cast("date")))
