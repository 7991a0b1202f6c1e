"""Landing the monthly CSV files of all services: typed months in the lake, the rest in quarantine.

A file is its lines (``file_name, line_no, line``). Line 1 is the header, and its names, in any
order and letter case, say which raw column each field belongs to; a column that the header lacks
is NULL. A field may stand in double quotes, inside which a comma is text and a doubled quote is
one. A later line is loaded if it has as many fields as the header and every one parses under its
column's type; any other, unless it is empty, goes to quarantine whole, with the reason.

Service, year and month come from the file's name. A month's folder holds all files of that month
that are given, and landing a month again replaces only that folder, even if nothing loads now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import file_service
from ..operators.joins import is_small, maybe_broadcast
from ..session import work_dir
from . import lake as lake_io
from .csv_lines import NULL_TEXTS, parse_value
from .warehouse import DROPOFF, PICKUP

FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
LINEAGE = ["file_name", "line_no"]

# The columns that all services are read back with, beside pickup and dropoff time.
COMMON_COLUMNS = [
    ("VendorID", "bigint"), ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("ehail_fee", "double"),
    ("trip_type", "bigint"), ("dispatching_base_num", "string"), ("SR_Flag", "bigint"),
    ("Affiliated_base_number", "string")]


def unquoted(field: Column) -> Column:
    """A field's text without the quotes around it."""
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line; only lines with a quote need more than a split."""
    text = F.regexp_replace(line, r"\r\z", "")
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))
    return F.when(text.contains('"'), F.transform(found, unquoted)).otherwise(F.split(text, ",", -1))


def with_header(lines: DataFrame) -> DataFrame:
    """Every line after the first of its file that is not empty, with ``fields`` and ``header``."""
    rows = lines.select("file_name", "line_no", "line", split_fields(F.col("line")).alias("fields"))
    header = rows.where("line_no = 1").select("file_name", F.col("fields").alias("header"))
    filled = (F.col("line_no") > 1) & ~F.col("line").isin("", "\r")
    return rows.where(filled).join(maybe_broadcast(header, is_small(header)), "file_name", "left")


def not_null_text(field: Column) -> Column:
    """The field's text, or NULL if it is empty or ``NA``."""
    return F.when(~field.isin(NULL_TEXTS), field)


def parse_lines(lines: DataFrame, service: str) -> DataFrame:
    """One service's lines with its raw columns and ``reason``, NULL for a line that loads."""
    columns = lake_io.RAW_TYPES[service]
    names = F.array(*[F.lit(name.lower()) for name, _ in columns])
    rows = with_header(lines.where(file_service("file_name") == service))
    low = F.transform("header", F.lower)
    places = F.transform(names, lambda name: F.array_position(low, name).cast("int"))
    texts = F.transform(places, lambda p: F.when(p > 0, not_null_text(F.get("fields", p - 1))))
    # ``inline`` makes the texts a real column, which later expressions read instead of repeating.
    rows = rows.select("*", F.inline(F.array(F.struct(texts.alias("texts")))))
    typed = rows.select("*", *[parse_value(F.get("texts", F.lit(i)), kind).cast(kind).alias(name)
                               for i, (name, kind) in enumerate(columns)])
    lost = F.lit(False)
    for i, (name, _) in enumerate(columns):
        lost = lost | (F.get("texts", F.lit(i)).isNotNull() & F.col(name).isNull())
    reason = (F.when(F.col("header").isNull(), "no_header")
              .when(F.size("fields") != F.size("header"), "field_count").when(lost, "unparsable"))
    return typed.select(*LINEAGE, "line", *[name for name, _ in columns], reason.alias("reason"))


def land_files(lines: DataFrame, lake_root: str, quarantine_root: str) -> None:
    """Land the files of all services; each line is parsed once."""
    spark = lines.sparkSession
    parsed_root = work_dir(spark, "parsed")
    for service in lake_io.RAW_TYPES:
        path = f"{parsed_root}/{service}"
        lake_io.with_file_partitions(parse_lines(lines, service), "file_name").write.parquet(path)
        parsed = spark.read.parquet(path)
        months = lake_io.with_file_partitions(lines.where(
            (F.col("line_no") == 1) & (file_service("file_name") == service)), "file_name").select(
            *lake_io.PARTITION_COLUMNS).distinct().collect()  # a row for each month
        good = parsed.where(F.col("reason").isNull()).drop("line", "reason")
        bad = parsed.where(F.col("reason").isNotNull())
        lake_io.replace_partitions(good, months, lake_root)
        lake_io.replace_partitions(bad.select(*LINEAGE, "line", "reason", *lake_io.PARTITION_COLUMNS),
                                   months, quarantine_root)


def landed_service(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """One service's landed rows under its raw column names; empty if it has none."""
    columns = lake_io.RAW_TYPES[service] + [("file_name", "string"), ("line_no", "bigint"),
                                            ("year", "int"), ("month", "int"), ("taxitype", "string")]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    return (spark.read.schema(schema).parquet(lake_root).where(F.col("taxitype") == service))


def landed_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """The landed rows of all services under common names, NULL where a service lacks a column."""
    out = None
    for service in lake_io.RAW_TYPES:
        rows = landed_service(spark, lake_root, service).withColumnsRenamed(
            {PICKUP[service]: "pickup_datetime", DROPOFF[service]: "dropoff_datetime"})
        known = {c.lower() for c in rows.columns}
        rows = rows.select("taxitype", "year", "month", *LINEAGE, *[
            (F.col(name) if name.lower() in known else F.lit(None)).cast(kind).alias(name)
            for name, kind in COMMON_COLUMNS])
        out = rows if out is None else out.unionByName(rows)
    return out
