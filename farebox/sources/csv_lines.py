"""Parsing landed CSV exports held as physical lines (``file_name, line_no, line``).

Every step is a column expression over lines, so files of any size parse in parallel
across tasks; the only per-file state is the header, joined back to each line (a
size-checked broadcast, or a shuffle join that adaptive execution splits when one
file is very large).

A line is a data record when it is not line 1, is not empty, differs from the
header, splits on commas into exactly as many fields as the header has, and every
field parses under its column's declared type. Fields bind to columns by the header's
names, so a file whose header lists the columns in another order still loads
correctly. An empty field or the text ``NA`` is NULL. One trailing carriage return
per line is ignored. Everything else goes to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import is_small, maybe_broadcast

# Declared yellow export columns, in file order, with their types.
YELLOW_CSV_COLUMNS = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"),
]

# Value shapes accepted for each type. \z is the very end; $ also matches before a last
# carriage return.
INTEGER_TEXT = r"^[+-]?\d+(\.0+)?\z"
PLAIN_INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
NULL_TEXTS = ["", "NA"]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed and split into fields."""
    text = F.regexp_replace("line", r"\r\z", "")
    return (lines.withColumn("text", text)
            .withColumn("fields", F.split(F.col("text"), ",", -1)))


def headers(cleaned: DataFrame) -> DataFrame:
    """Line 1 of each file: its text and column names."""
    return cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("header_text"), F.col("fields").alias("header"))


def with_headers(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines with their file's header text and column names."""
    h = headers(cleaned)
    return cleaned.join(maybe_broadcast(h, is_small(h)), "file_name", "left")


def is_null_text(v: Column) -> Column:
    """True for a missing field, an empty field or the text NA."""
    return v.isNull() | v.isin(NULL_TEXTS)


def parse_value(v: Column, spark_type: str) -> Column:
    """Typed value of one field; NULL for NULL markers and for text that does not parse."""
    if spark_type == "bigint":
        ok = v.rlike(INTEGER_TEXT)
        return F.when(ok, F.regexp_replace(v, r"\.0+\z", "").try_cast("bigint"))
    if spark_type == "double":
        return F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))
    if spark_type == "timestamp_ntz":
        return F.when(v.rlike(TIMESTAMP_TEXT), v.try_cast("timestamp_ntz"))
    return v


def classify_lines(lines: DataFrame, columns=YELLOW_CSV_COLUMNS) -> DataFrame:
    """Every line with its typed values and ``reason`` (NULL for a data record).

    The declared columns' texts are gathered once per line into an array, by header
    name (``transform`` over the column names), with NULL markers already NULL; each
    typed column is then a small lookup and parse of one element, which keeps the
    generated code of the stage compact.
    """
    rows = with_headers(clean_lines(lines))
    names = [n for n, _ in columns]
    name_array = F.array(*[F.lit(n) for n in names])
    positions = F.transform(name_array,
                            lambda n: F.array_position(F.col("header"), n).cast("int"))
    raw = F.transform(positions, lambda p: F.when(p > 0, F.try_element_at(F.col("fields"), p)))
    cleaned = F.transform(raw, lambda v: F.when(~is_null_text(v), v))
    # A one-row ``inline`` makes the gathered texts a real column: later expressions
    # read it instead of re-evaluating the array per reference.
    gathered = rows.select("file_name", "line_no", "line", "text", "header_text", "fields",
                           "header", F.inline(F.array(F.struct(
                               cleaned.alias("_v"),
                               F.exists(positions, lambda p: p == 0).alias("_missing")))))
    typed = gathered.select(
        "*", *[parse_value(F.col("_v")[i], t).cast(t).alias(n)
               for i, (n, t) in enumerate(columns)])
    any_failed = F.lit(False)
    for i, n in enumerate(names):
        any_failed = any_failed | (F.col("_v")[i].isNotNull() & F.col(n).isNull())
    reason = (F.when(F.col("line_no") == 1, "header")
              .when(F.col("header").isNull(), "no_header")
              .when(F.col("text") == "", "empty")
              .when(F.col("text") == F.col("header_text"), "repeated_header")
              .when(F.col("_missing"), "header_missing_column")
              .when(F.size("fields") != F.size("header"), "field_count")
              .when(any_failed, "unparsable"))
    return typed.select("file_name", "line_no", "line", *names, reason.alias("reason"))


def scan_records(lines: DataFrame, columns=YELLOW_CSV_COLUMNS) -> DataFrame:
    """Valid data records: file_name, line_no and the typed columns."""
    c = classify_lines(lines, columns)
    return c.where(F.col("reason").isNull()).select("file_name", "line_no",
                                                    *[n for n, _ in columns])


def quarantine(lines: DataFrame, columns=YELLOW_CSV_COLUMNS) -> DataFrame:
    """Every line that is not a data record, with its reason."""
    c = classify_lines(lines, columns)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def row_counts(lines: DataFrame, columns=YELLOW_CSV_COLUMNS) -> DataFrame:
    """Per file: physical lines, reader records (non-empty lines after line 1) and
    valid data records, in one aggregation."""
    c = classify_lines(lines, columns)
    text = F.regexp_replace("line", r"\r\z", "")
    return (c.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count(F.when((F.col("line_no") > 1) & (text != ""), 1)).alias("record_count"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_count")))


def sample_records(lines: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` well-formed records of each file, by line number.

    Well-formed: after the header, non-empty, not a repeated header, with as many
    fields as the header. The ``row_number <= n`` filter runs as a group limit before
    the shuffle, so a large file sends at most ``n`` lines per task.
    """
    rows = with_headers(clean_lines(lines))
    ok = ((F.col("line_no") > 1) & (F.col("text") != "")
          & (F.col("text") != F.col("header_text")) & (F.size("fields") == F.size("header")))
    w = Window.partitionBy("file_name").orderBy("line_no")
    return (rows.where(ok).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def infer_types(sample: DataFrame) -> DataFrame:
    """Per file and header column: the first of bigint, double, timestamp_ntz, string
    accepting every non-NULL sampled value (string when all are NULL)."""
    cells = sample.select("file_name", "header", F.posexplode("fields").alias("pos", "value"))
    cells = cells.select("file_name", (F.col("pos") + 1).alias("position"),
                         F.element_at("header", (F.col("pos") + 1).cast("int")).alias("column_name"),
                         F.when(~is_null_text(F.col("value")), F.col("value")).alias("value"))
    v = F.col("value")

    def every(cond: Column) -> Column:
        return F.bool_and(F.coalesce(cond, F.lit(True)) | v.isNull())

    agg = (cells.groupBy("file_name", "position", "column_name")
           .agg(F.count(v).alias("values"),
                every(v.rlike(PLAIN_INTEGER_TEXT) & v.try_cast("bigint").isNotNull()).alias("ints"),
                every(v.rlike(DECIMAL_TEXT)).alias("decimals"),
                every(v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp_ntz").isNotNull())
                .alias("times")))
    inferred = (F.when(F.col("values") == 0, "string").when(F.col("ints"), "bigint")
                .when(F.col("decimals"), "double").when(F.col("times"), "timestamp_ntz")
                .otherwise("string"))
    return agg.select("file_name", F.col("position").cast("int"), "column_name",
                      inferred.alias("inferred_type"))


def sampled_schema(lines: DataFrame, n: int = 100) -> DataFrame:
    """Each file's inferred column types from its first ``n`` records.

    Columns come from the header, so a file without records has string columns.
    """
    columns = headers(clean_lines(lines)).select("file_name", F.posexplode("header")).select(
        "file_name", (F.col("pos") + 1).alias("position"), F.col("col").alias("column_name"))
    types = infer_types(sample_records(lines, n)).drop("column_name")
    return columns.join(types, ["file_name", "position"], "left").withColumn(
        "inferred_type", F.coalesce("inferred_type", F.lit("string")))


def load_with_inferred_schema(lines: DataFrame, file_name: str, n: int = 100) -> DataFrame:
    """All records of one file parsed with the one schema inferred from its sample."""
    one = lines.where(F.col("file_name") == file_name)
    schema = [(r.column_name, r.inferred_type) for r in
              sampled_schema(one, n).orderBy("position").collect()]
    return scan_records(one, schema)
