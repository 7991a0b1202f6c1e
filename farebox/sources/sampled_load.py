"""Loading CSV files whose types are not declared but inferred from their first records.

Each file gets its own schema: the type of a column is the narrowest that takes every value among
the file's first records. The whole file is then loaded under it, or not at all: one later value
that doesn't fit leaves the file without rows, is counted in the report, and stops no other file.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .csv_lines import infer_types, parse_value
from .feed import not_null_text, split_fields, with_header

SAMPLE = 100
FOLDERS_AT_ONCE = 8


def records(lines: DataFrame) -> DataFrame:
    """The lines that have as many fields as their file's header."""
    return with_header(lines).where(F.size("fields") == F.size("header"))


def inferred_schemas(lines: DataFrame, found: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(file_name, position, column_name, inferred_type)``; string for a column without values."""
    first = Window.partitionBy("file_name").orderBy("line_no")
    head = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample)
    header = lines.where("line_no = 1").select("file_name", F.posexplode(split_fields(F.col("line"))))
    columns = header.select("file_name", (F.col("pos") + 1).alias("position"),
                            F.col("col").alias("column_name"))
    types = infer_types(head).drop("column_name")
    return columns.join(types, ["file_name", "position"], "left").withColumn(
        "inferred_type", F.coalesce("inferred_type", F.lit("string")))


def fits(value: Column, kind: Column) -> Column:
    """Whether a text parses under the named type."""
    fit = kind == "string"
    for name in ("bigint", "double", "timestamp_ntz"):
        fit = fit | ((kind == name) & parse_value(value, name).isNotNull())
    return fit


def load_files(lines: DataFrame, out_root: str, sample: int = SAMPLE) -> DataFrame:
    """Store every file that fits its inferred schema; returns the report by file and column.

    Files with the same columns and types are stored together, in ``<out_root>/schema=<n>``, with
    their ``file_name``; the report is stored in ``<out_root>/report``.
    """
    spark = lines.sparkSession
    found = records(lines)
    schemas = inferred_schemas(lines, found, sample)
    of_file = schemas.groupBy("file_name").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "inferred_type"))),
        lambda c: c["inferred_type"]).alias("types"))
    cells = found.join(of_file, "file_name").select(
        "file_name", F.posexplode(F.arrays_zip("fields", "types")).alias("pos", "cell"))
    value = not_null_text(F.col("cell.fields"))
    counts = (cells.where(value.isNotNull())
              .groupBy("file_name", (F.col("pos") + 1).alias("position"))
              .agg(F.count(F.lit(1)).alias("filled"),
                   F.count_if(~fits(value, F.col("cell.types"))).alias("misfits")))
    whole = Window.partitionBy("file_name")
    (schemas.join(counts, ["file_name", "position"], "left").fillna(0, ["filled", "misfits"])
     .withColumn("loaded", F.sum("misfits").over(whole) == 0)
     .select("file_name", F.col("position").cast("int").alias("position"), "column_name",
             "inferred_type", "misfits", "loaded",
             F.when(F.col("loaded"), F.col("filled")).otherwise(0).alias("loaded_values"))
     .write.mode("overwrite").parquet(f"{out_root}/report"))
    report = spark.read.parquet(f"{out_root}/report")

    store_loaded(found, report, out_root)
    return report


def store_loaded(found: DataFrame, report: DataFrame, out_root: str) -> None:
    """Store the loaded files' rows, typed, a folder for each set of columns and types.

    The rows are first stored as texts by folder, so that typing a folder reads only its own.
    """
    spark = found.sparkSession
    column = F.struct("column_name", "inferred_type", "position")
    of_file = report.where("loaded").groupBy("file_name").agg(
        F.array_sort(F.collect_list(column)).alias("columns"))
    kind = F.to_json(F.transform("columns", lambda c: F.struct(c["column_name"], c["inferred_type"])))
    of_file = of_file.withColumn("kind", kind)
    kinds = [r.kind for r in of_file.select("kind").distinct().orderBy("kind").collect()]
    numbers = spark.createDataFrame(list(enumerate(kinds)), "schema int, kind string")
    texts = F.transform("columns", lambda c: not_null_text(F.get("fields", c["position"] - 1)))
    by_folder = f"{work_dir(spark, 'records')}/texts"
    (found.join(of_file.join(numbers, "kind"), "file_name")
     .select("file_name", texts.alias("texts"), "schema")
     .hint("rebalance", "schema").write.partitionBy("schema").parquet(by_folder))
    rows = spark.read.schema("file_name string, texts array<string>, schema int").parquet(by_folder)

    def store(number: int) -> None:
        columns = [list(c.values()) for c in json.loads(kinds[number])]
        rows.where(F.col("schema") == number).select("file_name", *[
            parse_value(F.get("texts", F.lit(i)), kind).cast(kind).alias(name)
            for i, (name, kind) in enumerate(columns)]).write.mode("overwrite").parquet(
            f"{out_root}/schema={number}")

    with ThreadPoolExecutor(FOLDERS_AT_ONCE) as pool:
        list(pool.map(store, range(len(kinds))))
