"""Jobs over landed CSV exports: parse, profile, count and load into a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources import csv_lines, relational
from ..sources.tables import Tables

RECORD_COLUMNS = [n for n, _ in csv_lines.YELLOW_CSV_COLUMNS]


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of the landed yellow CSV exports, typed, with file and line."""
    return csv_lines.scan_records(Tables(spark, root).csv_lines)


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed exports that are not valid records, with a reason."""
    return csv_lines.quarantine(Tables(spark, root).csv_lines)


def csv_sampled_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's column types inferred from its first 100 records."""
    return csv_lines.sampled_schema(Tables(spark, root).csv_lines)


def csv_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines, reader records and valid records per landed file."""
    return csv_lines.row_counts(Tables(spark, root).csv_lines)


def _fresh_database(spark: SparkSession) -> str:
    name = f"relational_{uuid.uuid4().hex[:10]}"
    return relational.create_database(spark, name, work_dir(spark, name))


def csv_to_relational_append(spark: SparkSession, root: str,
                             table: str = "yellow_tripdata") -> DataFrame:
    """Append the parsed exports to ``table`` in a new, empty database and return the
    table's contents."""
    db = _fresh_database(spark)
    records = csv_scan(spark, root).select(*RECORD_COLUMNS)
    relational.append_rows(records, table, database=db)
    return relational.read_table(spark, table, database=db)


def csv_to_relational_replace(spark: SparkSession, root: str,
                              table: str = "yellow_tripdata") -> DataFrame:
    """Drop and reload ``table`` from the parsed exports and return its contents."""
    db = _fresh_database(spark)
    records = csv_scan(spark, root).select(*RECORD_COLUMNS)
    relational.replace_table(records, table, database=db)
    return relational.read_table(spark, table, database=db)
