"""Declared table schemas: typed columns with descriptions and required/nullable modes.

A declaration is a JSON list of ``{name, mode, type, description}``. ``conform``
selects input columns by name ignoring case, casts them to the declared types,
renames them to the declared letter case and order, and attaches each description
as column metadata. ``require`` checks required columns for NULLs in one aggregation
and fails, naming the columns, before anything is written.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA_DIR = os.path.join(os.path.dirname(__file__), "schemas")

# Declared type names and the Spark types they load as. Trip times are wall-clock
# values, so a declared TIMESTAMP loads as timestamp_ntz unless told otherwise.
TYPE_MAP = {
    "INTEGER": "bigint", "INT64": "bigint", "FLOAT": "double", "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)", "STRING": "string", "BOOLEAN": "boolean", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "DATETIME": "timestamp_ntz",
}


class RequiredColumnError(ValueError):
    """A required column holds NULL."""


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    type: str
    required: bool
    description: str

    @property
    def spark_type(self) -> str:
        return TYPE_MAP.get(self.type.upper(), self.type)


def load_declaration(path_or_name: str) -> list[DeclaredColumn]:
    """Read a declaration from a path, or by name from the bundled schemas."""
    path = path_or_name if os.path.exists(path_or_name) else \
        os.path.join(SCHEMA_DIR, f"{path_or_name}.json")
    with open(path, encoding="utf-8") as fh:
        fields = json.load(fh)
    return [DeclaredColumn(f["name"], f["type"], f.get("mode", "NULLABLE").upper() == "REQUIRED",
                           f.get("description", "")) for f in fields]


def conform(df: DataFrame, declared: list[DeclaredColumn]) -> DataFrame:
    """Declared columns, in order and letter case, typed, with descriptions."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for d in declared:
        src = by_lower.get(d.name.lower())
        value = F.col(f"`{src}`").cast(d.spark_type) if src else F.lit(None).cast(d.spark_type)
        cols.append(value.alias(d.name, metadata={"comment": d.description,
                                                  "required": d.required}))
    return df.select(*cols)


def require(df: DataFrame, declared: list[DeclaredColumn]) -> DataFrame:
    """Fail with ``RequiredColumnError`` naming every required column holding NULL."""
    required = [d.name for d in declared if d.required]
    if not required:
        return df
    counts = df.agg(*[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c)
                      for c in required]).collect()[0]
    bad = [c for c in required if counts[c] > 0]
    if bad:
        raise RequiredColumnError(
            "NULL in required column(s): " + ", ".join(f"{c} ({counts[c]} rows)" for c in bad))
    return df


def require_per_row(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns re-emitted so that evaluating a row with a NULL in any of them fails
    the job with an error naming the column (checked on executors, no extra pass)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isNull(),
                                       F.raise_error(F.lit(f"NULL in required column {c}")))
                             .otherwise(F.col(c)))
    return out
