"""Shared fixtures: one local Spark session, DuckDB views over the same tables, and
an order-insensitive comparison of Spark results with reference SQL."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "zone_lookup", "landed_files",
          "trip_csv_lines", "zone_deliveries"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="farebox-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("farebox-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return data_dir("odd")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    """A comparable form of one value: floats stay floats, the rest become text."""
    if v is None:
        return "NULL"
    if isinstance(v, float):
        return "NULL" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("1e-9")))
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour"):
            return v.strftime("%Y-%m-%d %H:%M:%S.%f")
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    if isinstance(v, int) or type(v).__name__.startswith("int"):
        return str(int(v))
    return str(v)


def _sort_key(row):
    return tuple(("", f"{v:.4g}") if isinstance(v, float) else (v, "") for v in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_sort_key)


def rows_match(a, b, rel: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, columns: bool = True):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    con = duck_for(root)
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = spark_rows(df)
    if columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = canonical_rows(got), canonical_rows(expected)
    if not all(rows_match(a, b) for a, b in zip(g, e)):
        diff = [(a, b) for a, b in zip(g, e) if not rows_match(a, b)][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
