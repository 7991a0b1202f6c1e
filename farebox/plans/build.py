"""Building the serving layer in dependency order, then checking it.

  1. load the zone seed and store it (replacing the previous seed table);
  2. publish green and yellow staging as views, recomputed on every read (capped at
     the 100 lowest trip ids per service in the ``dev`` environment);
  3. store the zone dimension, the fact table partitioned by pickup month, and the
     monthly revenue mart, each replacing its previous contents;
  4. run the eleven checks on the staging actually built and store the report;
  5. return the report. Whoever runs the build delivers it and then calls
     ``quality.raise_on_errors``, which fails if an error-severity check did.

Every store is a whole-table overwrite, so rebuilding gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import month_start
from ..sources.lake import path_exists
from ..sources.tables import Tables
from . import quality, serving, staging, staging_views

DEV_ROWS = 100


def store(df: DataFrame, path: str, partition_by: list[str] | None = None,
          arranged: bool = False) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    A partitioned table is rebalanced on its partition columns first, so each
    partition is written as a few right-sized files, unless its rows are ``arranged``
    by them already. Files are packed with zstd, as hashed trip ids hardly shrink under snappy.
    """
    if partition_by and not arranged:
        df = df.hint("rebalance", *partition_by)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("compression", "zstd"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_model(df: DataFrame, name: str, root: str, arranged: bool = False) -> DataFrame:
    """Replace the model ``name`` under ``root`` and return it as stored.

    A model with pickup times is stored by pickup month; ``arranged`` if it comes in ranges of them.
    """
    if "pickup_datetime" not in df.columns:
        return store(df, f"{root}/{name}")
    month = month_start("pickup_datetime").cast("date")
    stored = store(df.withColumn("pickup_month", month), f"{root}/{name}", ["pickup_month"],
                   arranged)
    return stored.select(*df.columns)


def input_state(tables: Tables, names: Sequence[str]) -> str:
    """A digest of the tables' files (path, size, modification time), without reading them."""
    files = reduce(DataFrame.unionByName, [
        tables.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(tables.path(name)).select("path", "length", "modificationTime") for name in names])
    state = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64(*files.columns)))
    return "-".join(str(value) for value in state.first())


def rebuild_model(model: DataFrame, name: str, root: str, state: str) -> DataFrame:
    """Replace the model ``name`` under ``root``, noting the state of the inputs it is built from.

    The model comes in ranges of pickup times, as ``models.fact`` gives it.
    The old note goes first, so a build that stops midway is never taken for a finished one.
    """
    note = lambda text: store(model.sparkSession.range(1).select(F.lit(text).alias("state")),
                              f"{root}/{name}_inputs")
    note("being built")
    stored = store_model(model, name, root, arranged=True)
    note(state)
    return stored


def current_model(spark: SparkSession, name: str, root: str, state: str,
                  model: Callable[[], DataFrame]) -> DataFrame:
    """The stored model ``name``, built anew only if it is missing or its inputs have changed."""
    note = f"{root}/{name}_inputs"
    if path_exists(spark, note) and [r.state for r in spark.read.parquet(note).collect()] == [state]:
        return spark.read.parquet(f"{root}/{name}").drop("pickup_month")
    return rebuild_model(model(), name, root, state)


def build_serving_models(spark: SparkSession, tables: Tables, out_root: str,
                         corrected: bool = False, environment: str = "prod") -> DataFrame:
    """Build seed, staging views, dimension, fact and mart; return the stored check report."""
    seed = store(serving.seed_zones(tables.zones), f"{out_root}/seed_zone_lookup")
    limit = DEV_ROWS if environment == "dev" else None
    green, yellow = (spark.table(staging_views.publish(tables, spec, limit, by_time=True))
                     for spec in (staging.GREEN, staging.YELLOW))
    dim = store(serving.dim_zones(seed, corrected), f"{out_root}/dim_zones")
    fact = serving.fact_trips(green, yellow, dim, corrected)
    stored_fact = store(fact.withColumn("pickup_month", month_start("pickup_datetime").cast("date")),
                        f"{out_root}/fact_trips", ["pickup_month"], arranged=True)
    store(serving.monthly_zone_revenue(stored_fact.drop("pickup_month")),
          f"{out_root}/dm_monthly_zone_revenue")
    return store(quality.quality_report(green, yellow, seed), f"{out_root}/quality_report")
