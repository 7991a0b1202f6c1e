"""Access to the raw input tables of one landing folder.

A folder holds one Parquet table per input: the three trip feeds as landed (one row
per CSV record, with the file and load it came from), the zone seed, the landing log
and the raw CSV lines waiting for the relational loader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}

# Tables whose rows cost much CPU each (text parsing): spread when they arrive in
# too few splits. Trip tables are not: their first step is a light filter before a
# shuffle, and spreading them would only add a shuffle.
CPU_HEAVY_TABLES = {"trip_csv_lines"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session has cores.

    A small table stored as one Parquet row group is read by a single task, so all
    work before the first shuffle would run on one core; a round-robin repartition to
    the default parallelism fixes that. Large inputs already have many splits and are
    returned unchanged, so this never adds a shuffle of big data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class Tables:
    """Lazy handles on the input tables under ``root``."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name)
            self._cache[name] = spread(df) if name in CPU_HEAVY_TABLES else df
        return self._cache[name]

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def trips(self, service: str) -> DataFrame:
        return self.table(TRIP_TABLES[service])

    @property
    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    @property
    def green(self) -> DataFrame:
        return self.table("green_trips")

    @property
    def fhv(self) -> DataFrame:
        return self.table("fhv_trips")

    @property
    def zones(self) -> DataFrame:
        return self.table("zone_lookup")

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("trip_csv_lines")
