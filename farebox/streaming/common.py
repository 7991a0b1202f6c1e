"""Helpers shared by the streaming jobs: arrival sources, versioned results, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (off-heap, spills to local disk, snapshots
    to the checkpoint) unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_arrivals(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int = 10) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (oldest first)."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False)
            .parquet(path))


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class VersionedTable:
    """A small result table rewritten by every micro-batch.

    Batch ``b`` writes the whole table to ``<root>/v=<b>``; readers take the highest
    version. A replayed batch overwrites its own version with the same content, and
    earlier versions are never touched, so a crash at any point leaves a consistent
    latest version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_before(self, batch_id: int) -> DataFrame | None:
        older = [v for v in self._versions() if v < batch_id]
        return self.read(older[-1]) if older else None

    def latest(self) -> DataFrame | None:
        versions = self._versions()
        return self.read(versions[-1]) if versions else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")


class UpdateLog:
    """Result of an update-mode aggregation kept as a log of changed rows.

    Batch ``b`` writes only the groups whose values changed, to ``<root>/batch=<b>``
    (replaced if the batch is replayed); the current result holds, per key, the row
    of the highest batch. Every ``compact_every`` batches the current result is also
    written as a base snapshot ``<root>/base=<b>``; readers start from the latest base
    and the batches after it, so reading stays proportional to the result plus recent
    changes. Nothing is deleted; older folders are simply no longer read.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def _ids(self, prefix: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix + "=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.current(base_before=batch_id).write.mode("overwrite").parquet(
                f"{self.root}/base={batch_id}")

    def current(self, base_before: int | None = None) -> DataFrame:
        """Per key, its latest row (from bases older than ``base_before`` if given)."""
        from pyspark.sql import Window
        from pyspark.sql import functions as F
        bases = [b for b in self._ids("base") if base_before is None or b < base_before]
        base_id = bases[-1] if bases else -1
        batches = [b for b in self._ids("batch") if b > base_id]
        parts = []
        if base_id >= 0:
            parts.append(self.spark.read.parquet(f"{self.root}/base={base_id}")
                         .withColumn("batch", F.lit(base_id)))
        if batches:
            parts.append(self.spark.read.option("basePath", self.root)
                         .parquet(*[f"{self.root}/batch={b}" for b in batches]))
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in log.columns if c != "batch"]
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return (log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .select(*values))
