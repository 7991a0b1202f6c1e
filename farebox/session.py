"""Session helpers: a tuned local session for development and a scratch-folder policy.

Jobs that write (lake, warehouse, stored models, checkpoints) write under the folder
named by the session's ``spark.checkpoint.dir``, which on a cluster is shared storage.
Only when it is unset (a developer laptop, a test) do we pick a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "farebox") -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


class NoSharedFolder(RuntimeError):
    """A cluster session has no ``spark.checkpoint.dir`` to write checkpoints to."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session without one (a laptop, a
    test) gets a fresh temporary folder; a cluster session without one is an error,
    since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="farebox-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def tables_root(spark: SparkSession) -> str:
    """The folder of the tables that each build replaces."""
    return f"{checkpoint_root(spark)}/tables"


def size_for_input(spark: SparkSession, input_bytes: int,
                   target_partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Size shuffles and scan splits for an input of ``input_bytes``.

    Sets ``spark.sql.shuffle.partitions`` so that an average shuffle partition holds
    about ``target_partition_bytes`` of the input (adaptive execution then coalesces
    small ones and splits skewed ones), caps scan splits at 256 MB, and keeps the
    advisory post-shuffle size at 128 MB so partitions fit executor memory without
    spilling. Returns the partition count. Example: 100 TB gives about 400,000.
    """
    partitions = max(8, -(-input_bytes // target_partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return partitions
