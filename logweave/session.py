"""Session helpers: a configured SparkSession and a shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from logweave.functions.json import allow_repeated_keys


def build_session(master: str | None = None, app_name: str = "logweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators assume.

    Times are interpreted in UTC and adaptive execution is on, so that shuffle partition
    counts and skewed joins are re-planned from runtime statistics. For large inputs, set
    ``shuffle_partitions`` to about the largest shuffle's input divided by 200 MB; adaptive
    execution then merges partitions towards 128 MB and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    allow_repeated_keys(spark)
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sink tables and marks.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor
    can reach. Only when the setting is absent (a local run) is a private folder made and
    registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="logweave-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"
