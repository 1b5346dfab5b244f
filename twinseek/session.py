"""Session settings, shared scratch space and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.config import MAX_BROADCAST_ROWS


def build_session(master: str = "local[*]", app_name: str = "twinseek",
                  shuffle_partitions: int = 8, driver_memory: str = "16g",
                  **conf: str) -> SparkSession:
    """Create a session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions, timestamps are read in UTC, and the web UI stays off. In
    local mode every task runs in the driver, so ``driver_memory`` sizes
    the whole engine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        # The JVM's Unicode case mapping (final sigma and dotted I included)
        # lower-cases text about ten times faster than the ICU one.
        .config("spark.sql.icu.caseMappings.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. When it
    is unset, as in local tests, a fresh local folder becomes the context's
    checkpoint directory so that the same code runs unchanged.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="twinseek-ckpt-")
    sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    base = shared_dir(spark)
    return os.path.join(base, "twinseek", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut a plan's lineage by writing it as a Parquet table in the shared
    folder and reading it back.

    The written table survives the loss of executors, is computed in one
    pass (an RDD checkpoint would compute the plan a second time to save
    it), and later reads prune columns and push filters into the scan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def persisted(df: DataFrame) -> DataFrame:
    """Keep a small, reused per-batch table in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       small: bool | None = None) -> DataFrame:
    """Hint a broadcast only after checking the row count of ``df``.

    ``small`` passes a decision already made from known sizes; otherwise
    ``df`` is persisted and counted here. Above ``max_rows`` the plain
    DataFrame is returned, and the join falls back to a shuffle join whose
    skewed partitions adaptive execution splits.
    """
    if small is None:
        df = persisted(df)
        small = df.count() <= max_rows
    return F.broadcast(df) if small else df
