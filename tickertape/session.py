"""Session-level helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir` (this application's subfolder).

    Streaming checkpoints, lineage checkpoints and job-owned tables live there, so they
    survive the loss of any executor.  A machine-local temporary folder would not.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach "
            "(HDFS, S3, a shared mount) before running jobs that keep tables or checkpoints"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "tickertape") -> SparkSession:
    """A local session tuned like the cluster profile: UTC, adaptive execution, no UI.

    Shuffle partitions follow the core count; adaptive execution coalesces small
    partitions, broadcasts build sides it measures as small and splits skewed ones.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
