"""Session helpers: a tuned SparkSession and the shared folder for durable state."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "courtside",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession configured for these jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles hot keys that survive our own salting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # streaming state (seen request ids, latest quote per key) grows with the number
        # of keys; RocksDB keeps it off the JVM heap and checkpoints it incrementally
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        current = tempfile.mkdtemp(prefix="courtside-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def run_folder(spark: SparkSession, kind: str = "runs") -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/courtside/{kind}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, kind: str, *parts: str) -> str:
    """A folder under the shared folder that is the same for the same parts."""
    digest = hashlib.sha1("|".join(os.path.abspath(p) if os.path.exists(p) else p
                                   for p in parts).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/courtside/{kind}/{digest}"
