"""Spark session and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "consigna", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on: it coalesces small shuffles, converts joins whose side turns out
    small at run time into broadcast joins, and splits skewed join partitions (one barcode can hold a
    large share of all settlement lines). Time columns are zone-less, so the session zone is pinned.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local-mode session
    without the setting gets a fresh folder of its own, which is then registered as its checkpoint
    directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="consigna-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one stored table or stream."""
    root = checkpoint_root(spark)
    return f"{root}/consigna/{purpose}-{uuid.uuid4().hex[:12]}"
