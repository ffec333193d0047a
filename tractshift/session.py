"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the session names none and runs in local mode (a test run), a fresh folder is
    made for this process and registered as the checkpoint folder.  On a cluster a
    folder on one machine would be lost with it, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor shares "
                "(a distributed file system or object store path)")
        configured = tempfile.mkdtemp(prefix="tractshift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A new path under the shared checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "tables", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan: the branches read
    the written table instead of recomputing (or re-deciding) its lineage, and a lost
    executor costs a re-read, not a rerun of the upstream stages.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tractshift") -> SparkSession:
    """A session with the settings the analysis is tuned for.

    AQE re-plans joins from runtime sizes (broadcasting only what turns out small) and
    splits skewed shuffle partitions; the session time zone is UTC so fetch times
    compare the same everywhere.  Streaming state (one entry per tract cell, kept for
    late rows) lives in RocksDB, off the JVM heap, with changelog checkpoints so a
    micro-batch uploads only what changed.
    """
    spark = (SparkSession.builder.master(master).appName(app_name)
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
             .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark
