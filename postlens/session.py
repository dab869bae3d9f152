"""Session settings and the shared folders jobs write to.

Jobs write side tables and lineage cuts under one output root. The root is,
in order: the session setting ``spark.postlens.outputDir``; a ``postlens``
folder inside ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints); a ``postlens`` folder inside ``spark.sql.warehouse.dir``, or, where
that is local to one machine of a cluster, inside the user's folder on Hadoop's
default file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.postlens.outputDir"


def build_session(master: str = "local[*]", app_name: str = "postlens", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC timestamps; adaptive execution (shuffle partitions coalesced towards
    128 MB, skewed join partitions split); streaming state kept in RocksDB, off
    the JVM heap, since first-delivery and dedupe state grows with the number
    of posts and snapshots. On a cluster pass a ``shuffle_partitions`` sized to
    the data (AQE only coalesces downwards) and a shared ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def _shared_folder(spark: SparkSession) -> str:
    """The warehouse folder, or the user's folder on the cluster's file system if the warehouse is local."""
    warehouse = _conf(spark, "spark.sql.warehouse.dir")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    home = hadoop.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration()).getHomeDirectory().toString()
    return home if warehouse.startswith("file:") and not home.startswith("file:") else warehouse.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current is None:
        current = _shared_folder(spark) + "/_postlens_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def output_root(spark: SparkSession) -> str:
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if base is None:
        base = _shared_folder(spark)
    return base.rstrip("/") + "/postlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else is ever written there."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the session's checkpoint folder (reliable, survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
