"""Session settings and the shared work folder.

Jobs that write (documents, snapshots, streaming checkpoints) put their output under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared storage; it is read from
the session and never replaced. Only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "citygraph", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution and skew-join splitting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up only when a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="citygraph-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of one job, under the checkpoint folder. The folder is
    not created; the first write does that."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str = "stored") -> DataFrame:
    """``rows`` worked out once, written to a new folder and read back. Compressed columns take a fraction of
    the disk that a checkpoint of the same rows does."""
    path = work_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that only finished steps used. It does so when the objects that stand for them
    are collected as garbage, which on a driver with much free memory may otherwise come long after the disks are full."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def local_path(path: str) -> str:
    """A plain file-system path for a local ``file:`` URI, for small driver-side files."""
    return path[len("file:"):] if path.startswith("file:") else path
