"""Session helpers: the settings every job expects, and the shared folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session clock (all stored timestamps are UTC)
# and adaptive execution for runtime coalescing and skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # rows with raw JSON take some 15 times their shuffled size when a task sorts them
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # a body that repeats a JSON member is read with the last one, not lost
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Shuffles start with this many partitions or more, and adaptive execution joins small ones: a task
# sorts a bounded part of the rows even if the session's own number suits small inputs.  Above 200,
# a writing task would sort its rows in memory too.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTITIONS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    if spark.conf.get(INITIAL_PARTITIONS, None) is None:
        spark.conf.set(INITIAL_PARTITIONS, str(max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "sellerflow") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config(INITIAL_PARTITIONS, str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
        # small local inputs are CPU-heavy JSON: keep more post-shuffle tasks
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sellerflow.pagePartitions", str(os.cpu_count() if cores == "*" else cores))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach;
    without it the job stops, since executors would write to their own disks.
    Only a session whose executors run in this process gets a fresh local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"spark.checkpoint.dir must name a shared folder when the master is {master}")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sellerflow-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the shared checkpoint folder.

    Spark makes the folder when it writes there."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)


def stage_table(df, name: str):
    """Write ``df`` once as Parquet in a new folder under the shared checkpoint
    folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame only
    once, and the read-back carries file statistics and column pruning."""
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
