"""Spark session helpers: configuration and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Noting the caller of every column expression doubles the time to build plans for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_dir(spark: SparkSession, name: str = "work") -> str:
    """A new folder for intermediate tables of one run, inside the shared checkpoint folder."""
    configured = spark.conf.get("spark.carelake.workDir", None)
    base = configured or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(rows: DataFrame, rows_per_task: int) -> int:
    """How many partitions keep each at about ``rows_per_task`` rows, and all cores busy.

    Adaptive execution sizes tasks by compressed bytes, which tell little where rows repeat or multiply. Meant for tables
    read from files: counting their rows is cheap.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
