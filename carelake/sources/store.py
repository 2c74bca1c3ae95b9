"""Writing intermediate and released tables without overwriting anything being read.

Every write goes to a new folder. Replacing a table means writing a new version beside the old ones and
recording it in an append-only version log; readers take the newest version. Nothing is deleted, so a
reader never sees a half-replaced table, and a job that dies midway leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_LOG = "_versions"


def write_new(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` to a folder that must not exist yet; returns the path."""
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def new_version_id() -> str:
    """Sortable id: UTC time to the microsecond, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, dest: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``dest`` and make it current; returns the version path."""
    spark = df.sparkSession
    version = new_version_id()
    path = f"{dest.rstrip('/')}/v={version}"
    write_new(df, path, fmt, **options)
    rows = spark.read.format(fmt).options(**options).load(path).count() if fmt == "parquet" else None
    log = spark.createDataFrame(
        [(version, path, fmt, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "version string, path string, format string, rows long, written_at timestamp",
    )
    log.coalesce(1).write.mode("append").parquet(f"{dest.rstrip('/')}/{VERSION_LOG}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def current_version(spark: SparkSession, dest: str) -> str | None:
    """Path of the newest version of the table at ``dest``, or None if none was written."""
    log_path = f"{dest.rstrip('/')}/{VERSION_LOG}"
    if not path_exists(spark, log_path):
        return None
    log = spark.read.parquet(log_path)
    row = log.orderBy(F.col("version").desc()).select("path").first()
    return row[0] if row else None


def read_current(spark: SparkSession, dest: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the newest version of the table at ``dest``."""
    path = current_version(spark, dest)
    if path is None:
        raise FileNotFoundError(f"no version written at {dest}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
