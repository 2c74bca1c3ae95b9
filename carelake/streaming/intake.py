"""Append delivery year files to their table as they land, exactly once, with Structured Streaming.

Deliveries arrive as yearly files of each table (``<table>_<year>/`` folders of Parquet parts). The stream
reads new files under the landing folder with a fixed schema, stamps each row with the extract date of its
file's year (31 December) and appends to the table folder. The checkpoint records which files were taken,
so a restarted or re-run intake never appends a file twice and a lost executor only repeats its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelake.session import checkpoint_dir

YEAR_IN_FOLDER = r"_([0-9]{4})/[^/]+$"


def stamped(files: DataFrame) -> DataFrame:
    """Rows with ``extract_dt`` = 31 December of the year in their file's folder name."""
    year = F.regexp_extract(F.col("_metadata.file_path"), YEAR_IN_FOLDER, 1).cast("int")
    return files.withColumn("extract_dt", F.make_date(year, F.lit(12), F.lit(31)))


def intake_deliveries(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint: str | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Start the intake of ``<landing_dir>/<table>_<year>/`` files into ``table_dir``.

    With ``once`` the stream takes every file present now and stops (``availableNow``); otherwise it keeps
    watching the folder. The checkpoint defaults to a folder named for the table inside the session's
    shared checkpoint folder.
    """
    checkpoint = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/intake-{table}"
    rows = spark.readStream.schema(schema).parquet(f"{landing_dir.rstrip('/')}/{table}_*/")
    writer = (
        stamped(rows).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)
