"""Conforming a result to a declared column list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(columns: str) -> list[tuple[str, str]]:
    """``"a bigint, b string"`` -> ``[("a", "bigint"), ("b", "string")]``."""
    return [tuple(part.strip().rsplit(" ", 1)) for part in columns.split(",") if part.strip()]


def conform(df: DataFrame, columns: str) -> DataFrame:
    """Keep exactly the declared columns, in order, cast to the declared types.

    Star-schema operators keep local timestamps (``timestamp_ntz``); released tables declare ``timestamp``,
    which the cast reads in the session time zone.
    """
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in parse_columns(columns)])
