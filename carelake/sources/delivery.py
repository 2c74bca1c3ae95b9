"""Reading deliveries: fixed-width and delimited files typed by a layout, year files appended, manifests.

A layout is a list of :class:`Field` (name, type, width). Types are ``CHAR`` (text), ``NUM`` (a number;
a width ``w.d`` with ``d > 0`` reads as double, else as a whole number) and ``DATE`` (``yyyymmdd``).
Every field is typed with ``try_`` casts, so a bad value never stops the job: a line with any field that
has text but no typed value is set aside as a reject, with its file and line number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import checkpoint_dir

DATE_PATTERN = "yyyyMMdd"
END_MARK = "\u0003"


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    width: str

    @property
    def chars(self) -> int:
        """Characters the field spans; a width ``w.d`` spans ``w`` (no implied decimal)."""
        return int(str(self.width).split(".")[0])

    @property
    def spark_type(self) -> str:
        kind = self.type.upper()
        if kind == "DATE":
            return "date"
        if kind == "NUM":
            decimals = str(self.width).split(".")[1] if "." in str(self.width) else "0"
            return "double" if int(decimals) > 0 else "bigint"
        return "string"


def layout_from_rows(rows: list[tuple]) -> list[Field]:
    """Layout from ``(name, type, width)`` rows, as a layout file lists them."""
    return [Field(str(n).lower(), str(t).upper(), str(w)) for n, t, w in rows]


def _typed(raw: Column, field: Field) -> Column:
    kind = field.spark_type
    if kind == "date":
        return F.try_to_date(raw, DATE_PATTERN)
    if kind == "string":
        return raw
    return raw.try_cast(kind)


def _split_typed(lines: DataFrame, layout: list[Field], raw: list[Column], broken: Column) -> tuple[DataFrame, DataFrame]:
    """Type the ``raw`` text of each field (empty: null); returns typed rows and numbered rejects.

    Rejects are ``broken`` lines and those with a field that has text but no value of its type.
    """
    values = [F.when(text != "", text) if f.spark_type == "string" else _typed(text, f) for text, f in zip(raw, layout)]
    bad = F.coalesce(broken, F.lit(False))
    for text, value, f in zip(raw, values, layout):
        # Text is never a bad value; others are rarely null, so their text is seldom looked at.
        if f.spark_type != "string":
            bad = bad | (value.isNull() & (F.coalesce(text, F.lit("")) != ""))
    rows = lines.where(~bad).select(*[value.alias(f.name) for value, f in zip(values, layout)])
    return rows, _rejects(lines, bad)


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line with its file, the split it was read in and an id that grows along the split."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("__mid"),
    )


def _rejects(lines: DataFrame, bad: Column) -> DataFrame:
    """``file_name, line_no, line`` of the bad lines; line numbers are 1-based per file.

    A line's number is its position in its split plus the lines of the file's earlier splits. A file scan's
    partitions are fixed, so the ids repeat exactly when a task is retried. Bad lines are found and all lines are counted
    in one scan, which runs at once: the good lines of a split are summed up in one row before anything moves.
    """
    checkpoint_dir(lines.sparkSession)
    tally = lines.groupBy(
        "file_name", "__block", F.when(bad, F.col("__mid")).alias("__mid"), F.when(bad, F.col("line")).alias("line")
    ).agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n")).checkpoint()
    splits = tally.groupBy("file_name", "__block").agg(F.min("__first").alias("__first"), F.sum("__n").alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    return tally.drop("__first", "__n").where("__mid IS NOT NULL").join(offsets, ["file_name", "__block"]).select(
        "file_name", (F.col("__mid") - F.col("__first") + F.col("__before") + 1).alias("line_no"), "line"
    )


def read_fixed_width(spark: SparkSession, paths: list[str], layout: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Slice each line at the layout's positions (1-based, inclusive), drop trailing spaces, blank -> null.

    Returns ``(rows, rejects)``; rejects carry ``file_name, line_no, line``.
    """
    start, raw = 1, []
    for f in layout:
        raw.append(F.rtrim(F.substring("line", start, f.chars)))
        start += f.chars
    return _split_typed(_lines(spark, paths), layout, raw, F.lit(False))


def read_delimited(spark: SparkSession, paths: list[str], layout: list[Field], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Headerless delimited files with optional double quotes; missing trailing fields are null.

    Returns ``(rows, rejects)``; rejects carry ``file_name, line_no, line``. A line is a reject if a field does not
    type, if it has more fields than the layout or if a quote stays open. Blank lines are skipped.
    """
    # An end mark is read as one field more: where it isn't found, the line has surplus fields or an open quote.
    names = [f"f{i}" for i in range(len(layout) + 1)]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    marked = F.concat("line", F.lit(sep + END_MARK))
    lines = _lines(spark, paths).where(F.trim("line") != "")
    parsed = lines.withColumn("__fields", F.from_csv(marked, schema.simpleString()[7:-1].replace(":", " "), options))
    fields = [F.col(f"__fields.{name}") for name in names]
    raw = [F.when(field != END_MARK, field) for field in fields[:-1]]
    complete = F.array_contains(F.array(*[F.coalesce(field, F.lit("")) for field in fields]), END_MARK)
    return _split_typed(parsed, layout, raw, ~complete)


def table_name_of(file_name: str) -> str:
    """Table name of a delivery file: the name up to the first ``_`` part that starts with ``res``, equals
    ``j`` or ``file``, or is all digits."""
    base = re.sub(r"\.[A-Za-z0-9]+$", "", file_name.rstrip("/").split("/")[-1])
    parts = base.split("_")
    kept = []
    for part in parts:
        if part.lower().startswith("res") or part.lower() in ("j", "file") or part.isdigit():
            break
        kept.append(part)
    return "_".join(kept)


def year_of(file_name: str) -> int:
    years = [p for p in file_name.rstrip("/").split("/")[-1].split("_") if re.fullmatch(r"\d{4}", p)]
    if not years:
        raise ValueError(f"no year in delivery file name {file_name}")
    return int(years[-1])


class LayoutMismatch(ValueError):
    """Year files of one table do not share column names and types."""


def append_years(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """All year files of one table appended, with ``extract_dt`` = 31 December of each file's year.

    Fails before reading any row when the files' column names or types differ. Only file footers are
    read for the check.
    """
    schemas = {p: spark.read.format(fmt).load(p).schema for p in paths}
    first = next(iter(schemas.values()))
    for path, schema in schemas.items():
        if [(f.name, f.dataType) for f in schema.fields] != [(f.name, f.dataType) for f in first.fields]:
            raise LayoutMismatch(f"layout of {path} differs from the other year files")
    names = {table_name_of(p) for p in paths}
    if len(names) != 1:
        raise LayoutMismatch(f"files of several tables given together: {sorted(names)}")
    out = None
    for path in paths:
        part = spark.read.format(fmt).load(path).withColumn(
            "extract_dt", F.make_date(F.lit(year_of(path)), F.lit(12), F.lit(31))
        )
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_manifest(loaded: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows loaded per file against the manifest's declared counts.

    ``loaded`` has a ``file_name`` per row; ``manifest`` has ``file_name, declared_rows`` (declared may be
    null). A manifest line named ``total`` (any case) is ignored. One row per file named in either.
    """
    counts = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded_rows"))
    declared = manifest.where(F.lower(F.trim("file_name")) != "total").select(
        "file_name", F.col("declared_rows").cast("bigint")
    )
    return counts.join(declared, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        "declared_rows",
        (F.col("declared_rows").isNull() | (F.col("declared_rows") == F.coalesce("loaded_rows", F.lit(0))))
        .alias("ok"),
    )


def folder_of(path_col: Column) -> Column:
    """Name of the folder holding a file: a delivery file written as a folder of parts is named by it."""
    return F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)
