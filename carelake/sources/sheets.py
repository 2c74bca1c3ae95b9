"""Code sheets and terminology files: cleaning and typing all-text tables, typed CSV loads, keyed replace.

Type decisions are one aggregate over the sheet: for each column, whether every non-null cell parses as a
date or a number, its longest text and its non-null count. The typed sheet is then one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text width is the smallest power of two at least the longest text plus this margin.
WIDTH_MARGIN = 8
TWELVE_HOUR_TIMESTAMP = "yyyy/MM/dd hh:mm:ss a"
# Zero-padded codes such as 01 stay text even when every cell is a number.
ZERO_PADDED = r"^0[0-9]"
# Date spellings a sheet cell may use.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyyMMdd")
DATE_SHAPE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{8})$"


def clean_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def clean_sheet(raw: DataFrame) -> DataFrame:
    """Names lower-cased with ``_`` for spaces, text trimmed, blank -> null; blank rows and rows repeating
    the header names are dropped."""
    names = [clean_name(c) for c in raw.columns]
    cells = [F.when(F.trim(F.col(f"`{c}`")) == "", F.lit(None)).otherwise(F.trim(F.col(f"`{c}`").cast("string")))
             .alias(n) for c, n in zip(raw.columns, names)]
    df = raw.select(*cells)
    any_value = F.lit(False)
    header_like = F.lit(True)
    for n in names:
        any_value = any_value | F.col(n).isNotNull()
        header_like = header_like & (F.col(n).isNull() | (F.lower(F.regexp_replace(F.col(n), " ", "_")) == F.lit(n)))
    return df.where(any_value & ~header_like)


def _as_date(col):
    parsed = F.coalesce(*[F.try_to_date(col, fmt) for fmt in DATE_FORMATS])
    return F.when(col.rlike(DATE_SHAPE), parsed)


def column_types(sheet: DataFrame) -> DataFrame:
    """One row per column: ``column_name, column_type (date | number | text), width, non_null``.

    Computed in a single aggregate over the sheet.
    """
    aggs = []
    for c in sheet.columns:
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"{c}__n"),
            F.bool_and(F.when(col.isNotNull(), _as_date(col).isNotNull())).alias(f"{c}__date"),
            F.bool_and(F.when(col.isNotNull(), col.try_cast("double").isNotNull() & ~col.rlike(ZERO_PADDED)))
            .alias(f"{c}__num"),
            F.max(F.length(col)).alias(f"{c}__len"),
        ]
    stats = sheet.agg(*aggs)
    rows = []
    for c in sheet.columns:
        is_date = F.coalesce(F.col(f"{c}__date"), F.lit(False)) & (F.col(f"{c}__n") > 0)
        is_num = F.coalesce(F.col(f"{c}__num"), F.lit(False)) & (F.col(f"{c}__n") > 0)
        kind = F.when(is_date, "date").when(is_num, "number").otherwise("text")
        need = F.coalesce(F.col(f"{c}__len"), F.lit(0)) + WIDTH_MARGIN
        width = F.when(kind == "text", F.pow(F.lit(2), F.ceil(F.log2(need))).cast("int"))
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("column_type"), width.alias("width"),
                             F.col(f"{c}__n").cast("bigint").alias("non_null")))
    return stats.select(F.inline(F.array(*rows)))


def typed_sheet(sheet: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """The sheet with each column cast to its decided type (``types`` as ``(column_name, column_type)``)."""
    cast = {"date": _as_date, "number": lambda c: c.try_cast("double"), "text": lambda c: c}
    kinds = dict(types)
    return sheet.select(*[cast[kinds.get(c, "text")](F.col(c)).alias(c) for c in sheet.columns])


def read_typed_csv(spark: SparkSession, path: str, prototype: T.StructType) -> DataFrame:
    """A headed CSV read into a prototype schema: headers lower-cased, empty -> null, integers and 12-hour
    timestamps parsed. Quoted fields may span lines."""
    raw = (
        spark.read.option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
        .csv(path)
    )
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    out = []
    for field in prototype.fields:
        if field.name not in raw.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.when(F.col(field.name) == "", F.lit(None)).otherwise(F.col(field.name))
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.try_to_timestamp(text, F.lit(TWELVE_HOUR_TIMESTAMP)).cast(field.dataType)
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return raw.select(*out)


def replace_by_key(dest: DataFrame, src: DataFrame, keys: list[str]) -> DataFrame:
    """Destination rows whose key is absent from the source, plus all source rows."""
    return dest.join(src.select(*keys).distinct(), keys, "left_anti").unionByName(src)
