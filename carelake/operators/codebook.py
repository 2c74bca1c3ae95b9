"""Variable and value tables from the text lines of a data dictionary.

Input lines are ``doc_id, line_no, line``. Contents-page lines (dot leaders ending in a page number) and
page footers are dropped; ``Variable:`` and ``Label:`` headings are carried down to the lines below them
with ``last(..., ignorenulls)`` over the document's line order; ``code = meaning`` lines become values;
other text lines are joined, in line order, into the variable's description. The windows are per
document, and one document is one dictionary, so a window never grows with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTENTS_LINE = r"\.{4,}\s*[0-9]+\s*$"
FOOTER_LINE = r"^\s*Page [0-9]+( of [0-9]+)?\s*$"
VARIABLE_LINE = r"^\s*Variable:\s*(\S+)\s*$"
LABEL_LINE = r"^\s*Label:\s*(.*\S)\s*$"
VALUE_LINE = r"^\s*(\S+)\s+=\s+(.*\S)\s*$"


class RepeatedLabel(ValueError):
    """A variable carries two different labels."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each kept line and carry the variable heading down: adds ``variable, kind, a, b``."""
    kept = lines.where(~F.col("line").rlike(CONTENTS_LINE) & ~F.col("line").rlike(FOOTER_LINE))
    kind = (
        F.when(F.col("line").rlike(VARIABLE_LINE), "variable")
        .when(F.col("line").rlike(LABEL_LINE), "label")
        .when(F.col("line").rlike(VALUE_LINE), "value")
        .when(F.trim("line") != "", "text")
    )
    head = F.when(F.col("line").rlike(VARIABLE_LINE), F.regexp_extract("line", VARIABLE_LINE, 1))
    down = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return (
        kept.withColumn("kind", kind)
        .withColumn("variable", F.last(head, ignorenulls=True).over(down))
        .where(F.col("kind").isNotNull() & F.col("variable").isNotNull())
    )


def codebook_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(variables, values)``: one row per variable with label and description, one per coded value.

    Raises :class:`RepeatedLabel` when a variable has more than one distinct label.
    """
    parsed = parse_lines(lines)
    labels = parsed.where(F.col("kind") == "label").select(
        "doc_id", "variable", F.regexp_extract("line", LABEL_LINE, 1).alias("label")
    )
    clashes = labels.groupBy("doc_id", "variable").agg(F.count_distinct("label").alias("n")).where("n > 1")
    if clashes.limit(1).count():
        raise RepeatedLabel("a variable carries two different labels")
    text = parsed.where(F.col("kind") == "text").groupBy("doc_id", "variable").agg(
        F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.trim("line").alias("t")))),
                                     lambda s: s["t"])).alias("description")
    )
    values = parsed.where(F.col("kind") == "value").select(
        "doc_id", "variable",
        F.regexp_extract("line", VALUE_LINE, 1).alias("code"),
        F.regexp_extract("line", VALUE_LINE, 2).alias("meaning"),
    )
    counts = values.groupBy("doc_id", "variable").agg(F.count(F.lit(1)).alias("n_values"))
    variables = (
        parsed.select("doc_id", "variable").distinct()
        .join(labels.distinct(), ["doc_id", "variable"], "left")
        .join(text, ["doc_id", "variable"], "left")
        .join(counts, ["doc_id", "variable"], "left")
        .withColumn("n_values", F.coalesce("n_values", F.lit(0)))
    )
    return variables, values
