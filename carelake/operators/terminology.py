"""Terminology: lookups, concept rows, subtree queries and patient counts over a path-coded ontology.

Terms are rows with a backslash-delimited ``c_fullname``; a term's descendants are the terms whose path it
prefixes. Prefix relations are computed as equi-joins on exploded prefixes rather than ``LIKE`` joins, so
they plan as hash joins, never as nested loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numbering import dense_number
from carelake.session import checkpoint_dir

DX_ROOT = "\\PCORI\\DIAGNOSIS\\"
PX_ROOT = "\\PCORI\\PROCEDURE\\"
ENCOUNTER_ROOT = "\\PCORI\\ENCOUNTER\\"
DX_SOURCE_ROOT = "\\PCORI_MOD\\CONDITION_OR_DX\\"
PDX_ROOT = "\\PCORI_MOD\\PDX\\"

# Visit-field priorities, lowest wins. Unlisted values get 99 if they are a null flavour, else 1.
NULL_FLAVOURS = ("NI", "UN", "OT")
ENCOUNTER_FIELD_PRIORITIES = {
    "ENC_TYPE": {"EI": 1, "IP": 2, "ED": 2, "OS": 3, "IC": 4, "IS": 5, "AV": 6, "OA": 7, "OT": 98, "UN": 99},
    "DISCHARGE_DISPOSITION": {"E": 0, "A": 1, "OT": 2, "UN": 3, "NI": 4},
    "DISCHARGE_STATUS": {
        "EX": 0, "AF": 1, "AL": 2, "AM": 3, "AW": 4, "HH": 5, "HO": 6, "HS": 7, "IP": 8, "NH": 9, "RH": 10,
        "RS": 11, "SH": 12, "SN": 12, "OT": 96, "UN": 98, "NI": 99,
    },
    "ADMITTING_SOURCE": {},
}
# Procedure code types that mean CPT/HCPCS in the target model.
PX_TYPE_ALIASES = {"C4": "CH", "HC": "CH"}
PX_CODE_MAX = 11


def active(c: Column) -> Column:
    """Second letter of ``c_visualattributes`` is A."""
    return F.substring(c, 2, 1) == "A"


def prefixes(df: DataFrame, path_col: str = "c_fullname", out_col: str = "prefix") -> DataFrame:
    """Every prefix of each path (all lengths, the path itself included) as rows of ``out_col``."""
    return df.withColumn(
        out_col,
        F.explode(F.transform(F.sequence(F.lit(1), F.length(path_col)), lambda n: F.substring(F.col(path_col), 1, n))),
    )


def subtree_pairs(terms: DataFrame) -> DataFrame:
    """``ancestor, descendant``: pairs of term paths where the ancestor's path prefixes the descendant's.

    Exploding every prefix length (not only separators) keeps the rule exact for paths that do not end at
    a separator. The ontology is fixed size, so this pair table does not grow with the claims.
    """
    paths = terms.select("c_fullname").where(F.col("c_fullname").isNotNull()).distinct()
    exploded = prefixes(paths.select(F.col("c_fullname").alias("descendant")), "descendant", "ancestor")
    return exploded.join(paths.select(F.col("c_fullname").alias("ancestor")), "ancestor").select("ancestor", "descendant")


def clean_code_map(code_map: DataFrame) -> DataFrame:
    """Drop blank rows and repeated header rows of the code map."""
    cols = code_map.columns
    not_blank = F.lit(False)
    for c in cols:
        not_blank = not_blank | (F.col(c).isNotNull() & (F.trim(F.col(c)) != ""))
    header = F.coalesce(F.col("column_name") == "column_name", F.lit(False)) | F.coalesce(
        F.col("cms_table") == "cms_table", F.lit(False)
    )
    return code_map.where(not_blank & ~header)


def descriptor_code(descriptor: Column) -> Column:
    """Text of a ``CODE=Label`` descriptor before the first ``=``."""
    return F.substring_index(descriptor, "=", 1)


def diagnosis_code_lookup(ontology: DataFrame, exclude_icd10_ev: bool = True) -> DataFrame:
    """``concept_cd, dx, dx_type`` from non-synonym diagnosis terms that carry a target code."""
    dx_type = F.substring("c_fullname", len(DX_ROOT) + 1, 2)
    terms = ontology.where(
        (F.col("c_synonym_cd") == "N")
        & F.col("c_basecode").isNotNull()
        & F.col("pcori_basecode").isNotNull()
        & F.col("c_fullname").startswith(DX_ROOT)
    ).withColumn("dx_type", dx_type)
    if exclude_icd10_ev:
        terms = terms.where(~((F.col("dx_type") == "10") & F.col("pcori_basecode").rlike("^[VE0-9]")))
    return terms.select(F.col("c_basecode").alias("concept_cd"), F.col("pcori_basecode").alias("dx"), "dx_type").distinct()


def procedure_code_lookup(ontology: DataFrame) -> DataFrame:
    """``concept_cd, px, px_type`` from non-synonym procedure leaves; C4 and HC types become CH."""
    raw_type = F.substring("c_fullname", len(PX_ROOT) + 1, 2)
    px_type = raw_type
    for k, v in PX_TYPE_ALIASES.items():
        px_type = F.when(raw_type == k, F.lit(v)).otherwise(px_type)
    return (
        ontology.where(
            F.col("c_fullname").startswith(PX_ROOT)
            & (F.substring("c_visualattributes", 1, 1) == "L")
            & (F.col("c_synonym_cd") == "N")
            & (F.coalesce(F.col("m_applied_path"), F.lit("@")) == "@")
            & F.col("c_basecode").isNotNull()
            & ~F.col("c_basecode").startswith("PROCEDURE:")
        )
        .select(
            F.col("c_basecode").alias("concept_cd"),
            F.substring("pcori_basecode", 1, PX_CODE_MAX).alias("px"),
            px_type.alias("px_type"),
        )
        .distinct()
    )


def modifier_lookup(ontology: DataFrame, root: str, out_col: str) -> DataFrame:
    """``modifier_cd -> out_col``: up to two characters after ':' in the name of modifier terms under root."""
    name = F.col("c_name")
    value = F.substring(name, F.instr(name, ":") + 1, 2)
    return (
        ontology.where(F.col("c_fullname").startswith(root) & F.col("c_basecode").isNotNull() & (F.instr(name, ":") > 0))
        .groupBy(F.col("c_basecode").alias("modifier_cd"))
        .agg(F.min(value).alias(out_col))
    )


def encounter_code_ranks(ontology: DataFrame) -> DataFrame:
    """``concept_cd, field, value, priority``: which codes set each visit field and how strongly."""
    fields = list(ENCOUNTER_FIELD_PRIORITIES)
    field = F.lit(None).cast("string")
    for f in fields:
        field = F.when(F.col("c_fullname").startswith(f"{ENCOUNTER_ROOT}{f}\\"), F.lit(f)).otherwise(field)
    terms = ontology.where(F.col("c_basecode").isNotNull()).withColumn("field", field).where(F.col("field").isNotNull())
    value = F.col("pcori_basecode")
    default = F.when(value.isin(*NULL_FLAVOURS), F.lit(99)).otherwise(F.lit(1))
    priority = default
    for f, table in ENCOUNTER_FIELD_PRIORITIES.items():
        for v, p in table.items():
            priority = F.when((F.col("field") == f) & (value == v), F.lit(p)).otherwise(priority)
    return terms.select(
        F.col("c_basecode").alias("concept_cd"), "field", value.alias("value"), priority.cast("int").alias("priority")
    ).distinct()


def concept_dimension(ontology: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One concept row per coded concept path; replaces rows of ``existing`` with the same path."""
    new = (
        ontology.where(F.col("c_basecode").isNotNull() & (F.lower("c_tablename") == "concept_dimension"))
        .groupBy(F.col("c_dimcode").alias("concept_path"))
        .agg(
            F.max("c_basecode").alias("concept_cd"),
            F.max("c_name").alias("name_char"),
            F.max("update_date").alias("update_date"),
            F.min("download_date").alias("download_date"),
            F.max("sourcesystem_cd").alias("sourcesystem_cd"),
        )
    )
    if existing is None:
        return new
    return existing.join(new.select("concept_path"), "concept_path", "left_anti").unionByName(
        new, allowMissingColumns=True
    )


def mapping_to_terms(code_map: DataFrame) -> DataFrame:
    """Level-4 active leaves for mapped source codes: ``\\PCORI\\table\\field\\value\\column:code\\``."""
    cm = clean_code_map(code_map).where(
        F.col("column_name").isNotNull()
        & F.col("code").isNotNull()
        & F.col("valueset_item_descriptor").isNotNull()
        & F.col("field_name").isNotNull()
        & F.col("pcornet_table").isNotNull()
    )
    basecode = F.concat(F.col("column_name"), F.lit(":"), F.col("code"))
    path = F.concat(
        F.lit("\\PCORI\\"), F.col("pcornet_table"), F.lit("\\"), F.col("field_name"), F.lit("\\"),
        descriptor_code(F.col("valueset_item_descriptor")), F.lit("\\"), basecode, F.lit("\\"),
    )
    return cm.select(
        path.alias("c_fullname"),
        F.lit(4).alias("c_hlevel"),
        basecode.alias("c_basecode"),
        F.col("valueset_item_descriptor").alias("c_name"),
        F.lit("LA").alias("c_visualattributes"),
    )


def match_valuesets(code_map: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Codes of two source columns paired on equal descriptor text, unmatched codes of both kept."""
    cm = clean_code_map(code_map).where(F.col("code").isNotNull() & F.col("valueset_item_descriptor").isNotNull())

    def side(col, name):
        return cm.where(F.col("column_name") == col).select(
            F.col("valueset_item_descriptor").alias(f"{name}_descriptor"), F.col("code").alias(f"{name}_code")
        )

    left, right = side(left_column, "left"), side(right_column, "right")
    return left.join(right, left["left_descriptor"] == right["right_descriptor"], "full_outer").select(
        F.coalesce("left_descriptor", "right_descriptor").alias("descriptor"), "left_code", "right_code"
    )


def active_descendants(ontology: DataFrame, roots: list[str]) -> DataFrame:
    """``root, c_fullname, c_basecode, c_hlevel`` for active, non-synonym, non-modifier terms below active roots."""
    root_terms = (
        ontology.where(F.col("c_fullname").isin(*roots) & active(F.col("c_visualattributes")))
        .select(F.col("c_fullname").alias("root"))
        .distinct()
    )
    terms = ontology.where(
        active(F.col("c_visualattributes"))
        & (F.col("c_synonym_cd") == "N")
        & ~F.substring("c_visualattributes", 1, 1).isin("D", "R")
    )
    exploded = prefixes(terms, "c_fullname", "root")
    return (
        exploded.join(root_terms, "root")
        .where(F.length("c_fullname") > F.length("root"))
        .select("root", "c_fullname", "c_basecode", "c_hlevel")
        .distinct()
    )


def concept_patient_counts(
    terms: DataFrame, facts: DataFrame, min_cell: int = 11, patient_col: str = "bene_id", reset: bool = False
) -> DataFrame:
    """Distinct patients under every term, masked: containers -1, non-concept terms -2, small counts -5.

    A term that already has a count keeps it unless ``reset``; only null counts are filled.

    Child counts cannot be summed, since a patient may sit under several children. So patients are numbered densely, each
    concept gets a bitmap of its patients per block of numbers, and an ancestor's bitmap joins those of the concepts below
    it. Facts move once, to the task of their patient's block; no row is made for a patient and an ancestor. Concepts move
    as numbers, not as text, and only those under a term.
    """
    pairs = subtree_pairs(terms)
    codes = terms.where(F.col("c_basecode").isNotNull()).select(
        F.col("c_fullname").alias("descendant"), F.col("c_basecode").alias("concept_cd")
    ).distinct()
    concepts = dense_number(codes.select("concept_cd").distinct(), ["concept_cd"], "concept")
    concept_ancestors = pairs.join(codes, "descendant").join(concepts, "concept_cd").select("ancestor", "concept").distinct()
    checkpoint_dir(facts.sparkSession)
    # Read twice below; facts are made once. The concepts of a terminology are few, however many facts there are.
    patient_concepts = facts.where(F.col(patient_col).isNotNull()).join(F.broadcast(concepts), "concept_cd").select(
        F.col(patient_col).alias("patient"), "concept"
    ).distinct().checkpoint()
    numbers = dense_number(patient_concepts.select("patient").distinct(), ["patient"], "number")
    counts = (
        patient_concepts.join(numbers, "patient")
        .select("concept", F.bitmap_bucket_number("number").alias("block"), F.bitmap_bit_position("number").alias("bit"))
        .repartition("block")
        .groupBy("block", "concept")
        .agg(F.bitmap_construct_agg("bit").alias("patients"))
        .join(concept_ancestors, "concept")
        .groupBy("block", "ancestor")
        .agg(F.bitmap_count(F.bitmap_or_agg("patients")).alias("n"))
        .groupBy("ancestor")
        .agg(F.sum("n").alias("n"))
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    total = (
        F.when(F.substring("c_visualattributes", 1, 1) == "C", F.lit(-1))
        .when(F.lower(F.coalesce(F.col("c_tablename"), F.lit(""))) != "concept_dimension", F.lit(-2))
        .when(n < min_cell, F.lit(-5))
        .otherwise(n)
    )
    if not reset and "c_totalnum" in terms.columns:
        total = F.coalesce(F.col("c_totalnum"), total)
    return terms.join(counts, terms["c_fullname"] == counts["ancestor"], "left").select(
        "c_fullname", "c_synonym_cd", "c_name", total.cast("long").alias("c_totalnum")
    )
