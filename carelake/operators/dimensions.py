"""Patient and visit dimensions.

All per-person attributes come from one conditional aggregation per source rather than one scan per
attribute, so each source table is read once and shuffled once on the person key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.terminology import clean_code_map

DAYS_PER_YEAR = 365.25


def _age_years(birth, end):
    return F.datediff(end, birth) / DAYS_PER_YEAR


def patient_vitals(summary: DataFrame, medicaid: DataFrame, as_of: dt.date) -> DataFrame:
    """``bene_id, birth_date, death_date, age_in_years_num, vital_status_cd`` from all summary sources.

    Birth and death are the latest non-null values seen; age is whole years to the earlier of death and
    ``as_of`` (negative when death precedes birth).
    """
    rows = summary.select("bene_id", F.col("bene_birth_dt").alias("birth"), F.col("bene_death_dt").alias("death")).unionByName(
        medicaid.select("bene_id", F.col("el_dob").alias("birth"), F.col("el_dod").alias("death"))
    )
    per = rows.where(F.col("bene_id").isNotNull()).groupBy("bene_id").agg(
        F.max("birth").alias("birth_date"), F.max("death").alias("death_date")
    )
    end = F.least(F.col("death_date"), F.lit(as_of))
    return per.select(
        "bene_id",
        "birth_date",
        "death_date",
        F.floor(_age_years(F.col("birth_date"), end)).cast("int").alias("age_in_years_num"),
        F.when(F.col("death_date").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("vital_status_cd"),
    )


# Source columns whose codes describe a person's sex, race and ethnicity.
DEMOGRAPHIC_SOURCES = {"bene_summary": ("sex_ident_cd", "bene_race_cd"), "medicaid_summary": ("el_sex_cd",)}
DEMOGRAPHIC_FIELDS = {"SEX": "sex", "RACE": "race", "HISPANIC": "hispanic"}


def patient_demographics(summary: DataFrame, medicaid: DataFrame, code_map: DataFrame) -> DataFrame:
    """``bene_id, sex, race, hispanic`` descriptors through the code map; the least descriptor wins."""

    def codes(df, cols):
        cells = F.array(*[F.struct(F.lit(c.upper()).alias("column_name"), F.col(c).alias("code")) for c in cols])
        return df.where(F.col("bene_id").isNotNull()).select("bene_id", F.inline(cells)).where(F.col("code").isNotNull())

    source = codes(summary, DEMOGRAPHIC_SOURCES["bene_summary"]).unionByName(
        codes(medicaid, DEMOGRAPHIC_SOURCES["medicaid_summary"])
    )
    cm = (
        clean_code_map(code_map)
        .where(F.col("column_name").isNotNull() & F.col("code").isNotNull() & F.col("valueset_item_descriptor").isNotNull())
        .select("column_name", "code", "field_name", F.col("valueset_item_descriptor").alias("descriptor"))
    )
    joined = source.join(cm, ["column_name", "code"], "left")
    aggs = [
        F.min(F.when(F.col("field_name") == field, F.col("descriptor"))).alias(out)
        for field, out in DEMOGRAPHIC_FIELDS.items()
    ]
    return joined.groupBy("bene_id").agg(*aggs)


UPSERT_ATTRIBUTES = ("birth_date", "death_date", "vital_status_cd", "age_in_years_num")
# Attributes whose change marks the row with the new upload; age alone moves every year and does not.
TRACKED_ATTRIBUTES = ("birth_date", "death_date", "vital_status_cd")


def upsert_patients(existing: DataFrame, derived: DataFrame, upload_id: int, key: str = "bene_id") -> DataFrame:
    """Merge derived attributes into an existing dimension; an absent attribute never erases a value.

    New people are inserted with ``upload_id``; others take each non-null derived value. ``upload_id`` moves
    only when a tracked attribute changes.
    """
    e = existing.alias("e")
    d = derived.alias("d")
    joined = e.join(d, F.col(f"e.{key}") == F.col(f"d.{key}"), "full_outer")
    cols = [F.coalesce(F.col(f"e.{key}"), F.col(f"d.{key}")).alias(key)]
    for a in UPSERT_ATTRIBUTES:
        cols.append(F.coalesce(F.col(f"d.{a}"), F.col(f"e.{a}")).alias(a))
    changed = F.lit(False)
    for a in TRACKED_ATTRIBUTES:
        merged = F.coalesce(F.col(f"d.{a}"), F.col(f"e.{a}"))
        changed = changed | ~merged.eqNullSafe(F.col(f"e.{a}"))
    new_person = F.col(f"e.{key}").isNull()
    cols.append(
        F.when(new_person | changed, F.lit(upload_id)).otherwise(F.col("e.upload_id")).cast("long").alias("upload_id")
    )
    return joined.select(*cols)


def latest_person_record(summary: DataFrame, code_map: DataFrame, as_of: dt.date) -> DataFrame:
    """Patient rows from each person's latest summary year, with ``code-Label`` sex and race and rounded age."""
    latest = (
        summary.where(F.col("bene_id").isNotNull())
        .groupBy("bene_id")
        .agg(
            F.max_by(
                F.struct("bene_enrollmt_ref_yr", "bene_birth_dt", "bene_death_dt", "sex_ident_cd", "bene_race_cd"),
                "bene_enrollmt_ref_yr",
            ).alias("r")
        )
        .select("bene_id", "r.*")
    )
    labels = (
        clean_code_map(code_map)
        .where(F.col("column_name").isNotNull() & F.col("code").isNotNull() & F.col("code_value").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.min("code_value").alias("label"))
    )

    def labelled(col, column_name, alias):
        lab = labels.where(F.col("column_name") == column_name).select(
            F.col("code").alias(col), F.col("label").alias(f"{alias}_label")
        )
        return lab

    out = latest.join(labelled("sex_ident_cd", "SEX_IDENT_CD", "sex"), "sex_ident_cd", "left").join(
        labelled("bene_race_cd", "BENE_RACE_CD", "race"), "bene_race_cd", "left"
    )
    end = F.least(F.col("bene_death_dt"), F.lit(as_of))

    def code_label(code, label):
        return F.when(F.col(label).isNotNull(), F.concat(F.col(code), F.lit("-"), F.col(label))).otherwise(F.col(code))

    return out.select(
        "bene_id",
        F.col("bene_enrollmt_ref_yr").alias("ref_yr"),
        F.when(F.col("bene_death_dt").isNotNull(), F.lit("y")).otherwise(F.lit("n")).alias("vital_status"),
        F.col("bene_birth_dt").alias("birth_date"),
        code_label("sex_ident_cd", "sex_label").alias("sex_cd"),
        code_label("bene_race_cd", "race_label").alias("race_cd"),
        F.round(_age_years(F.col("bene_birth_dt"), end)).cast("int").alias("age"),
    )


def complete_visits(visits: DataFrame, records: DataFrame) -> DataFrame:
    """``visits`` plus one visit for each encounter that only ``records`` know, so that every record has a visit.

    ``records`` have ``encounter_num, patient_num, start_date, end_date``. Their first and last date also fill the dates
    of visits that lack a start. What no claim tells, such as the type of visit, stays null.
    """
    keys = ["encounter_num", "patient_num"]
    spans = records.groupBy(*keys).agg(
        F.min("start_date").alias("__first"), F.max(F.coalesce("end_date", "start_date")).alias("__last")
    )
    dated = F.col("start_date").isNotNull()
    filled = {
        "active_status_cd": F.lit("A"),
        "start_date": F.coalesce("start_date", "__first"),
        "end_date": F.when(dated, F.col("end_date")).otherwise(F.greatest("__first", "__last")),
    }
    return visits.join(spans, keys, "full_outer").select(*[filled.get(c, F.col(c)).alias(c) for c in visits.columns])


VISIT_FIELDS = ("ENC_TYPE", "DISCHARGE_DISPOSITION", "DISCHARGE_STATUS", "ADMITTING_SOURCE", "DRG")
DRG_PREFIX = "MSDRG:"


def encounter_code_facts(facts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Facts that set visit fields, with field, value and priority; ``MSDRG:`` facts set DRG at priority 1."""
    keyed = facts.select("encounter_num", "patient_num", "concept_cd", "start_date", "end_date", "provider_id")
    ranked = keyed.join(ranks, "concept_cd")
    drg = keyed.where(F.col("concept_cd").startswith(DRG_PREFIX)).select(
        *keyed.columns,
        F.lit("DRG").alias("field"),
        F.substr("concept_cd", F.lit(len(DRG_PREFIX) + 1)).alias("value"),
        F.lit(1).alias("priority"),
    )
    return ranked.unionByName(drg)


def visit_dimension(code_facts: DataFrame) -> DataFrame:
    """One visit per encounter and patient from the best-priority value of each field.

    Ties survive and the greatest value wins. Inpatient plus emergency makes ``EI``. Start (min), end (max)
    and provider (min) come only from the winning type rows, so an encounter without a type fact has null
    dates; a null end falls back to start, while ``length_of_stay`` uses the raw end.

    Everything is one ``groupBy`` of the encounter: the best value of a field is the greatest
    ``(-priority, value)`` pair, and the winning type rows' dates and provider come from pairs led by the
    priority, so the aggregate combines partially before the shuffle and no window is needed.
    """
    keys = ["encounter_num", "patient_num"]
    is_type = F.col("field") == "ENC_TYPE"
    neg = -F.col("priority")

    def best(field: str):
        return F.max(F.when(F.col("field") == field, F.struct(neg.alias("p"), F.col("value").alias("v"))))

    per = code_facts.groupBy(*keys).agg(
        *[best(f).alias(f"__{f}") for f in VISIT_FIELDS],
        F.min(F.when(is_type & F.col("start_date").isNotNull(),
                     F.struct(F.col("priority").alias("p"), F.col("start_date").alias("v")))).alias("__start"),
        F.max(F.when(is_type, F.struct(neg.alias("p"), F.col("end_date").isNotNull().alias("known"),
                                       F.col("end_date").alias("v")))).alias("__end"),
        F.min(F.when(is_type & F.col("provider_id").isNotNull(),
                     F.struct(F.col("priority").alias("p"), F.col("provider_id").alias("v")))).alias("__prov"),
        F.max(F.when(is_type, F.struct(neg.alias("p")))).alias("__type_p"),
        (F.max(F.when(is_type, (F.col("value") == "IP").cast("int")))
         + F.max(F.when(is_type, (F.col("value") == "ED").cast("int")))).alias("ipe"),
    )
    type_p = -F.col("__type_p.p")
    start = F.when(F.col("__start.p") == type_p, F.col("__start.v"))
    raw_end = F.col("__end.v")
    provider = F.when(F.col("__prov.p") == type_p, F.col("__prov.v"))
    enc_type = F.when(F.col("ipe") == 2, F.lit("EI")).otherwise(F.col("__ENC_TYPE.v"))
    return per.select(
        *keys,
        F.lit("A").alias("active_status_cd"),
        start.alias("start_date"),
        F.coalesce(raw_end, start).alias("end_date"),
        enc_type.alias("inout_cd"),
        (F.datediff(raw_end, start) + 1).cast("int").alias("length_of_stay"),
        F.col("__DRG.v").alias("drg"),
        F.col("__DISCHARGE_STATUS.v").alias("discharge_status"),
        F.col("__DISCHARGE_DISPOSITION.v").alias("discharge_disposition"),
        F.col("__ADMITTING_SOURCE.v").alias("admitting_source"),
        provider.alias("providerid"),
    )
