"""Cohorts: patient sets chosen by diagnosis criteria, their rosters, extracts and provenance.

A cohort is a set of patients numbered from 1 plus a header that records its name, criteria and size.
Members are found with one filter and one ``distinct`` over the facts; restricting any table to a
cohort is a ``left_semi`` join on the person key, so no table is ever collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numbering import dense_number

# Site spellings of sex and race, recoded to shared ``code=Label`` values (exact, case-sensitive matches).
SEX_RECODES = {
    "F": "F=Female", "f": "F=Female", "Female": "F=Female",
    "M": "M=Male", "m": "M=Male", "Male": "M=Male",
    "U": "UN=Unknown", "u": "UN=Unknown", "Unknown": "UN=Unknown",
}
RACE_RECODES = {
    "white": "05=White", "WHITE": "05=White", "05": "05=White",
    "black": "03=Black or African American", "Black or African American": "03=Black or African American",
    "03": "03=Black or African American",
    "asian": "02=Asian",
}
NO_RACE = "NI=No information"


def cohort_members(
    facts: DataFrame, concepts: DataFrame, min_date: dt.date | None, person_col: str = "bene_id"
) -> DataFrame:
    """Distinct people with any of ``concepts`` (column ``concept_cd``) dated on or after ``min_date``.

    Without ``min_date`` facts of any date count, undated ones too. The concept list is a terminology subset,
    joined with a semi join so it may be large.
    """
    if min_date is not None:
        facts = facts.where(F.col("start_date") >= F.lit(min_date).cast("timestamp"))
    return (
        facts.join(concepts.select("concept_cd").distinct(), "concept_cd", "left_semi")
        .select(person_col)
        .where(F.col(person_col).isNotNull())
        .distinct()
    )


def build_cohort(
    facts: DataFrame, concepts: DataFrame, min_date: dt.date | None, name: str, result_instance_id: int,
    person_col: str = "bene_id",
) -> tuple[DataFrame, dict]:
    """Members numbered 1..N in person-id order, and the header of the cohort (name, criteria, size)."""
    members = dense_number(cohort_members(facts, concepts, min_date, person_col), [person_col], "set_index")
    members = members.withColumn("result_instance_id", F.lit(result_instance_id).cast("long"))
    size = members.count()
    header = {
        "result_instance_id": result_instance_id,
        "name": name,
        "criteria": f"concepts in {concepts.count()} codes" + (f" on or after {min_date.isoformat()}" if min_date else ""),
        "set_size": size,
    }
    return members, header


def subset_claims(tables: dict[str, DataFrame], members: DataFrame, person_col: str = "bene_id") -> dict[str, DataFrame]:
    """Rows of each claims table whose person is a member; all columns and repeats kept."""
    ids = members.select(F.col(person_col).cast("string").alias("__person")).distinct()
    return {
        name: df.join(ids, df[person_col].cast("string") == ids["__person"], "left_semi")
        for name, df in tables.items()
        if person_col in df.columns
    }


def cohort_datamart(
    facts: DataFrame, patients: DataFrame, visits: DataFrame, members: DataFrame
) -> dict[str, DataFrame]:
    """Facts, patients and visits of the members of the union of cohorts (three semi joins)."""
    ids = members.select("patient_num").distinct()
    return {
        "observation_fact": facts.join(ids, "patient_num", "left_semi"),
        "patient_dimension": patients.join(ids, "patient_num", "left_semi"),
        "visit_dimension": visits.join(ids, "patient_num", "left_semi"),
    }


def _recode(value: Column, recodes: dict[str, str]) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in recodes.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, value), value)


def harmonize_demographics(patients: DataFrame) -> DataFrame:
    """Site sex and race spellings recoded to ``code=Label``; null race is ``NI=No information``."""
    return patients.withColumns(
        {
            "sex_cd": _recode(F.col("sex_cd"), SEX_RECODES),
            "race_cd": F.coalesce(_recode(F.col("race_cd"), RACE_RECODES), F.lit(NO_RACE)),
        }
    )


def cohort_summary(roster: DataFrame, total_label: str = "ALL") -> DataFrame:
    """Distinct patients per site, plus a total row counting each (site, patient) once."""
    pairs = roster.select("site", "patient_num").distinct()
    per_site = pairs.groupBy("site").agg(F.count(F.lit(1)).alias("patients"))
    total = pairs.agg(F.count(F.lit(1)).alias("patients")).select(F.lit(total_label).alias("site"), "patients")
    return per_site.unionByName(total)


def cohort_roster(ledger: DataFrame, headers: DataFrame, members: DataFrame) -> DataFrame:
    """Members of cohorts whose build task succeeded, with their site.

    A build task is matched to its cohort header on the last 11 characters of the task id. When a task
    built several cohorts, only the highest result id counts.
    """
    ok = ledger.where(F.col("status") == "OK").select(
        "site", F.substring("task_id", -11, 11).alias("task_key")
    )
    latest = headers.groupBy(F.substring("task_id", -11, 11).alias("task_key")).agg(
        F.max("result_instance_id").alias("result_instance_id")
    )
    chosen = ok.join(latest, "task_key")
    return members.join(chosen, "result_instance_id").select("site", "result_instance_id", "patient_num", "set_index")


def code_labels(ontology: DataFrame, concepts: DataFrame) -> DataFrame:
    """One label per inclusion code: the least terminology name carrying that code."""
    return (
        ontology.join(concepts.select(F.col("concept_cd").alias("c_basecode")).distinct(), "c_basecode", "left_semi")
        .groupBy(F.col("c_basecode").alias("concept_cd"))
        .agg(F.min("c_name").alias("label"))
    )


def cohort_provenance(labels: DataFrame, ledger: DataFrame, label_prefix: str) -> DataFrame:
    """Code labels and the successful uploads behind a cohort, newest upload first.

    Uploads are those whose label starts with ``label_prefix`` or that the cohort header names.
    """
    uploads = ledger.where((F.col("load_status") == "OK") & F.col("upload_label").startswith(label_prefix)).select(
        F.lit("upload").alias("kind"),
        F.col("upload_id").cast("string").alias("item"),
        F.col("upload_label").alias("label"),
        F.col("end_date").alias("loaded_at"),
    )
    codes = labels.select(
        F.lit("code").alias("kind"), F.col("concept_cd").alias("item"), "label",
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )
    return codes.unionByName(uploads).orderBy(F.col("kind"), F.col("loaded_at").desc_nulls_last(), F.col("item"))
