"""Patient dimensions and Common Data Model jobs over a folder of claims tables, with plain-SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import cdm, encounters
from carelake.operators import dimensions as dims
from carelake.operators import facts as fct
from carelake.operators import terminology as term
from carelake.functions.shape import conform
from carelake.plans.terminology import diagnosis_facts, require_unique
from carelake.sources.store import write_new
from carelake.sources.tables import read_table

AS_OF = dt.date(2017, 1, 1)

# Released columns of the Common Data Model tables.
DEMOGRAPHIC_COLUMNS = (
    "patid string, birth_date date, birth_time string, sex string, hispanic string, race string, raw_sex string, "
    "raw_race string, biobank_flag string, sexual_orientation string, gender_identity string"
)
DISPENSING_COLUMNS = (
    "dispensingid string, patid string, dispense_date date, ndc string, dispense_sup double, dispense_amt double, "
    "raw_ndc string"
)
DIAGNOSIS_COLUMNS = (
    "diagnosisid string, patid string, admit_date date, dx string, dx_type string, dx_source string, "
    "dx_origin string, pdx string"
)
PROCEDURES_COLUMNS = "proceduresid string, patid string, px_date date, px string, px_type string, px_source string"


def _t(spark, d, name):
    return read_table(spark, d, name)


def patient_vitals(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Birth, death, age and vital status of every insured person."""
    return dims.patient_vitals(_t(spark, source_dir, "bene_summary"), _t(spark, source_dir, "medicaid_summary"), as_of)


def patient_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sex, race and ethnicity descriptors per person through the code map."""
    return dims.patient_demographics(
        _t(spark, source_dir, "bene_summary"), _t(spark, source_dir, "medicaid_summary"), _t(spark, source_dir, "code_map")
    )


def latest_person_record(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Patient rows from each person's most recent summary year."""
    return dims.latest_person_record(_t(spark, source_dir, "bene_summary"), _t(spark, source_dir, "code_map"), as_of)


def merge_patient_dimension(
    spark: SparkSession,
    existing: DataFrame,
    summary: DataFrame,
    medicaid: DataFrame,
    upload_id: int,
    folder: str,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Vitals derived from the summaries merged into an existing patient dimension.

    The merged dimension is written to ``folder``/merged and read back, so the existing one is never
    overwritten while it is read.
    """
    derived = dims.patient_vitals(summary, medicaid, as_of)
    merged = dims.upsert_patients(existing, derived, upload_id)
    return spark.read.parquet(write_new(merged, f"{folder.rstrip('/')}/merged"))


def cdm_demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    """DEMOGRAPHIC table."""
    return conform(
        cdm.cdm_demographic(patient_vitals(spark, source_dir), patient_demographics(spark, source_dir)),
        DEMOGRAPHIC_COLUMNS,
    )


def cdm_dispensing(spark: SparkSession, source_dir: str) -> DataFrame:
    """DISPENSING table."""
    return conform(cdm.cdm_dispensing(_t(spark, source_dir, "drug_events")), DISPENSING_COLUMNS)


def cdm_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """DEATH table."""
    return cdm.cdm_death(_t(spark, source_dir, "bene_summary"))


# Columns that tie a diagnosis or procedure to its row of ENCOUNTER.
VISIT_LINK_COLUMNS = ", encounterid string, enc_type string, providerid string"


def cdm_diagnosis(spark: SparkSession, source_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """DIAGNOSIS table from claim and stay diagnosis facts; with ``visits``, each row names its row of ENCOUNTER."""
    ontology = _t(spark, source_dir, "ontology_terms")
    lookup = require_unique(term.diagnosis_code_lookup(ontology), ["concept_cd"], "diagnosis code lookup")
    facts = diagnosis_facts(spark, source_dir, visits)
    facts = facts.withColumnsRenamed({"fact_id": "diagnosisid", "bene_id": "patid"})
    return conform(
        cdm.cdm_diagnosis(
            facts,
            lookup,
            term.modifier_lookup(ontology, term.DX_SOURCE_ROOT, "dx_source"),
            term.modifier_lookup(ontology, term.PDX_ROOT, "pdx"),
        ),
        DIAGNOSIS_COLUMNS + (VISIT_LINK_COLUMNS if visits is not None else ""),
    )


def procedure_facts(spark: SparkSession, source_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Stay procedure facts with a row id and the person; with ``visits``, the ENCOUNTER table, each names its stay there."""
    stays = _t(spark, source_dir, "inpatient_stays")
    keys = encounters.VISIT_COLUMNS if visits is not None else ()
    if visits is not None:
        stays = encounters.with_stay_encounter(stays, encounters.stay_encounter_numbers(stays))
        stays = encounters.with_visits(stays, visits)
    return fct.stay_procedure_facts(stays, keys).select(
        F.concat_ws(":", F.lit("IP"), "medpar_id", F.col("ltst_clm_acrtn_dt").cast("string"),
                    F.col("slot").cast("string")).alias("proceduresid"),
        F.col("bene_id").alias("patid"),
        "concept_cd",
        "start_date",
        *keys,
    )


def cdm_procedures(spark: SparkSession, source_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """PROCEDURES table from stay procedure facts; with ``visits``, each row names its row of ENCOUNTER."""
    lookup = term.procedure_code_lookup(_t(spark, source_dir, "ontology_terms"))
    if visits is None:
        return conform(cdm.cdm_procedures(procedure_facts(spark, source_dir), lookup), PROCEDURES_COLUMNS)
    return conform(cdm.cdm_procedures(procedure_facts(spark, source_dir, visits), lookup), PROCEDURES_COLUMNS + VISIT_LINK_COLUMNS)


# ---------------------------------------------------------------------------------------------------------
# Plain-SQL statements of the results.

PATIENT_VITALS_SQL = """
WITH r AS (
  SELECT bene_id, bene_birth_dt AS birth, bene_death_dt AS death FROM bene_summary WHERE bene_id IS NOT NULL
  UNION ALL SELECT bene_id, el_dob, el_dod FROM medicaid_summary WHERE bene_id IS NOT NULL
), p AS (SELECT bene_id, max(birth) AS birth_date, max(death) AS death_date FROM r GROUP BY bene_id)
SELECT bene_id, birth_date, death_date,
       CAST(floor((coalesce(least(death_date, DATE '2017-01-01'), DATE '2017-01-01') - birth_date) / 365.25) AS INTEGER)
         AS age_in_years_num,
       CASE WHEN death_date IS NOT NULL THEN 'Y' ELSE 'N' END AS vital_status_cd
FROM p
"""

_CODE_MAP = """(SELECT * FROM code_map WHERE column_name IS NOT NULL AND code IS NOT NULL
   AND valueset_item_descriptor IS NOT NULL AND column_name <> 'column_name')"""

PATIENT_DEMOGRAPHICS_SQL = f"""
WITH src AS (
  SELECT bene_id, 'SEX_IDENT_CD' AS column_name, sex_ident_cd AS code FROM bene_summary
  UNION ALL SELECT bene_id, 'BENE_RACE_CD', bene_race_cd FROM bene_summary
  UNION ALL SELECT bene_id, 'EL_SEX_CD', el_sex_cd FROM medicaid_summary
)
SELECT s.bene_id,
       min(CASE WHEN m.field_name = 'SEX' THEN m.valueset_item_descriptor END) AS sex,
       min(CASE WHEN m.field_name = 'RACE' THEN m.valueset_item_descriptor END) AS race,
       min(CASE WHEN m.field_name = 'HISPANIC' THEN m.valueset_item_descriptor END) AS hispanic
FROM src s LEFT JOIN {_CODE_MAP} m ON m.column_name = s.column_name AND m.code = s.code
WHERE s.bene_id IS NOT NULL AND s.code IS NOT NULL
GROUP BY s.bene_id
"""

CDM_DEMOGRAPHIC_SQL = f"""
SELECT coalesce(v.bene_id, d.bene_id) AS patid, v.birth_date,
       CASE WHEN v.birth_date IS NOT NULL THEN '00:00' END AS birth_time,
       coalesce(split_part(d.sex, '=', 1), 'NI') AS sex, coalesce(split_part(d.hispanic, '=', 1), 'NI') AS hispanic,
       coalesce(split_part(d.race, '=', 1), 'NI') AS race, d.sex AS raw_sex, d.race AS raw_race,
       'N' AS biobank_flag, 'NI' AS sexual_orientation, 'NI' AS gender_identity
FROM ({PATIENT_VITALS_SQL}) v FULL OUTER JOIN ({PATIENT_DEMOGRAPHICS_SQL}) d ON v.bene_id = d.bene_id
"""

LATEST_PERSON_RECORD_SQL = """
WITH latest AS (
  SELECT DISTINCT bene_id, bene_enrollmt_ref_yr, bene_birth_dt, bene_death_dt, sex_ident_cd, bene_race_cd
  FROM bene_summary b
  WHERE bene_id IS NOT NULL
    AND bene_enrollmt_ref_yr = (SELECT max(bene_enrollmt_ref_yr) FROM bene_summary x WHERE x.bene_id = b.bene_id)
), labels AS (
  SELECT column_name, code, min(code_value) AS label FROM code_map
  WHERE column_name IS NOT NULL AND code IS NOT NULL AND code_value IS NOT NULL AND column_name <> 'column_name'
  GROUP BY column_name, code
)
SELECT l.bene_id, l.bene_enrollmt_ref_yr AS ref_yr,
       CASE WHEN l.bene_death_dt IS NOT NULL THEN 'y' ELSE 'n' END AS vital_status,
       l.bene_birth_dt AS birth_date,
       CASE WHEN s.label IS NOT NULL THEN l.sex_ident_cd || '-' || s.label ELSE l.sex_ident_cd END AS sex_cd,
       CASE WHEN r.label IS NOT NULL THEN l.bene_race_cd || '-' || r.label ELSE l.bene_race_cd END AS race_cd,
       CAST(round((coalesce(least(l.bene_death_dt, DATE '2017-01-01'), DATE '2017-01-01') - l.bene_birth_dt) / 365.25)
            AS INTEGER) AS age
FROM latest l
LEFT JOIN labels s ON s.column_name = 'SEX_IDENT_CD' AND s.code = l.sex_ident_cd
LEFT JOIN labels r ON r.column_name = 'BENE_RACE_CD' AND r.code = l.bene_race_cd
"""


CDM_DISPENSING_SQL = """
SELECT CAST(pde_id AS VARCHAR) AS dispensingid, bene_id AS patid, srvc_dt AS dispense_date, prod_srvc_id AS ndc,
       CAST(days_suply_num AS DOUBLE) AS dispense_sup, qty_dspnsd_num AS dispense_amt, prod_srvc_id AS raw_ndc
FROM drug_events WHERE regexp_full_match(prod_srvc_id, '[0-9]{11}')
"""

CDM_DEATH_SQL = """
SELECT bene_id AS patid, bene_death_dt AS death_date, 'N' AS death_date_impute,
       CASE WHEN valid_death_dt_sw = 'V' THEN 'D' ELSE 'NI' END AS death_source, 'E' AS death_match_confidence
FROM bene_summary WHERE bene_death_dt IS NOT NULL
"""


def _cdm_diagnosis_sql() -> str:
    from carelake.plans.terminology import DIAGNOSIS_CODE_LOOKUP_SQL, DIAGNOSIS_FACTS_SQL

    return rf"""
WITH mods AS (
  SELECT c_basecode AS modifier_cd,
         min(CASE WHEN starts_with(c_fullname, '\PCORI_MOD\CONDITION_OR_DX\')
                  THEN substr(c_name, strpos(c_name, ':') + 1, 2) END) AS dx_source,
         min(CASE WHEN starts_with(c_fullname, '\PCORI_MOD\PDX\')
                  THEN substr(c_name, strpos(c_name, ':') + 1, 2) END) AS pdx
  FROM ontology_terms WHERE c_basecode IS NOT NULL AND strpos(c_name, ':') > 0 GROUP BY c_basecode
)
SELECT f.fact_id AS diagnosisid, f.bene_id AS patid, CAST(f.start_date AS DATE) AS admit_date, l.dx, l.dx_type,
       coalesce(m.dx_source, 'NI') AS dx_source, 'CL' AS dx_origin, coalesce(m.pdx, 'NI') AS pdx
FROM ({DIAGNOSIS_FACTS_SQL}) f
JOIN ({DIAGNOSIS_CODE_LOOKUP_SQL}) l ON l.concept_cd = f.concept_cd
LEFT JOIN mods m ON m.modifier_cd = f.modifier_cd
"""


CDM_DIAGNOSIS_SQL = _cdm_diagnosis_sql()


def _cdm_procedures_sql() -> str:
    from carelake.plans.facts import px_union_sql

    return rf"""
WITH f AS ({px_union_sql("medpar_id, bene_id, ltst_clm_acrtn_dt")}),
lookup AS (
  SELECT DISTINCT c_basecode AS concept_cd, substr(pcori_basecode, 1, 11) AS px,
         CASE WHEN substr(c_fullname, 18, 2) IN ('C4', 'HC') THEN 'CH' ELSE substr(c_fullname, 18, 2) END AS px_type
  FROM ontology_terms
  WHERE starts_with(c_fullname, '\PCORI\PROCEDURE\') AND substr(c_visualattributes, 1, 1) = 'L'
    AND c_synonym_cd = 'N' AND coalesce(m_applied_path, '@') = '@' AND c_basecode IS NOT NULL
    AND NOT starts_with(c_basecode, 'PROCEDURE:')
)
SELECT 'IP:' || f.medpar_id || ':' || CAST(f.ltst_clm_acrtn_dt AS VARCHAR) || ':' || f.slot AS proceduresid,
       f.bene_id AS patid, CAST(f.start_date AS DATE) AS px_date, l.px, l.px_type, 'CL' AS px_source
FROM f JOIN lookup l ON l.concept_cd = f.concept_cd
"""


CDM_PROCEDURES_SQL = _cdm_procedures_sql()
