"""Study jobs over a folder of claims and site tables, with plain-SQL statements of what each returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import studies
from carelake.plans.cohorts import claims_diagnosis_facts
from carelake.plans.enrollment import MEDICAL_ENROLLMENT_SPANS_SQL, medical_enrollment_spans
from carelake.plans.facts import CARRIER_DIAGNOSIS_FACTS_SQL, STAY_DIAGNOSIS_FACTS_SQL
from carelake.plans.linkage import TRUSTED_LINKS_SQL, trusted_links
from carelake.session import work_dir
from carelake.sources.store import write_new
from carelake.sources.tables import read_table

# Diseases of the circulatory system.
CIRCULATORY = "^(ICD9:(39|4[0-5])|ICD10:I)"
COMPARATOR_SEED = 20_170_101


def hospital_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital episodes, each with the days to the next one and whether that was within 30 days."""
    return studies.hospital_episodes(studies.latest_stays(read_table(spark, source_dir, "inpatient_stays")))


def _first_diagnoses(spark, source_dir):
    return studies.first_diagnoses(claims_diagnosis_facts(spark, source_dir), F.col("concept_cd").rlike(CIRCULATORY))


def new_onset_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose circulatory disease is new, with its first day and the months they can be followed."""
    return studies.new_onset(_first_diagnoses(spark, source_dir), medical_enrollment_spans(spark, source_dir))


def matched_comparators(spark: SparkSession, source_dir: str, seed: int = COMPARATOR_SEED) -> DataFrame:
    """Up to three people without the disease for each row of :func:`new_onset_cohort`, of its sex and year of birth."""
    pool = studies.comparison_pool(
        _first_diagnoses(spark, source_dir), medical_enrollment_spans(spark, source_dir),
        read_table(spark, source_dir, "bene_summary"),
    )
    return studies.draw_comparators(spark.read.parquet(write_new(pool, work_dir(spark, "comparators"))), seed)


def linked_diagnosis_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the diagnoses of hospitals and claims agree for patients linked to an insured person."""
    sites = read_table(spark, source_dir, "site_patients").select("patient_num", "site")
    links = trusted_links(spark, source_dir).select("patient_num", "bene_id").join(sites, "patient_num")
    return studies.diagnosis_agreement(
        links, read_table(spark, source_dir, "site_facts"), claims_diagnosis_facts(spark, source_dir)
    )


HOSPITAL_READMISSIONS_SQL = """
WITH latest AS (
  SELECT * FROM inpatient_stays QUALIFY 1 = row_number() OVER (PARTITION BY medpar_id ORDER BY
    ltst_clm_acrtn_dt DESC NULLS LAST, dschrg_dt DESC NULLS LAST, admsn_dt DESC NULLS LAST, bene_id DESC NULLS LAST,
    dschrg_dstntn_cd DESC NULLS LAST)
), s AS (
  SELECT bene_id, admsn_dt AS a, coalesce(dschrg_dt < admsn_dt, true) AS unknown,
         greatest(admsn_dt, coalesce(dschrg_dt, admsn_dt)) AS z, coalesce(dschrg_dstntn_cd = '20', false) AS dead
  FROM latest WHERE admsn_dt IS NOT NULL AND bene_id IS NOT NULL
), starts AS (
  -- An episode starts on each admission day that no stay begun earlier reaches.
  SELECT DISTINCT bene_id, a FROM s
  WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.bene_id = s.bene_id AND o.a < s.a AND o.z >= s.a)
), e AS (
  SELECT s.bene_id, t.a AS start_date, max(z) AS end_date, count(*) AS stays, bool_or(dead) AS died, bool_or(unknown) AS unknown
  FROM s ASOF JOIN starts t ON s.bene_id = t.bene_id AND s.a >= t.a GROUP BY ALL
), n AS (
  SELECT *, CAST(lead(start_date) OVER (PARTITION BY bene_id ORDER BY start_date) - end_date AS INTEGER) AS days_to_next FROM e
)
SELECT bene_id, start_date, end_date, stays, died, days_to_next,
       CASE WHEN NOT died AND NOT unknown THEN coalesce(days_to_next <= 30, false) END AS readmitted
FROM n
"""

_CLAIMS_FACTS_SQL = f"""
SELECT bene_id, concept_cd, start_date FROM ({CARRIER_DIAGNOSIS_FACTS_SQL}) c
UNION ALL SELECT bene_id, concept_cd, start_date FROM ({STAY_DIAGNOSIS_FACTS_SQL}) s
"""

NEW_ONSET_COHORT_SQL = f"""
WITH f AS (
  SELECT bene_id, CAST(min(start_date) AS DATE) AS index_date FROM ({_CLAIMS_FACTS_SQL}) x
  WHERE substr(concept_cd, 1, 7) IN ('ICD9:39', 'ICD9:40', 'ICD9:41', 'ICD9:42', 'ICD9:43', 'ICD9:44', 'ICD9:45', 'ICD10:I')
  GROUP BY bene_id
)
SELECT f.bene_id, index_date, CAST(date_diff('month', index_date, enr_end_date) AS INTEGER) AS followup_months
FROM f JOIN ({MEDICAL_ENROLLMENT_SPANS_SQL}) s ON s.patid = f.bene_id AND s.raw_basis = 'AB'
WHERE index_date <= enr_end_date AND date_diff('month', enr_start_date, index_date) >= 12
"""

LINKED_DIAGNOSIS_AGREEMENT_SQL = f"""
WITH l AS (
  SELECT p.site, p.patient_num, t.bene_id FROM ({TRUSTED_LINKS_SQL}) t JOIN site_patients p ON p.patient_num = t.patient_num
), h AS (
  SELECT DISTINCT patient_num, replace(concept_cd, '.', '') AS code, true AS h FROM site_facts
  WHERE starts_with(concept_cd, 'ICD9:') OR starts_with(concept_cd, 'ICD10:')
), c AS (
  SELECT DISTINCT l.patient_num, replace(concept_cd, '.', '') AS code, true AS c
  FROM ({_CLAIMS_FACTS_SQL}) f JOIN l ON l.bene_id = f.bene_id
  WHERE starts_with(concept_cd, 'ICD9:') OR starts_with(concept_cd, 'ICD10:')
)
SELECT site, count(DISTINCT l.patient_num) AS linked_patients, count(*) FILTER (h AND c) AS in_both,
       count(*) FILTER (h AND c IS NULL) AS site_only, count(*) FILTER (c AND h IS NULL) AS claims_only
FROM l LEFT JOIN (SELECT * FROM h FULL OUTER JOIN c USING (patient_num, code)) b ON b.patient_num = l.patient_num
GROUP BY site
"""
