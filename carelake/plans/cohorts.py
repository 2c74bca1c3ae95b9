"""Cohort jobs: build a cohort from claims diagnoses, extract its claims, and site cohorts and datamarts.

Each job takes ``(spark, source_dir)``; headers, extracts and ledgers are written to a fresh run folder
inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.shape import conform
from carelake.operators import cohorts as coh
from carelake.operators import facts as fct
from carelake.plans import warehouse as wh
from carelake.session import work_dir
from carelake.sources import uploads as up
from carelake.sources.store import write_new
from carelake.sources.tables import CLAIMS_TABLES, read_table, read_tables

# The claims cohort: ICD-10 endocrine diagnoses on or after the start of 2014.
COHORT_ROOT = "\\PCORI\\DIAGNOSIS\\10\\E\\"
COHORT_MIN_DATE = dt.date(2014, 1, 1)
COHORT_NAME = "endocrine-icd10-2014"
# Site cohorts: ICD-10 endocrine codes, and severe obesity by body-mass index.
SITE_DX_PREFIX = "ICD10:E"
BMI_CONCEPT = "VITAL:BMI"
BMI_THRESHOLD = 40.0

MEMBER_COLUMNS = "bene_id string, set_index bigint"
CARRIER_EXTRACT_COLUMNS = "clm_id bigint, bene_id string, clm_from_dt date, extract_dt date"
DATAMART_FACT_COLUMNS = (
    "encounter_num bigint, patient_num bigint, concept_cd string, instance_num bigint, start_date timestamp"
)
HARMONIZED_COLUMNS = "patient_num bigint, sex_cd string, race_cd string"
SUMMARY_COLUMNS = "site string, patients bigint"
HEADER_SCHEMA = "result_instance_id long, name string, criteria string, set_size long, task_id string"


def cohort_concepts(ontology: DataFrame, root: str = COHORT_ROOT) -> DataFrame:
    """Codes of the terminology terms under ``root``."""
    return ontology.where(F.col("c_fullname").startswith(root) & F.col("c_basecode").isNotNull()).select(
        F.col("c_basecode").alias("concept_cd")
    )


def claims_diagnosis_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    claims = fct.carrier_diagnosis_facts(read_table(spark, source_dir, "carrier_claims"))
    stays = fct.stay_diagnosis_facts(read_table(spark, source_dir, "inpatient_stays"))
    cols = ["bene_id", "concept_cd", "start_date"]
    return claims.select(*cols).unionByName(stays.select(*cols))


def _write_header(spark, folder, header, task_id):
    row = [(header["result_instance_id"], header["name"], header["criteria"], header["set_size"], task_id)]
    return write_new(spark.createDataFrame(row, HEADER_SCHEMA), f"{folder}/header")


def _build(spark, source_dir, folder):
    concepts = cohort_concepts(read_table(spark, source_dir, "ontology_terms"))
    members, header = coh.build_cohort(
        claims_diagnosis_facts(spark, source_dir), concepts, COHORT_MIN_DATE, COHORT_NAME, 1
    )
    members = spark.read.parquet(write_new(members, f"{folder}/members"))
    _write_header(spark, folder, header, f"build-cohort-{COHORT_NAME}")
    return members


def build_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of the claims cohort, numbered in person-id order; the header is written beside them."""
    return conform(_build(spark, source_dir, work_dir(spark, "cohort")), MEMBER_COLUMNS)


def cohort_claims_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claims table restricted to the cohort's members, one extract each; returns the claims extract."""
    folder = work_dir(spark, "cohort-extract")
    members = _build(spark, source_dir, folder)
    extracts = coh.subset_claims(read_tables(spark, source_dir, CLAIMS_TABLES), members)
    paths = {name: write_new(df, f"{folder}/extract/{name}") for name, df in extracts.items()}
    return conform(spark.read.parquet(paths["carrier_claims"]), CARRIER_EXTRACT_COLUMNS)


def _site_dx_roster(spark, source_dir):
    facts = read_table(spark, source_dir, "site_facts")
    patients = read_table(spark, source_dir, "site_patients")
    hit = facts.where(F.col("concept_cd").startswith(SITE_DX_PREFIX)).select("patient_num").distinct()
    return patients.select("site", "patient_num").join(hit, "patient_num", "left_semi")


def cohort_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site facts of members of the union of two cohorts; patient and visit extracts are written beside."""
    facts = read_table(spark, source_dir, "site_facts")
    obese = facts.where((F.col("concept_cd") == BMI_CONCEPT) & (F.col("nval_num") >= BMI_THRESHOLD))
    endocrine = facts.where(F.col("concept_cd").startswith(SITE_DX_PREFIX))
    members = obese.select("patient_num").unionByName(endocrine.select("patient_num"))
    mart = coh.cohort_datamart(
        facts, read_table(spark, source_dir, "site_patients"), read_table(spark, source_dir, "site_visits"), members
    )
    folder = work_dir(spark, "datamart")
    paths = {name: write_new(df, f"{folder}/{name}") for name, df in mart.items()}
    return conform(spark.read.parquet(paths["observation_fact"]), DATAMART_FACT_COLUMNS)


def harmonize_site_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site patients with sex and race in shared ``code=Label`` values."""
    return conform(coh.harmonize_demographics(read_table(spark, source_dir, "site_patients")), HARMONIZED_COLUMNS)


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients of each site's endocrine cohort, plus the total."""
    return conform(coh.cohort_summary(_site_dx_roster(spark, source_dir)), SUMMARY_COLUMNS)


def _task_id(site: str, name: str) -> str:
    return f"BuildCohort-{site}-" + hashlib.sha1(f"{site}:{name}".encode()).hexdigest()[:11]


def cohort_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of each site's cohort whose build task succeeded, with site, cohort id and number.

    Every site's cohort is built as one task: its members are numbered, its header and a ledger row are
    written, and the roster reads them back through the ledger.
    """
    folder = work_dir(spark, "roster")
    facts = read_table(spark, source_dir, "site_facts")
    patients = read_table(spark, source_dir, "site_patients")
    concepts = facts.where(F.col("concept_cd").startswith(SITE_DX_PREFIX)).select("concept_cd").distinct()
    sites = sorted(r[0] for r in patients.select("site").distinct().collect())
    headers, ledger = [], []
    for result_id, site in enumerate(sites, start=1):
        site_facts = facts.join(patients.where(F.col("site") == site).select("patient_num"), "patient_num", "left_semi")
        members, header = coh.build_cohort(site_facts, concepts, None, f"{site}-endocrine", result_id,
                                           person_col="patient_num")
        write_new(members, f"{folder}/members/site={site}")
        task = _task_id(site, header["name"])
        headers.append((result_id, header["name"], header["criteria"], header["set_size"], task))
        ledger.append((site, task, "OK"))
    header_df = spark.createDataFrame(headers, HEADER_SCHEMA)
    ledger_df = spark.createDataFrame(ledger, "site string, task_id string, status string")
    members = spark.read.parquet(f"{folder}/members").drop("site")
    return coh.cohort_roster(ledger_df, header_df, members)


def cohort_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of the cohort's inclusion codes and the successful diagnosis uploads it was built from."""
    ontology = read_table(spark, source_dir, "ontology_terms")
    labels = coh.code_labels(ontology, cohort_concepts(ontology))
    warehouse = work_dir(spark, "provenance")
    wh._yearly_diagnosis_uploads(spark, source_dir, warehouse)
    return coh.cohort_provenance(labels, up.current_ledger(spark, warehouse), "carrier_claims_")


# ---------------------------------------------------------------------------------------------------------
# Plain-SQL statements of the results.

def _build_cohort_sql() -> str:
    from carelake.plans.facts import CARRIER_DIAGNOSIS_FACTS_SQL, STAY_DIAGNOSIS_FACTS_SQL

    return rf"""
WITH f AS (
  SELECT bene_id, concept_cd, start_date FROM ({CARRIER_DIAGNOSIS_FACTS_SQL}) c
  UNION ALL SELECT bene_id, concept_cd, start_date FROM ({STAY_DIAGNOSIS_FACTS_SQL}) s
), m AS (
  SELECT DISTINCT bene_id FROM f
  WHERE start_date >= TIMESTAMP '2014-01-01' AND bene_id IS NOT NULL
    AND concept_cd IN (SELECT c_basecode FROM ontology_terms WHERE starts_with(c_fullname, '\PCORI\DIAGNOSIS\10\E\'))
)
SELECT bene_id, row_number() OVER (ORDER BY bene_id) AS set_index FROM m
"""


BUILD_COHORT_SQL = _build_cohort_sql()

COHORT_CLAIMS_EXTRACT_SQL = f"""
SELECT clm_id, bene_id, clm_from_dt, extract_dt FROM carrier_claims
WHERE bene_id IN (SELECT bene_id FROM ({BUILD_COHORT_SQL}) m)
"""

COHORT_DATAMART_SQL = """
WITH m AS (
  SELECT patient_num FROM site_facts WHERE concept_cd = 'VITAL:BMI' AND nval_num >= 40
  UNION SELECT patient_num FROM site_facts WHERE starts_with(concept_cd, 'ICD10:E')
)
SELECT encounter_num, patient_num, concept_cd, instance_num, start_date FROM site_facts
WHERE patient_num IN (SELECT patient_num FROM m)
"""


def _case(column: str, recodes: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {column} = '{k}' THEN '{v}'" for k, v in recodes.items())
    return f"CASE {whens} ELSE {column} END"


HARMONIZE_SITE_DEMOGRAPHICS_SQL = f"""
SELECT patient_num, {_case('sex_cd', coh.SEX_RECODES)} AS sex_cd,
       coalesce({_case('race_cd', coh.RACE_RECODES)}, '{coh.NO_RACE}') AS race_cd
FROM site_patients
"""

COHORT_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT p.site, p.patient_num FROM site_patients p
  WHERE p.patient_num IN (SELECT patient_num FROM site_facts WHERE starts_with(concept_cd, 'ICD10:E'))
)
SELECT site, count(*) AS patients FROM r GROUP BY site
UNION ALL SELECT 'ALL', count(*) FROM r
"""
