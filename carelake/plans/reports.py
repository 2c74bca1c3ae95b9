"""Characterisation and data-quality report jobs, with plain-SQL statements of their results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import enrollment as enr
from carelake.operators import quality
from carelake.plans import cdm as cdm_plans
from carelake.plans import deid as deid_plans
from carelake.plans import enrollment as enr_plans
from carelake.plans.facts import px_union_sql
from carelake.sources.tables import read_table

AS_OF = dt.date(2017, 1, 1)
SITE_AS_OF = dt.date(2018, 1, 1)
SITES = ["north", "south", "east"]


def demographic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and percents of DEMOGRAPHIC by age band, ethnicity, sex and race; mean and median age."""
    return quality.demographic_summary(cdm_plans.cdm_demographic(spark, source_dir), AS_OF)


def table_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, patients and date range of the DISPENSING, ENROLLMENT and DEATH tables."""
    dispensing = quality.table_profile(cdm_plans.cdm_dispensing(spark, source_dir), "dispensing", "dispense_date", "minmax")
    enrollment = quality.table_profile(
        enr_plans.medical_enrollment_spans(spark, source_dir), "enrollment", "enr_start_date", "discrete"
    )
    death = quality.table_profile(cdm_plans.cdm_death(spark, source_dir), "death", "death_date", "continuous")
    return dispensing.unionByName(enrollment).unionByName(death)


def dispensing_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispensings per calendar month with a logarithmic text bar."""
    return quality.dispensing_trend(cdm_plans.cdm_dispensing(spark, source_dir))


def dispensing_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fills without days of supply and product codes that are not eleven characters long."""
    return quality.dispensing_missingness(read_table(spark, source_dir, "drug_events"))


def illogical_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose death precedes birth, admission, discharge, procedure or dispensing."""
    stays = read_table(spark, source_dir, "inpatient_stays")
    death = cdm_plans.cdm_death(spark, source_dir).select("patid", F.col("death_date").alias("dt"))
    birth = cdm_plans.cdm_demographic(spark, source_dir).select("patid", F.col("birth_date").alias("dt"))
    events = {
        "admit_after_death": stays.select(F.col("bene_id").alias("patid"), F.col("admsn_dt").alias("dt")),
        "discharge_after_death": stays.select(F.col("bene_id").alias("patid"), F.col("dschrg_dt").alias("dt")),
        "procedure_after_death": cdm_plans.procedure_facts(spark, source_dir).select(
            "patid", F.to_date("start_date").alias("dt")
        ),
        "dispense_after_death": cdm_plans.cdm_dispensing(spark, source_dir).select(
            "patid", F.col("dispense_date").alias("dt")
        ),
    }
    population = stays.select(F.col("bene_id").alias("patid")).unionByName(
        read_table(spark, source_dir, "carrier_claims").select(F.col("bene_id").alias("patid"))
    ).where(F.col("patid").isNotNull())
    return quality.illogical_dates(death, birth, events, population)


def coverage_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping medical-coverage spans of one person that share Medicare part A or B."""
    return quality.coverage_overlaps(enr_plans.medical_enrollment_spans(spark, source_dir))


def duplicate_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim-line keys that occur more than once, with their counts."""
    return quality.duplicate_keys(read_table(spark, source_dir, "carrier_lines"), ["clm_id", "line_num"])


def site_year_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site patients and visits per patient by visit type and year, split by claims linkage."""
    return quality.site_year_crosstab(
        read_table(spark, source_dir, "site_visits"),
        read_table(spark, source_dir, "site_patients"),
        read_table(spark, source_dir, "site_crosswalk"),
        SITES,
    )


def age_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age statistics and a 25-bin histogram of site patients, overall and per site."""
    return quality.age_distribution(read_table(spark, source_dir, "site_patients"), SITE_AS_OF)


def patients_without_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """People in the medical or drug enrollment spans who have no day shift.

    The month shift of ENROLLMENT drops such people, so this is the check to run before it.
    """
    spans = enr_plans.medical_enrollment_spans(spark, source_dir).unionByName(
        enr_plans.drug_enrollment_spans(spark, source_dir)
    )
    shifts = deid_plans.bene_pseudonyms(spark, source_dir).select("bene_id")
    return enr.people_without_shift(spans, shifts).select(F.col("bene_id").alias("patid"))


def shifted_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """ENROLLMENT: medical and drug spans moved by each person's day shift in whole months.

    People in the spans without a day shift are reported (logged) before they are dropped.
    """
    spans = enr_plans.medical_enrollment_spans(spark, source_dir).unionByName(
        enr_plans.drug_enrollment_spans(spark, source_dir)
    )
    shifts = deid_plans.bene_pseudonyms(spark, source_dir).select("bene_id", "date_shift_days")
    missing = enr.people_without_shift(spans, shifts).count()
    if missing:
        deid_plans.log.warning("%d people in the enrollment spans have no day shift and are dropped", missing)
    return enr.shift_enrollment(spans, shifts)


# ---------------------------------------------------------------------------------------------------------
# Plain-SQL statements of the results.

DISPENSING_TREND_SQL = f"""
SELECT CAST(year(dispense_date) AS INTEGER) AS year, CAST(month(dispense_date) AS INTEGER) AS month, count(*) AS n,
       repeat('*', CAST(least(22, trunc(1 + log2(count(*) + 1))) AS INTEGER)) AS bar
FROM ({cdm_plans.CDM_DISPENSING_SQL}) d GROUP BY ALL
"""

DISPENSING_MISSINGNESS_SQL = """
SELECT count(*) AS records, count(*) FILTER (WHERE days_suply_num IS NULL) AS no_supply,
       round(100.0 * count(*) FILTER (WHERE days_suply_num IS NULL) / nullif(count(*), 0), 1) AS pct_no_supply,
       count(*) FILTER (WHERE prod_srvc_id IS NOT NULL AND length(prod_srvc_id) <> 11) AS bad_length
FROM drug_events
"""

DUPLICATE_LINE_KEYS_SQL = """
SELECT clm_id, line_num, count(*) AS n FROM carrier_lines GROUP BY clm_id, line_num HAVING count(*) > 1
"""

COVERAGE_OVERLAPS_SQL = f"""
WITH s AS ({enr_plans.MEDICAL_ENROLLMENT_SPANS_SQL}),
p AS (
  SELECT a.patid FROM s a JOIN s b ON a.patid = b.patid
   AND (a.enr_start_date, a.enr_end_date, coalesce(a.raw_basis, '')) < (b.enr_start_date, b.enr_end_date, coalesce(b.raw_basis, ''))
   AND a.enr_start_date <= b.enr_end_date AND b.enr_start_date <= a.enr_end_date
   AND ((strpos(a.raw_basis, 'A') > 0 AND strpos(b.raw_basis, 'A') > 0)
     OR (strpos(a.raw_basis, 'B') > 0 AND strpos(b.raw_basis, 'B') > 0))
)
SELECT count(*) AS overlap_pairs, count(DISTINCT patid) AS patients FROM p
"""

TABLE_PROFILES_SQL = f"""
SELECT 'dispensing' AS table_name, count(*) AS records, count(DISTINCT patid) AS patients,
       strftime(min(dispense_date), '%Y-%m-%d') AS date_lo, strftime(max(dispense_date), '%Y-%m-%d') AS date_hi
FROM ({cdm_plans.CDM_DISPENSING_SQL}) d
UNION ALL
SELECT 'enrollment', count(*), count(DISTINCT patid),
       CAST(quantile_disc(year(enr_start_date) * 100 + month(enr_start_date), 0.05) AS VARCHAR),
       CAST(quantile_disc(year(enr_start_date) * 100 + month(enr_start_date), 0.95) AS VARCHAR)
FROM ({enr_plans.MEDICAL_ENROLLMENT_SPANS_SQL}) e
UNION ALL
SELECT 'death', count(*), count(DISTINCT patid),
       strftime(DATE '1970-01-01' + CAST(floor(quantile_cont(death_date - DATE '1970-01-01', 0.05)) AS INTEGER), '%Y-%m'),
       strftime(DATE '1970-01-01' + CAST(floor(quantile_cont(death_date - DATE '1970-01-01', 0.95)) AS INTEGER), '%Y-%m')
FROM ({cdm_plans.CDM_DEATH_SQL}) x
"""

DEMOGRAPHIC_SUMMARY_SQL = f"""
WITH d AS ({cdm_plans.CDM_DEMOGRAPHIC_SQL}),
p AS (
  SELECT *, CAST(floor(((2017 - year(birth_date)) * 12 + 1 - month(birth_date)
          + CASE WHEN day(birth_date) = 1 THEN 0 ELSE (1 - day(birth_date)) / 31.0 END) / 12) AS INTEGER) AS age
  FROM d
),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'Missing' WHEN age <= 4 THEN '0-4' WHEN age <= 14 THEN '5-14'
                     WHEN age <= 21 THEN '15-21' WHEN age <= 64 THEN '22-64' ELSE '65+' END AS band FROM p),
n AS (SELECT count(*) AS total FROM b),
c AS (
  SELECT 'ALL' AS category, 'patients' AS value, count(*) AS patients FROM b
  UNION ALL SELECT 'AGE_BAND', x.band, count(b.band) FROM
    (VALUES ('0-4'), ('5-14'), ('15-21'), ('22-64'), ('65+'), ('Missing')) x(band) LEFT JOIN b ON b.band = x.band
    GROUP BY x.band
  UNION ALL SELECT 'HISPANIC', hispanic, count(*) FROM b GROUP BY hispanic
  UNION ALL SELECT 'SEX', sex, count(*) FROM b GROUP BY sex
  UNION ALL SELECT 'RACE', race, count(*) FROM b GROUP BY race
)
SELECT category, value, patients, round(100.0 * patients / nullif(total, 0), 1) AS pct FROM c, n
UNION ALL SELECT 'AGE', 'MEAN', CAST(round(avg(age)) AS BIGINT), NULL FROM b
UNION ALL SELECT 'AGE', 'MEDIAN', CAST(round(median(age)) AS BIGINT), NULL FROM b
"""

ILLOGICAL_DATES_SQL = f"""
WITH death AS (SELECT patid, min(death_date) AS death FROM ({cdm_plans.CDM_DEATH_SQL}) x GROUP BY patid),
ev AS (
  SELECT 'death_before_birth' AS check_name, patid, birth_date AS dt FROM ({cdm_plans.CDM_DEMOGRAPHIC_SQL}) d
  UNION ALL SELECT 'admit_after_death', bene_id, admsn_dt FROM inpatient_stays
  UNION ALL SELECT 'discharge_after_death', bene_id, dschrg_dt FROM inpatient_stays
  UNION ALL SELECT 'procedure_after_death', bene_id, CAST(start_date AS DATE)
    FROM ({px_union_sql('medpar_id, bene_id, ltst_clm_acrtn_dt')}) f
  UNION ALL SELECT 'dispense_after_death', patid, dispense_date FROM ({cdm_plans.CDM_DISPENSING_SQL}) s
),
pop AS (SELECT count(DISTINCT bene_id) AS n FROM (SELECT bene_id FROM inpatient_stays UNION ALL SELECT bene_id FROM carrier_claims) u),
checks AS (SELECT * FROM (VALUES ('death_before_birth'), ('admit_after_death'), ('discharge_after_death'),
                                  ('procedure_after_death'), ('dispense_after_death')) v(check_name)),
hits AS (
  SELECT e.check_name, count(DISTINCT e.patid) AS patients
  FROM ev e JOIN death d ON d.patid = e.patid
  WHERE e.dt > d.death GROUP BY e.check_name
)
SELECT c.check_name, coalesce(h.patients, 0) AS patients,
       round(100.0 * coalesce(h.patients, 0) / nullif(pop.n, 0), 1) AS pct
FROM checks c LEFT JOIN hits h USING (check_name), pop
"""

SITE_YEAR_CROSSTAB_SQL = """
WITH v AS (
  SELECT sv.*, (p.patient_num_hash IN (SELECT patient_num_hash FROM site_crosswalk)) AS linked
  FROM site_visits sv LEFT JOIN site_patients p ON p.patient_num = sv.patient_num
),
g AS (
  SELECT coalesce(linked, FALSE) AS has_claims, inout_cd, CAST(year(start_date) AS INTEGER) AS year, site,
         count(DISTINCT patient_num) AS patients, count(*) AS visits
  FROM v GROUP BY ALL
)
SELECT has_claims, inout_cd, year,
  max(CASE WHEN site = 'north' THEN patients END) AS north_patients,
  max(CASE WHEN site = 'north' THEN round(visits / patients, 2) END) AS north_visits_per_patient,
  max(CASE WHEN site = 'south' THEN patients END) AS south_patients,
  max(CASE WHEN site = 'south' THEN round(visits / patients, 2) END) AS south_visits_per_patient,
  max(CASE WHEN site = 'east' THEN patients END) AS east_patients,
  max(CASE WHEN site = 'east' THEN round(visits / patients, 2) END) AS east_visits_per_patient
FROM g GROUP BY has_claims, inout_cd, year
"""

AGE_DISTRIBUTION_SQL = """
WITH a AS (
  SELECT site, (CAST(coalesce(death_date, TIMESTAMP '2018-01-01') AS DATE) - CAST(birth_date AS DATE)) / 365.25 AS age
  FROM site_patients
), g AS (
  SELECT 'all' AS grp, age FROM a WHERE age >= 0 UNION ALL SELECT site, age FROM a WHERE age >= 0
), s AS (
  SELECT grp, count(*) AS n, avg(age) AS mean_age, stddev_samp(age) AS sd_age, min(age) AS lo_all, max(age) AS hi_all
  FROM g GROUP BY grp
), b AS (
  SELECT g.grp, CASE WHEN s.hi_all > s.lo_all
                     THEN least(25, CAST(floor((g.age - s.lo_all) / ((s.hi_all - s.lo_all) / 25)) AS INTEGER) + 1)
                     ELSE 25 END AS bin, count(*) AS n_bin
  FROM g JOIN s USING (grp) GROUP BY ALL
)
SELECT s.grp, r.bin, s.lo_all + (r.bin - 1) * (s.hi_all - s.lo_all) / 25 AS lo,
       s.lo_all + r.bin * (s.hi_all - s.lo_all) / 25 AS hi,
       coalesce(b.n_bin, 0) AS n_bin, s.n, s.mean_age, s.sd_age
FROM s CROSS JOIN (SELECT unnest(range(1, 26)) AS bin) r LEFT JOIN b ON b.grp = s.grp AND b.bin = r.bin
"""

PATIENTS_WITHOUT_SHIFT_SQL = f"""
SELECT DISTINCT patid FROM (
  SELECT patid FROM ({enr_plans.MEDICAL_ENROLLMENT_SPANS_SQL}) m
  UNION ALL SELECT patid FROM ({enr_plans.DRUG_ENROLLMENT_SPANS_SQL}) d
) s
WHERE patid NOT IN (SELECT bene_id FROM ({deid_plans.BENE_PSEUDONYMS_SQL}) p WHERE bene_id IS NOT NULL)
"""
