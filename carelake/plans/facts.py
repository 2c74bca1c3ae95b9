"""Claims-to-facts jobs over a folder of claims tables, with plain-SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.numbering import ntile_ranges
from carelake.functions.shape import conform
from carelake.operators import encounters as enc
from carelake.operators import facts
from carelake.sources.tables import read_table

# Released columns of each fact job.
CARRIER_DIAGNOSIS_COLUMNS = (
    "clm_id bigint, bene_id string, slot int, concept_cd string, modifier_cd string, start_date timestamp, "
    "end_date timestamp"
)
STAY_DIAGNOSIS_COLUMNS = (
    "medpar_id string, bene_id string, ltst_clm_acrtn_dt date, slot int, concept_cd string, modifier_cd string, "
    "start_date timestamp, end_date timestamp"
)
STAY_PROCEDURE_COLUMNS = (
    "medpar_id string, ltst_clm_acrtn_dt date, slot int, concept_cd string, modifier_cd string, start_date timestamp"
)
CARRIER_LINE_COLUMNS = (
    "clm_id bigint, line_num int, concept_cd string, modifier_cd string, provider_id string, start_date timestamp, "
    "tval_char string, nval_num double"
)
BENE_SUMMARY_FACT_COLUMNS = (
    "bene_id string, bene_enrollmt_ref_yr int, concept_cd string, tval_char string, nval_num double, "
    "start_date timestamp, end_date timestamp"
)
MEDICAID_SUMMARY_FACT_COLUMNS = (
    "msis_id string, state_cd string, bene_id string, concept_cd string, tval_char string, nval_num double, "
    "start_date timestamp, end_date timestamp"
)
DRUG_FILL_COLUMNS = (
    "pde_id bigint, concept_cd string, nval_num double, quantity_num double, confidence_num double, "
    "start_date timestamp, provider_id string"
)
LINE_DATE_COLUMNS = "clm_id bigint, line_num int, clm_thru_dt date, clm_from_dt date"


def carrier_diagnosis_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One coded diagnosis fact per filled slot of every physician claim."""
    return conform(facts.carrier_diagnosis_facts(read_table(spark, source_dir, "carrier_claims")), CARRIER_DIAGNOSIS_COLUMNS)


def stay_diagnosis_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitting, numbered and external-cause diagnosis facts of every hospital stay row."""
    return conform(facts.stay_diagnosis_facts(read_table(spark, source_dir, "inpatient_stays")), STAY_DIAGNOSIS_COLUMNS)


def stay_procedure_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surgical procedure facts of every hospital stay row, dates filled within the stay."""
    return conform(facts.stay_procedure_facts(read_table(spark, source_dir, "inpatient_stays")), STAY_PROCEDURE_COLUMNS)


def carrier_line_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure, diagnosis, drug, code and amount facts of every claim line."""
    return conform(facts.carrier_line_facts(read_table(spark, source_dir, "carrier_lines")), CARRIER_LINE_COLUMNS)


def bene_summary_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact per non-null cell of the person-year summaries."""
    return conform(facts.bene_summary_facts(read_table(spark, source_dir, "bene_summary")), BENE_SUMMARY_FACT_COLUMNS)


def medicaid_summary_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact per non-null cell of the Medicaid person-years, people without a Medicare id included."""
    found = facts.medicaid_summary_facts(read_table(spark, source_dir, "medicaid_summary"))
    return conform(found, MEDICAID_SUMMARY_FACT_COLUMNS)


def drug_fill_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and fill-number facts of every prescription fill."""
    return conform(facts.drug_fill_facts(read_table(spark, source_dir, "drug_events")), DRUG_FILL_COLUMNS)


def stay_encounter_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense encounter numbers for hospital stays in stay-id order."""
    return enc.stay_encounter_numbers(read_table(spark, source_dir, "inpatient_stays"))


def attach_claim_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter number of each person-day of physician claims: its stay, else a stable day encounter."""
    stays = read_table(spark, source_dir, "inpatient_stays")
    days = read_table(spark, source_dir, "carrier_claims").select("bene_id", F.col("clm_from_dt").alias("day"))
    return enc.attach_day_encounters(days, stays, enc.stay_encounter_numbers(stays))


def lines_with_claim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claim line with its claim's start date."""
    lines = read_table(spark, source_dir, "carrier_lines")
    return conform(facts.lines_with_claim_dates(lines, read_table(spark, source_dir, "carrier_claims")), LINE_DATE_COLUMNS)


def claims_key_ranges(spark: SparkSession, source_dir: str, n: int = 200) -> DataFrame:
    """Distinct claim person ids split into ``n`` ranges of near-equal count."""
    ranges = ntile_ranges(read_table(spark, source_dir, "carrier_claims"), "bene_id", n)
    return ranges.select(
        "chunk_num", "chunk_size", F.col("first").alias("bene_id_first"), F.col("last").alias("bene_id_last")
    )


# ---------------------------------------------------------------------------------------------------------
# Plain-SQL statements of the results.


def _dot(code: str, after: int) -> str:
    return f"CASE WHEN length({code}) > {after} THEN substr({code}, 1, {after}) || '.' || substr({code}, {after + 1}) ELSE {code} END"


def _dx(version: str | None, code: str) -> str:
    v = f"coalesce({version}, '9')" if version else "'9'"
    return f"'ICD' || {v} || ':' || {_dot(code, 3)}"


def _dx_union(table: str, carry: str, groups, start: str, end: str, pdx_groups=None) -> str:
    parts = []
    for g in groups:
        for i, (code, version, _) in enumerate(g.slots, start=1):
            flag = "+PDX" if i == 1 and (pdx_groups is None or g.name in pdx_groups) else ""
            parts.append(
                f"SELECT {carry}, {i} AS slot, {_dx(version, code)} AS concept_cd, 'DX:{g.name}{flag}' AS modifier_cd,"
                f" CAST({start} AS TIMESTAMP) AS start_date, CAST({end} AS TIMESTAMP) AS end_date"
                f" FROM {table} WHERE {code} IS NOT NULL"
            )
    return "\nUNION ALL\n".join(parts)


CARRIER_DIAGNOSIS_FACTS_SQL = _dx_union(
    "carrier_claims", "clm_id, bene_id", facts.CARRIER_DX_GROUPS, "clm_from_dt", "clm_thru_dt"
)
STAY_DIAGNOSIS_FACTS_SQL = _dx_union(
    "inpatient_stays", "medpar_id, bene_id, ltst_clm_acrtn_dt", facts.STAY_DX_GROUPS, "admsn_dt", "dschrg_dt", ("DGNS",)
)


def _cpt_hcpcs(code: str) -> str:
    return f"CASE WHEN regexp_matches(substr({code}, 1, 1), '^[A-Z]$') THEN 'HCPCS:' || {code} ELSE 'CPT:' || {code} END"


def _px(system: str, code: str) -> str:
    return (
        f"CASE WHEN {system} IN ('88', '99') THEN NULL"
        f" WHEN {system} IN ('14', '15', '16') THEN 'PROC|' || {system} || ':' || {code}"
        f" WHEN {system} IN ('CPT', 'HCPCS', '01', '06', '10') THEN {_cpt_hcpcs(code)}"
        f" ELSE 'ICD9:' || {_dot(code, 2)} END"
    )


def px_union_sql(carry: str = "medpar_id, ltst_clm_acrtn_dt") -> str:
    slots = facts.STAY_PX_GROUP.slots
    parts = []
    for i, (code, version, date) in enumerate(slots, start=1):
        earlier = [d for _, _, d in reversed(slots[: i - 1])]
        start = "coalesce(" + ", ".join([date, *earlier, "admsn_dt"]) + ")"
        parts.append(
            f"SELECT {carry}, {i} AS slot, {_px(version, code)} AS concept_cd,"
            f" 'PX_SOURCE:CL' AS modifier_cd, CAST({start} AS TIMESTAMP) AS start_date"
            f" FROM inpatient_stays WHERE {code} IS NOT NULL AND {_px(version, code)} IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


STAY_PROCEDURE_FACTS_SQL = px_union_sql()

CARRIER_LINE_FACTS_SQL = f"""
WITH l AS (SELECT *, coalesce(prf_physn_npi, '@') AS provider_id, CAST(clm_thru_dt AS TIMESTAMP) AS thru
           FROM carrier_lines)
SELECT clm_id, line_num, {_cpt_hcpcs('hcpcs_cd')} AS concept_cd, '@' AS modifier_cd, provider_id,
       CAST(coalesce(line_1st_expns_dt, clm_thru_dt) AS TIMESTAMP) AS start_date, NULL AS tval_char,
       NULL::DOUBLE AS nval_num FROM l WHERE hcpcs_cd IS NOT NULL
UNION ALL SELECT clm_id, line_num, {_dx('line_icd_dgns_vrsn_cd', 'line_icd_dgns_cd')}, 'DX:LINE_ICD_DGNS+PDX',
       provider_id, thru, NULL, NULL FROM l WHERE line_icd_dgns_cd IS NOT NULL
UNION ALL SELECT clm_id, line_num, 'NDC:' || line_ndc_cd, '@', provider_id, thru, NULL, NULL
       FROM l WHERE line_ndc_cd IS NOT NULL
UNION ALL SELECT clm_id, line_num, 'HCPCS_1ST_MDFR_CD:' || hcpcs_1st_mdfr_cd, '@', provider_id, thru, NULL, NULL
       FROM l WHERE hcpcs_1st_mdfr_cd IS NOT NULL
UNION ALL SELECT clm_id, line_num, 'LINE_PLACE_OF_SRVC_CD:' || line_place_of_srvc_cd, '@', provider_id, thru, NULL, NULL
       FROM l WHERE line_place_of_srvc_cd IS NOT NULL
UNION ALL SELECT clm_id, line_num, 'LINE_SRVC_CNT:', '@', provider_id, thru, 'E', line_srvc_cnt
       FROM l WHERE line_srvc_cnt IS NOT NULL
UNION ALL SELECT clm_id, line_num, 'LINE_NCH_PMT_AMT:', '@', provider_id, thru, 'E', line_nch_pmt_amt
       FROM l WHERE line_nch_pmt_amt IS NOT NULL
"""

# Columns of the person-year summary by kind; the monthly groups repeat for MM = 01..12.
_MONTHLY = [f"{n}_{mm:02d}" for mm in range(1, 13) for n in ("mdcr_entlmt_buyin_ind", "hmo_ind")] + [
    f"{n}_{mm:02d}" for mm in range(1, 13) for n in ("ptd_cntrct_id", "ptd_pbp_id", "rds_ind")
]
SUMMARY_CODE_COLUMNS = ["valid_death_dt_sw", "sex_ident_cd", "bene_race_cd", "state_code", "county_cd"] + _MONTHLY
SUMMARY_TEXT_COLUMNS = ["zip_cd"]
SUMMARY_NUMBER_COLUMNS = ["bene_enrollmt_ref_yr", "age_at_end_ref_yr"]
SUMMARY_DATE_COLUMNS = ["bene_birth_dt", "bene_death_dt"]


def _summary_facts_sql() -> str:
    head = "SELECT bene_id, bene_enrollmt_ref_yr"
    yr = "CAST(make_date(bene_enrollmt_ref_yr, 1, 1) AS TIMESTAMP)"
    ex = "CAST(extract_dt AS TIMESTAMP)"
    parts = []
    for c in SUMMARY_CODE_COLUMNS:
        parts.append(f"{head}, '{c.upper()}:' || {c} AS concept_cd, NULL AS tval_char, NULL::DOUBLE AS nval_num,"
                     f" {yr} AS start_date, {ex} AS end_date FROM bene_summary WHERE {c} IS NOT NULL")
    for c in SUMMARY_TEXT_COLUMNS:
        parts.append(f"{head}, '{c.upper()}:', {c}, NULL, {yr}, {ex} FROM bene_summary WHERE {c} IS NOT NULL")
    for c in SUMMARY_NUMBER_COLUMNS:
        parts.append(f"{head}, '{c.upper()}:', 'E', {c}, {yr}, {ex} FROM bene_summary WHERE {c} IS NOT NULL")
    for c in SUMMARY_DATE_COLUMNS:
        parts.append(f"{head}, '{c.upper()}:', strftime({c}, '%Y-%m-%d'), NULL, CAST({c} AS TIMESTAMP),"
                     f" CAST({c} AS TIMESTAMP) FROM bene_summary WHERE {c} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


BENE_SUMMARY_FACTS_SQL = _summary_facts_sql()

MEDICAID_SUMMARY_FACTS_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('year', extract_dt) AS TIMESTAMP) AS first, CAST(extract_dt AS TIMESTAMP) AS last
           FROM medicaid_summary),
cells AS (
  SELECT *, unnest([
    {'name': 'STATE_CD', 'code': state_cd, 'number': NULL::DOUBLE, 'day': NULL::DATE},
    {'name': 'EL_SEX_CD', 'code': el_sex_cd, 'number': NULL, 'day': NULL},
    {'name': 'EL_RACE_ETHNCY_CD', 'code': el_race_ethncy_cd, 'number': NULL, 'day': NULL},
    {'name': 'EL_RSDNC_ZIP_CD_LTST', 'code': el_rsdnc_zip_cd_ltst, 'number': NULL, 'day': NULL},
    {'name': 'MAX_YR_DT', 'code': NULL, 'number': max_yr_dt, 'day': NULL},
    {'name': 'EL_ELGBLTY_MO_CNT', 'code': NULL, 'number': el_elgblty_mo_cnt, 'day': NULL},
    {'name': 'EL_DOB', 'code': NULL, 'number': NULL, 'day': el_dob},
    {'name': 'EL_DOD', 'code': NULL, 'number': NULL, 'day': el_dod}]) AS c
  FROM s)
SELECT msis_id, state_cd, bene_id, c.name || ':' || coalesce(c.code, '') AS concept_cd,
       CASE WHEN c.number IS NOT NULL THEN 'E' ELSE strftime(c.day, '%Y-%m-%d') END AS tval_char, c.number AS nval_num,
       coalesce(CAST(c.day AS TIMESTAMP), first) AS start_date, coalesce(CAST(c.day AS TIMESTAMP), last) AS end_date
FROM cells WHERE c.code IS NOT NULL OR c.number IS NOT NULL OR c.day IS NOT NULL
"""

DRUG_FILL_FACTS_SQL = """
SELECT pde_id, bene_id, 'NDC:' || prod_srvc_id AS concept_cd, NULL::DOUBLE AS nval_num,
       qty_dspnsd_num AS quantity_num, CAST(days_suply_num AS DOUBLE) AS confidence_num,
       CAST(srvc_dt AS TIMESTAMP) AS start_date, coalesce(prscrbr_id, '@') AS provider_id
FROM drug_events WHERE prod_srvc_id IS NOT NULL
UNION ALL
SELECT pde_id, bene_id, 'FILL_NUM:', fill_num, qty_dspnsd_num, CAST(days_suply_num AS DOUBLE),
       CAST(srvc_dt AS TIMESTAMP), coalesce(prscrbr_id, '@')
FROM drug_events WHERE fill_num IS NOT NULL
"""

STAY_ENCOUNTER_NUMBERS_SQL = """
SELECT medpar_id, min(bene_id) AS bene_id, row_number() OVER (ORDER BY medpar_id) AS encounter_num
FROM inpatient_stays WHERE medpar_id IS NOT NULL GROUP BY medpar_id
"""

ATTACH_CLAIM_ENCOUNTERS_SQL = f"""
WITH nums AS ({STAY_ENCOUNTER_NUMBERS_SQL}),
days AS (SELECT DISTINCT bene_id, clm_from_dt AS day FROM carrier_claims
         WHERE bene_id IS NOT NULL AND clm_from_dt IS NOT NULL),
m AS (
  SELECT d.bene_id, d.day, s.medpar_id, n.encounter_num
  FROM days d
  LEFT JOIN inpatient_stays s ON s.bene_id = d.bene_id AND d.day BETWEEN s.admsn_dt AND s.dschrg_dt
  LEFT JOIN nums n ON n.medpar_id = s.medpar_id
)
SELECT bene_id, day,
       coalesce(arg_min(encounter_num, medpar_id),
                -(1 + ('0x' || substr(md5(strftime(day, '%Y%m%d') || ' ' || bene_id), 1, 15))::BIGINT))
         AS encounter_num
FROM m GROUP BY bene_id, day
"""

LINES_WITH_CLAIM_DATES_SQL = """
SELECT l.clm_id, l.line_num, l.clm_thru_dt, c.clm_from_dt
FROM carrier_lines l LEFT JOIN carrier_claims c ON c.clm_id = l.clm_id
"""

CLAIMS_KEY_RANGES_SQL = """
WITH ids AS (SELECT DISTINCT bene_id FROM carrier_claims WHERE bene_id IS NOT NULL),
t AS (SELECT bene_id, ntile(200) OVER (ORDER BY bene_id) AS chunk_num FROM ids)
SELECT CAST(chunk_num AS INTEGER) AS chunk_num, count(*) AS chunk_size,
       min(bene_id) AS bene_id_first, max(bene_id) AS bene_id_last
FROM t GROUP BY chunk_num
"""
