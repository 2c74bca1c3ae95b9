"""De-identification jobs over a folder of claims tables, with plain-SQL statements of their results.

The secret key comes from the session setting ``spark.carelake.deid.secret`` or the environment variable
``CARELAKE_DEID_SECRET``; without either the jobs stop. The SQL statements show results for
:data:`EXAMPLE_SECRET`, which is public and fit only for examples and tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.shape import conform
from carelake.operators import deid
from carelake.session import work_dir
from carelake.sources.store import write_new
from carelake.sources.tables import CLAIMS_TABLES, read_table, read_tables, table_path

SECRET_SETTING = "spark.carelake.deid.secret"
SECRET_VARIABLE = "CARELAKE_DEID_SECRET"
EXAMPLE_SECRET = "example-secret"


def secret_of(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise ValueError(f"set {SECRET_SETTING} or the environment variable {SECRET_VARIABLE} to your secret key")
    return secret


def _tables(spark, source_dir):
    return read_tables(spark, source_dir, CLAIMS_TABLES)


def date_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null date cell of the six claims tables with its person keys."""
    return deid.date_events(_tables(spark, source_dir))


def person_date_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest date per person across all claims tables."""
    return deid.person_date_spans(_tables(spark, source_dir))


def dob_shift_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth-date month shift per person so that no one appears older than 89 within their data span."""
    return deid.dob_shift(person_date_spans(spark, source_dir))


def _bene_map(spark, tables, prior=None):
    shifts = deid.dob_shift(deid.person_date_spans(tables))
    return deid.assign_pseudonyms(deid.person_universe(tables), secret_of(spark), shifts, prior)


def written_bene_map(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """The pseudonym map, kept in ``folder``/maps apart from released tables and read back."""
    return spark.read.parquet(write_new(_bene_map(spark, tables), f"{folder}/maps/bene_map"))


def _release(spark, source_dir, name):
    """Rewrite one table, writing the map first, then all columns of the table and the decision on each."""
    tables = _tables(spark, source_dir)
    folder = work_dir(spark, "deid")
    rewritten, decisions = deid.deidentify(tables[name], written_bene_map(spark, tables, folder))
    write_new(deid.decisions_frame(spark, decisions), f"{folder}/decisions/{name}")
    return spark.read.parquet(write_new(rewritten, table_path(f"{folder}/released", name)))


def _medicaid_map(spark, tables, prior=None):
    shifts = deid.dob_shift(deid.person_date_spans(tables))
    return deid.medicaid_persons(tables["medicaid_summary"], secret_of(spark), shifts, prior)


def bene_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonym, secret day shift and birth-date month shift for every insured person; the map is written once."""
    return written_bene_map(spark, _tables(spark, source_dir), work_dir(spark, "pseudonyms"))


def medicaid_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonyms and shifts for Medicaid persons; one pseudonym per Medicaid id across states."""
    return _medicaid_map(spark, _tables(spark, source_dir))


def patient_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source person id -> warehouse patient number."""
    tables = _tables(spark, source_dir)
    return deid.patient_mapping(_bene_map(spark, tables), _medicaid_map(spark, tables), "CMS", "CMS")


def widen_delivery_spans(current: dict[str, DataFrame], prior: dict[str, DataFrame]) -> DataFrame:
    """Person spans of a delivery widened by the spans of an earlier delivery, so birth shifts stay valid."""
    return deid.widen_spans(
        deid.person_date_spans(current), deid.person_date_spans(prior)
    )


def increment_pseudonyms(spark: SparkSession, tables: dict[str, DataFrame], prior: DataFrame, folder: str) -> DataFrame:
    """Pseudonym map for a new delivery given the prior map.

    Returning people keep their pseudonym and both shifts; newcomers are numbered above the prior maximum.
    The new map is written to ``folder``/current and read back, so the prior map is never changed.
    """
    new_path = write_new(_bene_map(spark, tables, prior=prior), f"{folder.rstrip('/')}/current")
    return (
        spark.read.parquet(new_path)
        .join(prior.select("bene_id", F.lit(True).alias("returning")), "bene_id", "left")
        .select("bene_id", "bene_id_deid", "date_shift_days", "dob_shift_months",
                F.coalesce("returning", F.lit(False)).alias("returning"))
    )


# Columns of the released tables that the rewrite rules touch; every other column passes through unchanged.
RELEASED_SUMMARY_COLUMNS = (
    "bene_id string, bene_enrollmt_ref_yr int, bene_birth_dt date, bene_death_dt date, age_at_end_ref_yr int, "
    "county_cd string, zip_cd string, extract_dt date"
)
RELEASED_STAY_COLUMNS = (
    "medpar_id string, bene_id string, admsn_dt date, dschrg_dt date, bene_age_cnt int, extract_dt date"
)


def deidentify_bene_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Released person-year summary: pseudonyms, shifted dates, masked births, capped ages, no county or zip."""
    return conform(_release(spark, source_dir, "bene_summary"), RELEASED_SUMMARY_COLUMNS)


def bene_summary_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-column rewrite decisions for the person-year summary, for review."""
    return deid.decisions_frame(spark, deid.deid_decisions(read_table(spark, source_dir, "bene_summary")))


def deidentify_inpatient_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Released hospital stays: pseudonyms, shifted dates, admission ages capped by the 89-year rule."""
    return conform(_release(spark, source_dir, "inpatient_stays"), RELEASED_STAY_COLUMNS)


def deidentified_age_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks that the released summary and stays show no one over 89."""
    tables = _tables(spark, source_dir)
    bene_map = _bene_map(spark, tables)
    released = {name: deid.deidentify(tables[name], bene_map)[0] for name in ("bene_summary", "inpatient_stays")}
    return deid.age_audit(released)


def deidentify_delivery(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole de-identification run, returning the age audit of the released delivery.

    Spans and birth shifts come first, then the pseudonym maps, which are written to their own folder
    before any table is rewritten; every claims table is then released to ``out_dir``/released, a source
    folder the later jobs read like any other, and audited.
    """
    out = (out_dir or work_dir(spark, "deid")).rstrip("/")
    tables = _tables(spark, source_dir)
    secret = secret_of(spark)
    maps = f"{out}/maps"
    # Spans and birth shifts read every table once; both pseudonym maps reuse the written result.
    shifts = spark.read.parquet(
        write_new(deid.dob_shift(deid.person_date_spans(tables)), f"{maps}/dob_shift")
    )
    write_new(deid.assign_pseudonyms(deid.person_universe(tables), secret, shifts), f"{maps}/bene_map")
    write_new(deid.medicaid_persons(tables["medicaid_summary"], secret, shifts), f"{maps}/medicaid_map")
    bene_map = spark.read.parquet(f"{maps}/bene_map")
    medicaid_map = spark.read.parquet(f"{maps}/medicaid_map")
    write_new(deid.patient_mapping(bene_map, medicaid_map), f"{maps}/patient_mapping")
    released = {}
    for name, df in tables.items():
        rewritten, decisions = deid.deidentify(df, bene_map, medicaid_map)
        path = write_new(rewritten, table_path(f"{out}/released", name))
        write_new(deid.decisions_frame(spark, decisions), f"{out}/decisions/{name}")
        released[name] = spark.read.parquet(path)
    return deid.age_audit(released)


# ---------------------------------------------------------------------------------------------------------
# Plain-SQL statements of the results.

# Date columns of each claims table, as delivered.
DATE_COLUMNS = {
    "bene_summary": ["extract_dt", "bene_birth_dt", "bene_death_dt"],
    "medicaid_summary": ["el_dob", "el_dod", "extract_dt"],
    "inpatient_stays": ["admsn_dt", "dschrg_dt", "ltst_clm_acrtn_dt", "extract_dt"]
    + [f"srgcl_prcdr_prfrm_{n}_dt" for n in range(1, 7)],
    "carrier_claims": ["clm_from_dt", "clm_thru_dt", "nch_wkly_proc_dt", "extract_dt"],
    "carrier_lines": ["clm_thru_dt", "line_1st_expns_dt", "line_last_expns_dt", "extract_dt"],
    "drug_events": ["srvc_dt", "extract_dt"],
}


def _events_sql(where: str = "TRUE") -> str:
    parts = []
    for table, cols in DATE_COLUMNS.items():
        keys = "msis_id, state_cd" if table == "medicaid_summary" else "NULL::VARCHAR AS msis_id, NULL::VARCHAR AS state_cd"
        parts.append(
            f"SELECT '{table}' AS table_name, bene_id, msis_id, state_cd, col_date, CAST(dt AS DATE) AS dt FROM ("
            f" UNPIVOT (SELECT bene_id, {keys}, {', '.join(cols)} FROM {table} WHERE {where})"
            f" ON {', '.join(cols)} INTO NAME col_date VALUE dt)"
        )
    return "\nUNION ALL\n".join(parts)


DATE_EVENTS_SQL = _events_sql()


def _spans_sql(where: str = "TRUE") -> str:
    return f"""
SELECT bene_id, msis_id, state_cd, min(dt) AS min_dt, max(dt) AS max_dt FROM (
  SELECT bene_id,
         CASE WHEN bene_id IS NULL THEN msis_id END AS msis_id,
         CASE WHEN bene_id IS NULL THEN state_cd END AS state_cd, dt
  FROM ({_events_sql(where)}) e
) k
WHERE bene_id IS NOT NULL OR (msis_id IS NOT NULL AND state_cd IS NOT NULL)
GROUP BY bene_id, msis_id, state_cd
"""


PERSON_DATE_SPANS_SQL = _spans_sql()

# Months between two dates: whole when the days match or both are month ends, else a fraction of 31 days.
_MONTHS_BETWEEN = """((year(max_dt) - year(min_dt)) * 12 + month(max_dt) - month(min_dt)
  + CASE WHEN day(max_dt) = day(min_dt) OR (max_dt = last_day(max_dt) AND min_dt = last_day(min_dt)) THEN 0
         ELSE (day(max_dt) - day(min_dt)) / 31.0 END)"""

DOB_SHIFT_MONTHS_SQL = f"""
SELECT bene_id, msis_id, state_cd,
       CAST(CASE WHEN ceil({_MONTHS_BETWEEN}) - 1068 > 0 THEN ceil({_MONTHS_BETWEEN}) - 1068 END AS INTEGER)
         AS dob_shift_months
FROM ({PERSON_DATE_SPANS_SQL}) s
"""


def _hash_sql(purpose: str, text: str) -> str:
    return f"('0x' || substr(sha256('{EXAMPLE_SECRET}:{purpose}|' || {text}), 1, 15))::BIGINT"


BENE_PSEUDONYMS_SQL = f"""
WITH ids AS (
  SELECT DISTINCT bene_id FROM (
    {' UNION ALL '.join(f'SELECT bene_id FROM {t}' for t in DATE_COLUMNS)}
  ) u WHERE bene_id IS NOT NULL
)
SELECT ids.bene_id,
       row_number() OVER (ORDER BY {_hash_sql('order', 'ids.bene_id')}, ids.bene_id) AS bene_id_deid,
       CAST(-({_hash_sql('shift', 'ids.bene_id')} % 365) AS INTEGER) AS date_shift_days,
       d.dob_shift_months
FROM ids LEFT JOIN ({DOB_SHIFT_MONTHS_SQL}) d ON d.bene_id = ids.bene_id
"""

MEDICAID_PSEUDONYMS_SQL = f"""
WITH persons AS (SELECT DISTINCT bene_id, msis_id, state_cd FROM medicaid_summary WHERE msis_id IS NOT NULL),
ids AS (
  SELECT msis_id, row_number() OVER (ORDER BY {_hash_sql('order', 'msis_id')}, msis_id) AS msis_id_deid
  FROM (SELECT DISTINCT msis_id FROM persons) x
)
SELECT p.bene_id, p.msis_id, p.state_cd, ids.msis_id_deid,
       CASE WHEN p.bene_id IS NULL
            THEN CAST(-({_hash_sql('shift', "p.msis_id || '|' || p.state_cd")} % 365) AS INTEGER) END
         AS date_shift_days,
       CASE WHEN p.bene_id IS NULL THEN d.dob_shift_months END AS dob_shift_months
FROM persons p JOIN ids USING (msis_id)
LEFT JOIN ({DOB_SHIFT_MONTHS_SQL}) d
  ON d.bene_id IS NULL AND d.msis_id = p.msis_id AND d.state_cd = p.state_cd
"""

DEIDENTIFY_INPATIENT_STAYS_SQL = f"""
SELECT s.medpar_id, CAST(m.bene_id_deid AS VARCHAR) AS bene_id,
       s.admsn_dt + m.date_shift_days AS admsn_dt, s.dschrg_dt + m.date_shift_days AS dschrg_dt,
       CASE WHEN s.bene_age_cnt + round((
              (year(s.extract_dt) - year(s.admsn_dt)) * 12 + month(s.extract_dt) - month(s.admsn_dt)
              + CASE WHEN day(s.extract_dt) = day(s.admsn_dt)
                       OR (s.extract_dt = last_day(s.extract_dt) AND s.admsn_dt = last_day(s.admsn_dt)) THEN 0
                     ELSE (day(s.extract_dt) - day(s.admsn_dt)) / 31.0 END) / 12) > 89
            THEN 89 ELSE s.bene_age_cnt END AS bene_age_cnt,
       s.extract_dt
FROM inpatient_stays s JOIN ({BENE_PSEUDONYMS_SQL}) m ON m.bene_id = s.bene_id
"""

DEIDENTIFY_BENE_SUMMARY_SQL = f"""
SELECT CAST(m.bene_id_deid AS VARCHAR) AS bene_id, b.bene_enrollmt_ref_yr,
       CASE WHEN m.dob_shift_months IS NULL THEN b.bene_birth_dt + m.date_shift_days
            WHEN b.bene_birth_dt = last_day(b.bene_birth_dt)
              THEN last_day(CAST(b.bene_birth_dt + to_months(m.dob_shift_months) AS DATE))
            ELSE CAST(b.bene_birth_dt + to_months(m.dob_shift_months) AS DATE) END AS bene_birth_dt,
       b.bene_death_dt + m.date_shift_days AS bene_death_dt,
       CASE WHEN b.age_at_end_ref_yr > 89 THEN 89 ELSE b.age_at_end_ref_yr END AS age_at_end_ref_yr,
       NULL::VARCHAR AS county_cd, NULL::VARCHAR AS zip_cd, b.extract_dt
FROM bene_summary b JOIN ({BENE_PSEUDONYMS_SQL}) m ON m.bene_id = b.bene_id
"""
