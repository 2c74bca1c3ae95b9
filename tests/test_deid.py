import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators import deid
from carelake.plans import deid as plans
from tests.oracle import assert_same_rows

DIRS = ["sf001", "odd"]

CASES = [
    (plans.date_events, plans.DATE_EVENTS_SQL),
    (plans.person_date_spans, plans.PERSON_DATE_SPANS_SQL),
    (plans.dob_shift_months, plans.DOB_SHIFT_MONTHS_SQL),
    (plans.bene_pseudonyms, plans.BENE_PSEUDONYMS_SQL),
    (plans.medicaid_pseudonyms, plans.MEDICAID_PSEUDONYMS_SQL),
    (plans.deidentify_inpatient_stays, plans.DEIDENTIFY_INPATIENT_STAYS_SQL),
    (plans.deidentify_bene_summary, plans.DEIDENTIFY_BENE_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    df = job(spark, d)
    cols = [c for c in df.columns if c in ("bene_id", "msis_id", "state_cd", "medpar_id", "table_name", "col_date",
                                           "dt", "min_dt", "max_dt", "dob_shift_months", "bene_id_deid",
                                           "date_shift_days", "msis_id_deid", "admsn_dt", "dschrg_dt",
                                           "bene_age_cnt", "extract_dt", "bene_enrollmt_ref_yr", "bene_birth_dt",
                                           "bene_death_dt", "age_at_end_ref_yr", "county_cd", "zip_cd")]
    assert assert_same_rows(df, d, sql, cols) > 0


def test_dob_shift_edges(spark):
    spans = spark.createDataFrame(
        [("a", dt.date(1900, 1, 15), dt.date(1989, 1, 15)), ("b", dt.date(1900, 1, 15), dt.date(1989, 1, 16))],
        "bene_id string, min_dt date, max_dt date",
    ).withColumn("msis_id", F.lit(None).cast("string")).withColumn("state_cd", F.lit(None).cast("string"))
    got = {r.bene_id: r.dob_shift_months for r in deid.dob_shift(spans).collect()}
    assert got == {"a": None, "b": 1}


def test_month_end_birth_stays_month_end(spark):
    df = spark.createDataFrame([("x", dt.date(1921, 2, 28), dt.date(2015, 12, 31))],
                               "bene_id string, bene_birth_dt date, extract_dt date")
    bene_map = spark.createDataFrame([("x", 7, -10, 1)],
                                     "bene_id string, bene_id_deid long, date_shift_days int, dob_shift_months int")
    (row,) = deid.deidentify(df, bene_map)[0].collect()
    assert row.bene_birth_dt == dt.date(1921, 3, 31) and row.bene_id == "7" and row.extract_dt == dt.date(2015, 12, 31)


def test_pseudonyms_are_dense_stable_and_keep_prior(spark, sf001):
    first = plans.bene_pseudonyms(spark, sf001)
    rows = first.collect()
    nums = sorted(r.bene_id_deid for r in rows)
    assert nums == list(range(1, len(rows) + 1))
    assert all(-364 <= r.date_shift_days <= 0 for r in rows)
    again = {r.bene_id: tuple(r) for r in plans.bene_pseudonyms(spark, sf001).collect()}
    assert again == {r.bene_id: tuple(r) for r in rows}


def test_age_audit_passes(spark, sf001):
    got = {r.check_name: (r.violations, r.ok) for r in plans.deidentified_age_audit(spark, sf001).collect()}
    assert got["reported_age"] == (0, True)


def test_patient_mapping_unique(spark, sf001):
    pm = plans.patient_mapping(spark, sf001)
    assert pm.count() == pm.select("patient_ide", "patient_ide_source").distinct().count()


def test_sentinel_birth_mode(spark):
    df = spark.createDataFrame(
        [("x", dt.date(1921, 2, 28), 95, dt.date(2015, 12, 31)), ("y", dt.date(1950, 5, 5), 65, dt.date(2015, 12, 31))],
        "bene_id string, bene_birth_dt date, age_at_end_ref_yr int, extract_dt date",
    )
    bene_map = spark.createDataFrame(
        [("x", 1, -10, 3, dt.date(1900, 1, 1)), ("y", 2, -10, None, dt.date(1950, 5, 5))],
        "bene_id string, bene_id_deid long, date_shift_days int, dob_shift_months int, birth_date date",
    )
    got = {r.bene_id: r for r in deid.deidentify(df, bene_map, birth_mode=deid.BIRTH_SENTINEL)[0].collect()}
    assert got["1"].bene_birth_dt == dt.date(1900, 1, 1) and got["1"].age_at_end_ref_yr == 89
    assert got["2"].bene_birth_dt == dt.date(1950, 4, 25) and got["2"].age_at_end_ref_yr == 65
