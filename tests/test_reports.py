import datetime as dt

import pytest

from carelake.operators import quality
from carelake.plans import reports
from tests.oracle import assert_same_rows

DIRS = ["sf001", "odd"]

CASES = [
    (reports.dispensing_trend, reports.DISPENSING_TREND_SQL, ["year", "month", "n", "bar"]),
    (reports.dispensing_missingness, reports.DISPENSING_MISSINGNESS_SQL,
     ["records", "no_supply", "pct_no_supply", "bad_length"]),
    (reports.duplicate_line_keys, reports.DUPLICATE_LINE_KEYS_SQL, ["clm_id", "line_num", "n"]),
    (reports.coverage_overlaps, reports.COVERAGE_OVERLAPS_SQL, ["overlap_pairs", "patients"]),
    (reports.table_profiles, reports.TABLE_PROFILES_SQL, ["table_name", "records", "patients", "date_lo", "date_hi"]),
    (reports.demographic_summary, reports.DEMOGRAPHIC_SUMMARY_SQL, ["category", "value", "patients", "pct"]),
    (reports.illogical_dates, reports.ILLOGICAL_DATES_SQL, ["check_name", "patients", "pct"]),
    (reports.site_year_crosstab, reports.SITE_YEAR_CROSSTAB_SQL,
     ["has_claims", "inout_cd", "year", "north_patients", "north_visits_per_patient", "south_patients",
      "south_visits_per_patient", "east_patients", "east_visits_per_patient"]),
    (reports.age_distribution, reports.AGE_DISTRIBUTION_SQL,
     ["grp", "bin", "lo", "hi", "n_bin", "n", "mean_age", "sd_age"]),
]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql, cols):
    d = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, d), d, sql, cols) > 0


def test_overlap_sweep_counts_pairs_like_a_self_join(spark):
    d = dt.date
    spans = spark.createDataFrame(
        [("p", d(2013, 1, 1), d(2013, 6, 30), "A"), ("p", d(2013, 3, 1), d(2013, 12, 31), "AB"),
         ("p", d(2013, 6, 1), d(2013, 6, 30), "B"), ("p", d(2014, 1, 1), d(2014, 1, 31), "A"),
         ("q", d(2013, 1, 1), d(2013, 1, 31), "HMO_A"), ("q", d(2013, 1, 31), d(2013, 2, 28), "A"),
         ("r", d(2013, 1, 1), d(2013, 1, 31), None), ("r", d(2013, 1, 1), d(2013, 1, 31), "B")],
        "patid string, enr_start_date date, enr_end_date date, raw_basis string",
    )
    (row,) = quality.coverage_overlaps(spans).collect()
    # p: (A,AB) share A; (AB,B) share B; (A,B) share nothing; q: one pair; r: none.
    assert (row.overlap_pairs, row.patients) == (3, 2)


def test_overlap_sweep_passes_over_the_spans_once(spark, capsys):
    spans = spark.range(10).selectExpr(
        "string(id) patid", "DATE'2013-01-01' enr_start_date", "DATE'2013-01-31' enr_end_date", "'AB' raw_basis"
    )
    quality.coverage_overlaps(spans).explain()
    assert capsys.readouterr().out.count("Range (0, 10") == 1


def test_shifted_enrollment_moves_whole_months(spark, sf001):
    out = reports.shifted_enrollment(spark, sf001)
    assert out.where("day(enr_start_date) <> 1").count() == 0
    assert out.where("enr_end_date <> last_day(enr_end_date)").count() == 0


@pytest.mark.parametrize("which", DIRS)
def test_patients_without_shift_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(reports.patients_without_shift(spark, d), d, reports.PATIENTS_WITHOUT_SHIFT_SQL)
