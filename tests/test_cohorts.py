import datetime as dt

import pytest

from carelake.operators import cohorts as coh
from carelake.plans import cohorts as plans
from tests.oracle import assert_same_rows

DIRS = ["sf001", "odd"]

CASES = [
    (plans.build_cohort, plans.BUILD_COHORT_SQL),
    (plans.cohort_claims_extract, plans.COHORT_CLAIMS_EXTRACT_SQL),
    (plans.cohort_datamart, plans.COHORT_DATAMART_SQL),
    (plans.harmonize_site_demographics, plans.HARMONIZE_SITE_DEMOGRAPHICS_SQL),
    (plans.cohort_summary, plans.COHORT_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, d), d, sql) > 0


def test_cohort_numbers_members_densely_from_one(spark):
    facts = spark.createDataFrame(
        [("b", "ICD10:E11", dt.datetime(2014, 1, 1)), ("a", "ICD10:E11", dt.datetime(2015, 3, 1)),
         ("a", "ICD10:E10", dt.datetime(2015, 3, 2)), ("c", "ICD10:E11", dt.datetime(2013, 12, 31)),
         ("d", "ICD9:250", dt.datetime(2016, 1, 1)), (None, "ICD10:E11", dt.datetime(2016, 1, 1))],
        "bene_id string, concept_cd string, start_date timestamp",
    )
    concepts = spark.createDataFrame([("ICD10:E11",), ("ICD10:E10",)], "concept_cd string")
    members, header = coh.build_cohort(facts, concepts, dt.date(2014, 1, 1), "t", 7)
    assert sorted((r.bene_id, r.set_index) for r in members.collect()) == [("a", 1), ("b", 2)]
    assert header["set_size"] == 2


def test_roster_keeps_succeeded_tasks_and_latest_result(spark):
    ledger = spark.createDataFrame([("north", "x-AAAAAAAAAAA", "OK"), ("south", "y-BBBBBBBBBBB", "FAILED")],
                                   "site string, task_id string, status string")
    headers = spark.createDataFrame([(1, "z-AAAAAAAAAAA"), (2, "z-AAAAAAAAAAA"), (3, "y-BBBBBBBBBBB")],
                                    "result_instance_id long, task_id string")
    members = spark.createDataFrame([(1, 10, 1), (2, 11, 1), (3, 12, 1)],
                                    "result_instance_id long, patient_num long, set_index long")
    got = [(r.site, r.patient_num) for r in coh.cohort_roster(ledger, headers, members).collect()]
    assert got == [("north", 11)]


def test_harmonize_passes_unlisted_values(spark):
    df = spark.createDataFrame([(1, "f", None), (2, "X", "WHITE"), (3, None, "other")],
                               "patient_num long, sex_cd string, race_cd string")
    got = {r.patient_num: (r.sex_cd, r.race_cd) for r in coh.harmonize_demographics(df).collect()}
    assert got == {1: ("F=Female", "NI=No information"), 2: ("X", "05=White"), 3: (None, "other")}
