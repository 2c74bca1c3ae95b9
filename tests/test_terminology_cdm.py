import datetime as dt

import pytest

from carelake.operators import dimensions as dims
from carelake.plans import cdm as cdm_plans

DIRS = ["sf001", "odd"]


def test_ids_unique(spark, sf001):
    dx = cdm_plans.cdm_diagnosis(spark, sf001)
    assert dx.count() == dx.select("diagnosisid").distinct().count()
    px = cdm_plans.cdm_procedures(spark, sf001)
    assert px.count() == px.select("proceduresid").distinct().count()


def _code_facts(spark, rows):
    return spark.createDataFrame(
        rows,
        "encounter_num long, patient_num long, concept_cd string, start_date timestamp_ntz, end_date timestamp_ntz, "
        "provider_id string, field string, value string, priority int",
    )


def test_visit_inpatient_plus_emergency_and_ties(spark):
    t = dt.datetime
    rows = [
        (1, 9, "a", t(2014, 1, 1), t(2014, 1, 5), "p1", "ENC_TYPE", "IP", 2),
        (1, 9, "b", t(2014, 1, 2), None, "p0", "ENC_TYPE", "ED", 2),
        (1, 9, "c", t(2014, 1, 1), None, "x", "DISCHARGE_STATUS", "SH", 12),
        (1, 9, "d", t(2014, 1, 1), None, "x", "DISCHARGE_STATUS", "SN", 12),
        (2, 9, "e", t(2014, 2, 1), None, "x", "ENC_TYPE", "AV", 6),
        (2, 9, "f", t(2014, 2, 1), None, "x", "ENC_TYPE", "OA", 7),
        (3, 9, "g", t(2014, 3, 1), None, "x", "DISCHARGE_STATUS", "HO", 6),
    ]
    got = {r.encounter_num: r for r in dims.visit_dimension(_code_facts(spark, rows)).collect()}
    assert got[1].inout_cd == "EI" and got[1].discharge_status == "SN" and got[1].providerid == "p0"
    assert got[1].length_of_stay == 5
    assert got[2].inout_cd == "AV" and got[2].end_date == t(2014, 2, 1) and got[2].length_of_stay is None
    assert got[3].start_date is None
