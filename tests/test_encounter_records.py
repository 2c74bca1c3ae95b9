"""Every diagnosis and procedure belongs to an encounter of the ENCOUNTER table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions.keys import day_encounter_num
from carelake.operators import dimensions, encounters
from carelake.plans import cdm, pipeline, warehouse
from carelake.sources.store import read_current
from tests.oracle import assert_same_rows

COUNTS = ["encounterid", "patid", "diagnoses", "principal", "procedures", "first_date"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_code_counts_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    summary = warehouse.encounter_code_summary(spark, source).cache()
    assert_same_rows(summary, source, warehouse.ENCOUNTER_CODE_COUNTS_SQL, COUNTS)
    totals = summary.selectExpr("sum(diagnoses)", "sum(procedures)", "count_if(enc_type IS NULL)").first()
    assert tuple(totals) == (cdm.cdm_diagnosis(spark, source).count(), cdm.cdm_procedures(spark, source).count(), 0)


def test_published_records_name_their_encounter(spark, sf0001, tmp_path):
    assert pipeline.publish_cdm(spark, sf0001, str(tmp_path)).where("NOT ok").count() == 0
    visits, dx, px = (read_current(spark, f"{tmp_path}/cdm/{name}") for name in ("encounter", "diagnosis", "procedures"))
    assert visits.where("admit_date IS NULL").count() == 0
    assert visits.count() == visits.select("encounterid", "patid").distinct().count()
    for records in (dx, px):
        assert records.count() > 0
        assert records.join(visits, ["encounterid", "patid"], "left_anti").count() == 0


def test_visits_are_looked_up_before_facts_are_made(spark, sf0001):
    visits = spark.createDataFrame([], "encounterid string, patid string, enc_type string, providerid string")
    for table in (cdm.cdm_diagnosis, cdm.cdm_procedures):
        plan = table(spark, sf0001, visits)._jdf.queryExecution().analyzed().toString()
        joins = [i for i, line in enumerate(plan.splitlines()) if "Join LeftOuter" in line and "encounterid" in line]
        facts = [i for i, line in enumerate(plan.splitlines()) if "Expand [" in line]
        # A plan lists each step above those that it reads from.
        assert joins and len(joins) == len(facts)
        assert all(fact < join for fact, join in zip(facts, joins))


def test_days_find_their_visit_with_one_join(spark):
    jan = [dt.date(2014, 1, d) for d in range(1, 32)]
    stays = spark.createDataFrame(
        [("s1", "a", jan[0], jan[2]), ("s1", "a", jan[0], jan[2]), ("s2", "b", jan[0], jan[2]), ("s3", "b", jan[9], None)],
        "medpar_id string, bene_id string, admsn_dt date, dschrg_dt date",
    )
    numbers = spark.createDataFrame([("s1", 1), ("s2", 2), ("s3", 3)], "medpar_id string, encounter_num long")
    days = spark.createDataFrame([("a", jan[4]), ("b", jan[4])], "person string, day date")
    outside = {r[0]: str(r[1]) for r in days.select("person", day_encounter_num(F.col("day"), F.col("person"))).collect()}
    visits = spark.createDataFrame(
        [("1", "a", "IP", "x"), ("2", "other", "IP", "x"), (outside["a"], "a", "AV", None)],
        "encounterid string, patid string, enc_type string, providerid string",
    )
    rows = [(1, "a", jan[1]), (2, "a", jan[4]), (2, "a", jan[4]), (3, "b", jan[2]), (4, "b", jan[4]), (5, "a", None), (6, None, jan[1])]
    claims = spark.createDataFrame(rows, "clm_id int, bene_id string, day date")
    found = encounters.with_day_encounter(claims, "day", stays, numbers, visits)
    assert sorted(tuple(r) for r in found.select("clm_id", *encounters.VISIT_COLUMNS).collect()) == [
        (1, "1", "IP", "x"), (2, outside["a"], "AV", None), (2, outside["a"], "AV", None), (3, "2", None, None),
        (4, outside["b"], None, None), (5, None, None, None), (6, None, None, None),
    ]
    # Claims are the first input of each step that they pass.
    step, joins = found._jdf.queryExecution().analyzed(), 0
    while step.children().size():
        joins += step.nodeName() == "Join"
        step = step.children().head()
    assert joins == 1


def test_visits_are_completed_from_records(spark):
    day = [dt.datetime(2014, 1, d) for d in range(1, 9)]
    visits = spark.createDataFrame(
        [(1, 7, "A", day[0], day[2], "IP"), (2, 7, "A", None, None, None)],
        "encounter_num long, patient_num long, active_status_cd string, start_date timestamp_ntz, end_date timestamp_ntz, "
        "inout_cd string",
    )
    records = spark.createDataFrame(
        [(1, 7, day[1], day[7]), (2, 7, day[3], None), (2, 7, day[3], day[4]), (3, 7, day[5], day[6]), (3, 8, day[5], None)],
        "encounter_num long, patient_num long, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    got = {tuple(r) for r in dimensions.complete_visits(visits, records).collect()}
    assert got == {
        (1, 7, "A", day[0], day[2], "IP"),
        (2, 7, "A", day[3], day[4], None),
        (3, 7, "A", day[5], day[6], None),
        (3, 8, "A", day[5], day[5], None),
    }
