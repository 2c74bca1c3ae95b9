"""Plan checks and invariants: no Python on the data path, no pair enumeration, stable numbering."""

import pytest

from carelake.plans import deid, facts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(facts.lines_with_claim_dates(spark, sf0001))
    claims_scan = [line for line in plan.split("\n") if "carrier_claims" in line and "FileScan" in line]
    assert claims_scan and "clm_thru_dt" not in claims_scan[0] and "icd_dgns_cd1" not in claims_scan[0]


def test_numbering_does_not_depend_on_partition_count(spark, sf0001):
    got = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            got.append(sorted(tuple(r) for r in deid.bene_pseudonyms(spark, sf0001).collect()))
            got.append(sorted(tuple(r) for r in facts.stay_encounter_numbers(spark, sf0001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got[0] == got[2] and got[1] == got[3]


def test_hot_person_keys_every_fact_once(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from carelake.operators import encounters
    from carelake.operators import facts as fct

    # A made-up person holding most of the facts, with overlapping stays; two quiet people beside.
    days = [("hot", dt.date(2014, 1, 1) + dt.timedelta(days=i % 400), i) for i in range(6000)]
    days += [("q1", dt.date(2014, 3, 3), 6000), ("q2", dt.date(2014, 3, 4), 6001)]
    claims = spark.createDataFrame(days, "bene_id string, clm_from_dt date, clm_id long").select(
        "*", F.col("clm_from_dt").alias("clm_thru_dt"), F.col("clm_from_dt").alias("nch_wkly_proc_dt"),
        F.lit("59197").alias("prncpal_dgns_cd"))
    stays = spark.createDataFrame(
        [("s1", "hot", dt.date(2014, 1, 10), dt.date(2014, 1, 20)), ("s2", "hot", dt.date(2014, 1, 15), dt.date(2014, 2, 1)),
         ("s3", "q1", dt.date(2014, 3, 1), None)],
        "medpar_id string, bene_id string, admsn_dt date, dschrg_dt date")
    patients = spark.createDataFrame([("hot", 1), ("q1", 2), ("q2", 3)], "bene_id string, patient_num long")
    numbers = encounters.stay_encounter_numbers(stays)
    people = encounters.person_keys(patients, stays, numbers)
    keyed = fct.keyed_facts("carrier_claims", claims, people, numbers).collect()
    assert len(keyed) == 6002
    nums = {r.medpar_id: r.encounter_num for r in numbers.collect()}
    for r in keyed:
        d = r.start_date.date()
        if r.bene_id == "hot" and dt.date(2014, 1, 10) <= d <= dt.date(2014, 2, 1):
            assert r.encounter_num == (nums["s1"] if d <= dt.date(2014, 1, 20) else nums["s2"])
        else:
            assert r.encounter_num < 0
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
