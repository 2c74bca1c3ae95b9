import datetime as dt
import re

import pytest

from carelake.operators import facts
from carelake.plans import facts as plans
from tests.oracle import assert_same_rows

DIRS = ["sf001", "odd"]

CASES = [
    (plans.carrier_diagnosis_facts, plans.CARRIER_DIAGNOSIS_FACTS_SQL,
     ["clm_id", "bene_id", "slot", "concept_cd", "modifier_cd", "start_date", "end_date"]),
    (plans.stay_diagnosis_facts, plans.STAY_DIAGNOSIS_FACTS_SQL,
     ["medpar_id", "bene_id", "ltst_clm_acrtn_dt", "slot", "concept_cd", "modifier_cd", "start_date", "end_date"]),
    (plans.stay_procedure_facts, plans.STAY_PROCEDURE_FACTS_SQL,
     ["medpar_id", "ltst_clm_acrtn_dt", "slot", "concept_cd", "modifier_cd", "start_date"]),
    (plans.carrier_line_facts, plans.CARRIER_LINE_FACTS_SQL,
     ["clm_id", "line_num", "concept_cd", "modifier_cd", "provider_id", "start_date", "tval_char", "nval_num"]),
    (plans.bene_summary_facts, plans.BENE_SUMMARY_FACTS_SQL,
     ["bene_id", "bene_enrollmt_ref_yr", "concept_cd", "tval_char", "nval_num", "start_date", "end_date"]),
    (plans.medicaid_summary_facts, plans.MEDICAID_SUMMARY_FACTS_SQL,
     ["msis_id", "state_cd", "bene_id", "concept_cd", "tval_char", "nval_num", "start_date", "end_date"]),
    (plans.drug_fill_facts, plans.DRUG_FILL_FACTS_SQL,
     ["pde_id", "concept_cd", "nval_num", "quantity_num", "confidence_num", "start_date", "provider_id"]),
    (plans.stay_encounter_numbers, plans.STAY_ENCOUNTER_NUMBERS_SQL, ["medpar_id", "bene_id", "encounter_num"]),
    (plans.attach_claim_encounters, plans.ATTACH_CLAIM_ENCOUNTERS_SQL, ["bene_id", "day", "encounter_num"]),
    (plans.lines_with_claim_dates, plans.LINES_WITH_CLAIM_DATES_SQL, ["clm_id", "line_num", "clm_thru_dt", "clm_from_dt"]),
    (plans.claims_key_ranges, plans.CLAIMS_KEY_RANGES_SQL, ["chunk_num", "chunk_size", "bene_id_first", "bene_id_last"]),
]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql, cols):
    d = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, d), d, sql, cols) > 0


def test_printed_code_examples(spark):
    df = spark.createDataFrame(
        [(1, "b", dt.date(2014, 1, 1), dt.date(2014, 1, 2), "59197", "9", "54236", "10", "8470", None, "E46", None)],
        "clm_id long, bene_id string, clm_from_dt date, clm_thru_dt date, prncpal_dgns_cd string,"
        " prncpal_dgns_vrsn_cd string, icd_dgns_cd1 string, icd_dgns_vrsn_cd1 string, icd_dgns_cd2 string,"
        " icd_dgns_vrsn_cd2 string, icd_dgns_cd3 string, icd_dgns_vrsn_cd3 string",
    )
    got = {r.concept_cd for r in facts.carrier_diagnosis_facts(df).collect()}
    assert got == {"ICD9:591.97", "ICD10:542.36", "ICD9:847.0", "ICD9:E46"}


def test_procedure_systems_and_date_fill(spark):
    rows = [("m", "b", dt.date(2014, 5, 1), dt.date(2014, 5, 3),
             "HCPCS", "99213", dt.date(2014, 5, 2), "HCPCS", "G8553", None, "9", "1234", None,
             "14", "001MT", None, "99", "X", None, "06", "J3301", None)]
    schema = ("medpar_id string, bene_id string, admsn_dt date, ltst_clm_acrtn_dt date, "
              + ", ".join(f"srgcl_prcdr_vrsn_cd_{i} string, srgcl_prcdr_{i}_cd string, srgcl_prcdr_prfrm_{i}_dt date"
                          for i in range(1, 7)))
    out = {r.slot: (r.concept_cd, r.start_date.date()) for r in
           facts.stay_procedure_facts(spark.createDataFrame(rows, schema)).collect()}
    assert out == {1: ("CPT:99213", dt.date(2014, 5, 2)), 2: ("HCPCS:G8553", dt.date(2014, 5, 2)),
                   3: ("ICD9:12.34", dt.date(2014, 5, 2)), 4: ("PROC|14:001MT", dt.date(2014, 5, 2)),
                   6: ("HCPCS:J3301", dt.date(2014, 5, 2))}


def test_key_ranges_cover_every_id_once(spark, sf001):
    ranges = plans.claims_key_ranges(spark, sf001, n=7).collect()
    total = spark.read.parquet(f"{sf001}/carrier_claims.parquet").select("bene_id").distinct().count()
    assert sum(r.chunk_size for r in ranges) == total
    sizes = [r.chunk_size for r in sorted(ranges, key=lambda r: r.chunk_num)]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_scan_claims_pushes_range_and_year_to_the_scan(spark, sf001):
    from carelake.operators import facts as fct
    from carelake.sources.tables import read_table

    claims = read_table(spark, sf001, "carrier_claims")
    ids = sorted(r[0] for r in claims.select("bene_id").distinct().collect())
    lo, hi = ids[10], ids[40]
    got = fct.scan_claims(claims, lo, hi, 2013, ["clm_id", "clm_from_dt"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bene_id" in plan
    want = claims.where((claims.bene_id >= lo) & (claims.bene_id <= hi) & (claims.extract_dt.cast("string").startswith("2013")))
    assert got.count() == want.count() > 0
    assert got.columns == ["bene_id", "extract_dt", "clm_id", "clm_from_dt"]


def test_numeric_codes_stay_codes(spark):
    rows = [("m1", "KS", None, 2013, 3.0, 2, dt.date(2013, 12, 31)), ("m2", "MO", "b", None, None, None, dt.date(2014, 12, 31))]
    schema = ("msis_id string, state_cd string, bene_id string, max_yr_dt int, el_race_ethncy_cd double, el_sex_cd int, "
              "extract_dt date")
    summary = spark.createDataFrame(rows, schema)
    got = sorted((r.msis_id, r.concept_cd, r.nval_num) for r in facts.medicaid_summary_facts(summary).collect())
    want = [("m1", "EL_RACE_ETHNCY_CD:3", None), ("m1", "EL_SEX_CD:2", None), ("m1", "MAX_YR_DT:", 2013.0),
            ("m1", "STATE_CD:KS", None), ("m2", "STATE_CD:MO", None)]
    assert got == want
    loaded = {r.concept_cd for r in facts.table_facts("medicaid_summary", summary).collect()}
    assert loaded == {concept for _, concept, _ in want}


def test_facts_of_a_wide_table_are_made_by_small_methods(spark, capsys):
    """The JVM never compiles a method of more than 8,000 bytes, and runs it many times slower."""
    columns = [f"answer_{n}" for n in range(70)]
    rows = spark.createDataFrame(
        [("p1", 2010, dt.date(2011, 1, 1), *[str(n) if n % 2 else None for n in range(70)])],
        f"bene_id string, bene_enrollmt_ref_yr int, extract_dt date, {', '.join(f'{c} string' for c in columns)}",
    )
    made = facts.bene_summary_facts(rows)
    made.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
    concepts = {r.concept_cd for r in made.collect()}
    assert concepts == {f"ANSWER_{n}:{n}" for n in range(1, 70, 2)} | {"BENE_ENROLLMT_REF_YR:"}
