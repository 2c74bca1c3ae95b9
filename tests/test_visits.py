"""The visit dimension against a plain window-and-join statement of the same rules."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators import dimensions as dims
from carelake.operators import terminology as term
from carelake.operators.dimensions import VISIT_FIELDS
from carelake.plans import warehouse as wh
from carelake.sources.tables import read_table


def windowed_visits(code_facts: DataFrame) -> DataFrame:
    """One visit per encounter and patient from the best-priority value of each field.

    Ties survive and the greatest value wins. Inpatient plus emergency makes ``EI``. Start (min), end (max)
    and provider (min) come only from the winning type rows, so an encounter without a type fact has null
    dates; a null end falls back to start, while ``length_of_stay`` uses the raw end.
    """
    keys = ["encounter_num", "patient_num"]
    best = F.min("priority").over(Window.partitionBy(*keys, "field"))
    winners = code_facts.withColumn("best", best).where(F.col("priority") == F.col("best"))
    is_type = F.col("field") == "ENC_TYPE"
    per = winners.groupBy(*keys).agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f.lower()) for f in VISIT_FIELDS],
        F.min(F.when(is_type, F.col("start_date"))).alias("start_date"),
        F.max(F.when(is_type, F.col("end_date"))).alias("raw_end"),
        F.min(F.when(is_type, F.col("provider_id"))).alias("providerid"),
    )
    types = code_facts.where(F.col("field") == "ENC_TYPE").groupBy(*keys).agg(
        (F.max((F.col("value") == "IP").cast("int")) + F.max((F.col("value") == "ED").cast("int"))).alias("ipe")
    )
    out = per.join(types, keys, "left")
    enc_type = F.when(F.col("ipe") == 2, F.lit("EI")).otherwise(F.col("enc_type"))
    return out.select(
        *keys,
        F.lit("A").alias("active_status_cd"),
        "start_date",
        F.coalesce(F.col("raw_end"), F.col("start_date")).alias("end_date"),
        enc_type.alias("inout_cd"),
        (F.datediff(F.col("raw_end"), F.col("start_date")) + 1).cast("int").alias("length_of_stay"),
        F.col("drg"),
        F.col("discharge_status"),
        F.col("discharge_disposition"),
        F.col("admitting_source"),
        "providerid",
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visits_match_window_statement(spark, request, which):
    d = request.getfixturevalue(which)
    keyed = wh.keyed_visit_facts(spark, d)
    ranks = term.encounter_code_ranks(read_table(spark, d, "ontology_terms"))
    facts = dims.encounter_code_facts(keyed, ranks).cache()
    got, want = dims.visit_dimension(facts), windowed_visits(facts)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ties_and_missing_types(spark):
    rows = [
        (1, 9, "ENC_TYPE", "IP", 2, "2015-01-02", None, "b"),
        (1, 9, "ENC_TYPE", "ED", 2, "2015-01-01", "2015-01-05", None),
        (1, 9, "ENC_TYPE", "AV", 6, "2014-12-01", "2015-02-01", "a"),
        (1, 9, "DRG", "470", 1, "2015-01-02", None, None),
        (2, 9, "DRG", "291", 1, "2015-03-02", None, None),
    ]
    facts = spark.createDataFrame(rows, "encounter_num long, patient_num long, field string, value string, "
                                        "priority int, start_date string, end_date string, provider_id string")
    facts = facts.withColumn("start_date", F.to_timestamp("start_date")).withColumn("end_date", F.to_timestamp("end_date"))
    got = {r.encounter_num: r for r in dims.visit_dimension(facts).collect()}
    assert got[1].inout_cd == "EI" and got[1].providerid == "b" and got[1].length_of_stay == 5
    assert str(got[1].start_date)[:10] == "2015-01-01" and got[1].drg == "470"
    assert got[2].start_date is None and got[2].inout_cd is None and got[2].drg == "291"
