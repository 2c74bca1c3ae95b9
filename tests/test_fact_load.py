"""The whole fact load: one upload per table and person-id range, every fact once, ranges in id order."""

from pyspark.sql import functions as F

from carelake.operators import encounters
from carelake.operators import facts as fct
from carelake.operators import quality
from carelake.plans import warehouse as wh
from carelake.sources.tables import CLAIMS_TABLES, read_tables


def test_facts_take_the_encounter_of_their_stay_or_day(spark, sf0001):
    tables = read_tables(spark, sf0001, CLAIMS_TABLES)
    stays = tables["inpatient_stays"]
    numbers = encounters.stay_encounter_numbers(stays).cache()
    ids = tables["bene_summary"].select("bene_id").distinct().withColumn("patient_num", F.xxhash64("bene_id"))
    keys = encounters.person_keys(ids, stays, numbers)
    columns = ["bene_id", "concept_cd", "modifier_cd", "start_date", "src_ix", "position", "encounter_num"]
    for name in wh.LOAD_TABLES:
        facts = fct.table_facts(name, tables[name]).join(ids, "bene_id").withColumn("day", F.to_date("start_date"))
        own = facts.join(numbers.select(F.col("medpar_id").alias("stay_id"), "encounter_num"), "stay_id")
        other = facts.where("stay_id is null")
        days = encounters.attach_day_encounters(other.select("bene_id", "day"), stays, numbers)
        want = own.select(*columns).union(other.join(days, ["bene_id", "day"], "left").select(*columns))
        got = fct.keyed_facts(name, tables[name], keys, numbers).select(*columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and got.count() > 0


def test_attachment_losses_by_hand(spark):
    sets = {
        "a": spark.createDataFrame([("p",), ("p",), ("q",), ("q",), ("r",), (None,)], "person string"),
        "b": spark.createDataFrame([("p",)], "person string"),
        "none": spark.createDataFrame([], "person string"),
    }
    known = spark.createDataFrame([("p",), ("p",), ("x",)], "person string")
    got = sorted(tuple(r) for r in quality.attachment_losses(sets, known).collect())
    assert got == [("a", 6, 2, 4, 2), ("b", 1, 1, 0, 0), ("none", 0, 0, 0, 0)]


def test_source_rows_move_to_the_files_of_their_uploads(spark):
    fills = spark.range(4000).selectExpr("id AS pde_id", "string(id % 50) AS bene_id", "int(id % 50 div 10) + 1 AS chunk_num")
    rows = fct.in_files(fills, "drug_events", 3, 5, F.col("chunk_num")).withColumn("part", F.spark_partition_id())
    parts = rows.groupBy("part").agg(F.count_distinct("chunk_num").alias("ranges"), F.count("*").alias("n")).collect()
    assert len(parts) == 15 and {p.ranges for p in parts} == {1} and max(p.n for p in parts) < 400
