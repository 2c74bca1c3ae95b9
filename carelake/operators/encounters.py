"""Encounter keys: stay numbers, and the encounter of each day of a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.keys import day_encounter_num
from carelake.functions.numbering import dense_number

# What ties a record to its row of ENCOUNTER.
VISIT_COLUMNS = ("encounterid", "enc_type", "providerid")


def stay_encounter_numbers(stays: DataFrame, start: int = 1) -> DataFrame:
    """``medpar_id, bene_id, encounter_num``: stays numbered densely in stay-id order (binary text order).

    A re-sent stay shares its number and takes the least ``bene_id`` it names.
    """
    distinct = (
        stays.where(F.col("medpar_id").isNotNull())
        .groupBy("medpar_id")
        .agg(F.min("bene_id").alias("bene_id"))
    )
    return dense_number(distinct, ["medpar_id"], "encounter_num", start).select("medpar_id", "bene_id", "encounter_num")


def stay_days(stays: DataFrame, numbers: DataFrame) -> DataFrame:
    """``bene_id, day, encounter_num`` for each day that a closed stay covers, both ends included.

    Where stays overlap, the least ``medpar_id`` counts.
    """
    return (
        stays.where(F.col("dschrg_dt").isNotNull() & (F.col("dschrg_dt") >= F.col("admsn_dt")))
        .select("medpar_id", "bene_id", F.explode(F.sequence("admsn_dt", "dschrg_dt")).alias("day"))
        .join(numbers.select("medpar_id", "encounter_num"), "medpar_id")
        .groupBy("bene_id", "day")
        .agg(F.min(F.struct("medpar_id", "encounter_num")).alias("best"))
        .select("bene_id", "day", "best.encounter_num")
    )


def attach_day_encounters(days: DataFrame, stays: DataFrame, numbers: DataFrame) -> DataFrame:
    """``bene_id, day, encounter_num`` for distinct person-days.

    A day inside a stay of that person takes the stay's number (see :func:`stay_days`); other days get a stable
    negative hash of the person-day. The lookup is an equi-join on ``(bene_id, day)``: its work grows with days and
    stay-days, never with pairs of a person's days and stays, and a person with very many claims spreads over many
    join partitions.
    """
    d = days.select("bene_id", "day").where(F.col("bene_id").isNotNull() & F.col("day").isNotNull()).distinct()
    number = F.coalesce(F.col("encounter_num"), day_encounter_num(F.col("day"), F.col("bene_id")))
    return d.join(stay_days(stays, numbers), ["bene_id", "day"], "left").select("bene_id", "day", number.alias("encounter_num"))


def with_stay_encounter(stays: DataFrame, numbers: DataFrame) -> DataFrame:
    """Stays with ``encounter_num``, their own number."""
    return stays.join(numbers.select("medpar_id", "encounter_num"), "medpar_id", "left")


def with_day_encounter(rows: DataFrame, day: str, stays: DataFrame, numbers: DataFrame, visits: DataFrame) -> DataFrame:
    """Rows with :data:`VISIT_COLUMNS`, those of the encounter of their person's ``day`` (see :func:`attach_day_encounters`).

    ``visits`` is the ENCOUNTER table, as for :func:`with_visits`. Visits are found by the number that the day has outside
    of any stay; the days of stays are listed under that number too. So rows are joined once, by person and day.
    """
    known = _numbered_visits(visits)
    outside = known.where("encounter_num < 0").select(
        F.col("encounter_num").alias("encounterid"), "bene_id", F.lit(None).cast("bigint").alias("__stay"), "enc_type", "providerid"
    )
    covered = stay_days(stays, numbers).join(known.where("encounter_num >= 0"), ["encounter_num", "bene_id"], "left").select(
        day_encounter_num(F.col("day"), F.col("bene_id")).alias("encounterid"), "bene_id", F.col("encounter_num").alias("__stay"),
        "enc_type", "providerid",
    )
    numbered = rows.withColumn("encounterid", day_encounter_num(F.col(day), F.col("bene_id")))
    found = numbered.join(outside.unionByName(covered), ["encounterid", "bene_id"], "left")
    return found.withColumn("encounterid", F.coalesce("__stay", "encounterid").cast("string")).drop("__stay")


def with_visits(rows: DataFrame, visits: DataFrame) -> DataFrame:
    """Stays with :data:`VISIT_COLUMNS`: the id of their ``encounter_num``, its type and provider.

    ``visits`` is the ENCOUNTER table, whose ``patid`` is the ``bene_id`` of the rows. Look visits up for claims and stays,
    not for their facts, which are several times as many.
    """
    known = _numbered_visits(visits).where("encounter_num >= 0").withColumnRenamed("encounter_num", "encounterid")
    found = rows.withColumn("encounterid", F.col("encounter_num")).join(known, ["encounterid", "bene_id"], "left")
    return found.withColumn("encounterid", F.col("encounterid").cast("string"))


def _numbered_visits(visits: DataFrame) -> DataFrame:
    """What records take from ENCOUNTER, by number and person. Stays have numbers from 1 on, other days below zero."""
    number = F.col("encounterid").try_cast("bigint").alias("encounter_num")
    return visits.select(number, F.col("patid").alias("bene_id"), "enc_type", "providerid")


def person_keys(patients: DataFrame, stays: DataFrame, numbers: DataFrame) -> DataFrame:
    """What keys a person's records: the columns of ``patients`` and ``stay_days``, the encounter of each day in a stay.

    One row per ``bene_id``. A person has at most one entry for each day on record, however many stays there are.
    """
    entries = F.collect_list(F.struct("day", "encounter_num"))
    days = stay_days(stays, numbers).groupBy("bene_id").agg(F.map_from_entries(entries).alias("stay_days"))
    return patients.join(days, "bene_id", "left")


def encounter_of(day: Column) -> Column:
    """The encounter of a person's day, from ``bene_id`` and the ``stay_days`` of :func:`person_keys`."""
    return F.coalesce(F.try_element_at("stay_days", day), day_encounter_num(day, F.col("bene_id")))
