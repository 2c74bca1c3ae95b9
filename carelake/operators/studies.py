"""Building blocks of studies on the warehouse: hospital episodes, new cases of a disease and people to compare them with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.enrollment import SUMMARIES_PER_TASK
from carelake.session import partitions_for

DIED = "20"
READMISSION_DAYS = 30
# Months before the first diagnosis in which all medical claims must be visible.
WASHOUT_MONTHS = 12
COMPARATORS = 3
VISIBLE_CLASS = "AB"
STRATUM = ["month", "sex", "birth_year"]


def latest_stays(stays: DataFrame) -> DataFrame:
    """One row per stay, as it was last sent; ties go to the greatest values, nulls being least."""
    order = ["ltst_clm_acrtn_dt", "dschrg_dt", "admsn_dt", "bene_id", "dschrg_dstntn_cd"]
    return stays.groupBy("medpar_id").agg(F.max(F.struct(*order)).alias("last")).select("medpar_id", "last.*")


def hospital_episodes(stays: DataFrame) -> DataFrame:
    """Stays joined into episodes, with the days to the person's next episode and whether that is a readmission.

    ``stays`` has one row per stay. Stays of a person that share a day form one episode, also by way of further stays. A
    discharge that is missing or before admission is unknown: such a stay lasts its admission day, and nobody can tell
    whether its episode led to a readmission. That is null, too, if the patient died. Stays without an admission or a
    person belong to no episode.
    """
    person = Window.partitionBy("bene_id").orderBy("first")
    earlier = person.rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.col("dschrg_dt") >= F.col("admsn_dt"), F.lit(False))
    days = stays.where(F.col("admsn_dt").isNotNull() & F.col("bene_id").isNotNull()).select(
        "bene_id", F.col("admsn_dt").alias("first"), F.when(known, F.col("dschrg_dt")).otherwise(F.col("admsn_dt")).alias("last"),
        (~known).alias("unknown"), F.coalesce(F.col("dschrg_dstntn_cd") == DIED, F.lit(False)).alias("died"),
    )
    apart = F.coalesce(F.col("first") > F.max("last").over(earlier), F.lit(True))
    episodes = (
        days.withColumn("apart", apart.cast("int"))
        .withColumn("episode", F.sum("apart").over(person.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("bene_id", "episode")
        .agg(F.min("first").alias("start_date"), F.max("last").alias("end_date"), F.count("*").alias("stays"),
             F.bool_or("died").alias("died"), F.bool_or("unknown").alias("unknown"))
    )
    following = F.lead("start_date").over(Window.partitionBy("bene_id").orderBy("start_date"))
    soon = F.coalesce(F.col("days_to_next") <= READMISSION_DAYS, F.lit(False))
    return episodes.withColumn("days_to_next", F.datediff(following, "end_date")).select(
        "bene_id", "start_date", "end_date", "stays", "died", "days_to_next",
        F.when(~F.col("died") & ~F.col("unknown"), soon).alias("readmitted"),
    )


def first_diagnoses(facts: DataFrame, condition: Column) -> DataFrame:
    """``bene_id, index_date``: the day of each person's first fact that meets ``condition``."""
    return facts.where(condition & F.col("bene_id").isNotNull()).groupBy("bene_id").agg(
        F.to_date(F.min("start_date")).alias("index_date")
    )


def _visible(spans: DataFrame) -> DataFrame:
    """``bene_id, first, last``: the runs of months in which all medical claims of a person are visible."""
    return spans.where(F.col("raw_basis") == VISIBLE_CLASS).select(
        F.col("patid").alias("bene_id"), F.col("enr_start_date").alias("first"), F.trunc("enr_end_date", "month").alias("last")
    )


def new_onset(first: DataFrame, spans: DataFrame) -> DataFrame:
    """New cases: people whose claims were visible in the month of their first diagnosis and the 12 months before.

    ``followup_months`` counts the visible months that follow directly. Others are left out, since their disease may be
    older than it looks. ``spans`` are medical enrollment spans.
    """
    month = F.trunc("index_date", "month")
    return (
        first.join(_visible(spans), "bene_id")
        .where((F.add_months("first", WASHOUT_MONTHS) <= month) & (month <= F.col("last")))
        .select("bene_id", "index_date", F.months_between("last", month).cast("int").alias("followup_months"))
    )


def comparison_pool(first: DataFrame, spans: DataFrame, summary: DataFrame) -> DataFrame:
    """Everyone who could be a case or its comparator in a month, lined up within their sex and year of birth.

    People are lined up from those never diagnosed to those diagnosed first. So the people who are free of the disease on
    a day are the head of the line, and ``healthy`` is how many stand before all who fell ill on the row's
    ``index_date``. A person is listed for each month that ends 13 visible months; sex and year of birth come from the
    summary of that month's year, and who lacks either is in no line.
    """
    people = summary.groupBy("bene_id", F.col("bene_enrollmt_ref_yr").alias("year")).agg(
        F.max("sex_ident_cd").alias("sex"), F.year(F.max("bene_birth_dt")).alias("birth_year")
    )
    start = F.add_months("first", WASHOUT_MONTHS)
    months = (
        _visible(spans)
        .where(start <= F.col("last"))
        .select("bene_id", F.explode(F.sequence(start, F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .withColumn("year", F.year("month"))
    )
    line = Window.partitionBy(*STRATUM).orderBy(F.col("index_date").desc_nulls_first())
    # Summaries are small on disk, so both sides would be sent whole to every task; merging keeps tasks small.
    return (
        months.join(first.hint("merge"), "bene_id", "left")
        .join(people.dropna(subset=["sex", "birth_year"]).hint("merge"), ["bene_id", "year"])
        # As many partitions as the summaries need, so that the lines a task sorts don't grow with them.
        .repartition(partitions_for(summary, SUMMARIES_PER_TASK), *STRATUM)
        .select(
            *STRATUM, "bene_id", "index_date", (F.rank().over(line) - 1).alias("healthy"),
            F.row_number().over(line.orderBy(F.col("index_date").desc_nulls_first(), "bene_id")).alias("place"),
        )
    )


def draw_comparators(pool: DataFrame, seed: int) -> DataFrame:
    """``case_id, comparator_id, index_date``: three people drawn for each case from those eligible, or all if fewer.

    Places in the line are drawn, each set of three being equally likely, and then looked up. So work grows with cases
    and people, never with their pairs. The same seed and pool give the same rows.
    """
    n = F.col("healthy")

    def draw(i: int) -> Column:
        # A place among the first n - 2, n - 1 or n.
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "bene_id"), n - (COMPARATORS - i)) + 1

    cases = pool.where((F.trunc("index_date", "month") == F.col("month")) & (n > 0))
    # A place drawn twice gives way to the last one that only this draw could reach.
    several = (
        cases.where(n > COMPARATORS)
        .withColumn("a", draw(1))
        .withColumn("b", F.when(draw(2) == F.col("a"), n - 1).otherwise(draw(2)))
        .withColumn("c", F.when(draw(3).isin(F.col("a"), F.col("b")), n).otherwise(draw(3)))
        .select(*STRATUM, F.col("bene_id").alias("case_id"), "index_date", F.explode(F.array("a", "b", "c")).alias("place"))
    )
    few = cases.where(n <= COMPARATORS).select(
        *STRATUM, F.col("bene_id").alias("case_id"), "index_date", F.explode(F.sequence(F.lit(1), n)).alias("place")
    )
    others = pool.select(*STRATUM, "place", F.col("bene_id").alias("comparator_id"))
    return several.unionByName(few).join(others, [*STRATUM, "place"]).select("case_id", "comparator_id", "index_date")


def diagnosis_agreement(links: DataFrame, site_facts: DataFrame, claims_facts: DataFrame) -> DataFrame:
    """Per site: linked patients, and diagnoses that both records hold, the hospital's alone or the claims' alone.

    ``links`` have ``site, patient_num, bene_id``, one row per linked patient. Codes are compared without their dots; a
    patient's code counts once, however often it is recorded.
    """
    code = F.translate("concept_cd", ".", "").alias("code")
    diagnosis = F.col("concept_cd").rlike("^ICD(9|10):")
    hospital = site_facts.where(diagnosis).select("patient_num", code).distinct()
    claims = claims_facts.where(diagnosis).select("bene_id", code).distinct()
    seen = (
        hospital.withColumn("side", F.lit(1))
        .unionByName(claims.join(links, "bene_id").select("patient_num", "code", F.lit(2).alias("side")))
        .groupBy("patient_num", "code")
        .agg(F.bit_or("side").alias("sides"))
        .groupBy("patient_num")
        .agg(*[F.count_if(F.col("sides") == sides).alias(name)
               for name, sides in (("in_both", 3), ("site_only", 1), ("claims_only", 2))])
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("in_both", "site_only", "claims_only")]
    return links.join(seen, "patient_num", "left").groupBy("site").agg(F.count("*").alias("linked_patients"), *sums)
