"""Data characterisation and quality reports over the Common Data Model and site tables.

Reports aggregate first and join only per-person or per-group summaries, so every shuffle carries partial
aggregates rather than raw rows. Where a report needs a total (percentages), the total comes from the
same small grouped result, never from a second pass over the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Age bands of the demographic summary: (label, lowest age, highest age); negative ages count in the first.
AGE_BANDS = [("0-4", None, 4), ("5-14", 5, 14), ("15-21", 15, 21), ("22-64", 22, 64), ("65+", 65, None)]
MISSING = "Missing"
NULL_FLAVOURS = ("NI", "UN", "OT")
KNOWN_PX_TYPES = ("09", "10", "11", "CH", "LC", "ND", "RE")
MAX_BAR = 22


def whole_years(birth: Column, as_of: dt.date) -> Column:
    return F.floor(F.months_between(F.lit(as_of), birth, roundOff=False) / 12).cast("int")


def _band(age: Column) -> Column:
    out = F.when(age.isNull(), F.lit(MISSING))
    for label, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        out = out.when(cond, F.lit(label))
    return out


def value_counts(df: DataFrame, col: Column | str, name: str = "v") -> DataFrame:
    """``v, freq``: distinct non-null values and how often they occur (partial aggregation, no value lists)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("freq"))


def percentile_cont(counts: DataFrame, p: float, name: str = "v") -> DataFrame:
    """Interpolated exact percentile from a value-count table, as one row ``{name}``.

    Exact percentiles over raw rows hold every value of a group in one buffer; over counts of distinct
    values (ages, months, days) the buffer is bounded by the value domain, not by the data size.
    """
    return counts.agg(F.percentile(F.col(name), F.lit(p), F.col("freq")).alias(name))


def percentile_disc(counts: DataFrame, p: float, name: str = "v") -> DataFrame:
    """Smallest value whose cumulative share reaches ``p``, from a value-count table, as one row ``{name}``."""
    # One row per distinct value: a whole-table window over it is bounded by the value domain.
    running = Window.orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("freq").over(running) / F.sum("freq").over(Window.partitionBy())
    return counts.withColumn("share", share).where(F.col("share") >= p).agg(F.min(name).alias(name))


def _pct(part: Column, whole: Column, digits: int = 1) -> Column:
    return F.round(F.lit(100.0) * part / F.when(whole > 0, whole), digits)


def demographic_summary(demographic: DataFrame, as_of: dt.date) -> DataFrame:
    """``category, value, patients, pct``: counts by age band, Hispanic, sex and race, with mean and median age."""
    people = demographic.select(
        _band(whole_years(F.col("birth_date"), as_of)).alias("AGE_BAND"),
        F.col("hispanic").alias("HISPANIC"),
        F.col("sex").alias("SEX"),
        F.col("race").alias("RACE"),
        whole_years(F.col("birth_date"), as_of).alias("age"),
    )
    cats = ["AGE_BAND", "HISPANIC", "SEX", "RACE"]
    grouped = people.groupingSets([[c] for c in cats] + [[]], *cats).agg(
        F.count(F.lit(1)).alias("patients"),
        F.grouping_id().alias("gid"),
        F.round(F.avg("age")).cast("long").alias("mean_age"),
    )
    median = percentile_cont(value_counts(people, "age"), 0.5).select(F.round("v").cast("long").alias("median_age"))
    category = F.lit("ALL")
    value = F.lit("patients")
    for i, c in enumerate(cats):
        alone = (1 << len(cats)) - 1 - (1 << (len(cats) - 1 - i))
        category = F.when(F.col("gid") == alone, F.lit(c)).otherwise(category)
        value = F.when(F.col("gid") == alone, F.col(c)).otherwise(value)
    rows = grouped.select(category.alias("category"), value.alias("value"), "patients", "mean_age")
    bands = rows.sparkSession.createDataFrame([(b,) for b, _, _ in AGE_BANDS] + [(MISSING,)], "value string").select(
        F.lit("AGE_BAND").alias("category"), "value", F.lit(0).cast("long").alias("patients")
    )
    counted = rows.select("category", "value", "patients").unionByName(
        bands.join(rows.where(F.col("category") == "AGE_BAND").select("value"), "value", "left_anti").select(
            "category", "value", "patients"
        )
    )
    total_row = rows.where(F.col("category") == "ALL")
    stats = total_row.select(
        F.lit("AGE").alias("category"), F.lit("MEAN").alias("value"), F.col("mean_age").alias("patients")
    ).unionByName(median.select(F.lit("AGE").alias("category"), F.lit("MEDIAN").alias("value"),
                                F.col("median_age").alias("patients")))
    # The grouped table has one row per category value: a whole-table window over it is tiny.
    total = F.max(F.when(F.col("category") == "ALL", F.col("patients"))).over(Window.partitionBy())
    with_pct = counted.withColumn("pct", _pct(F.col("patients"), total).cast("double"))
    return with_pct.unionByName(stats.withColumn("pct", F.lit(None).cast("double")))


def _fold_other(c: Column, label: str = "Other") -> Column:
    return F.when(c.isNull() | c.isin(*NULL_FLAVOURS), F.lit(label)).otherwise(c)


def encounters_by_type(encounters: DataFrame) -> DataFrame:
    """Per encounter type: encounters, percent, patients, per-patient ratio and known-provider visits."""
    known = F.col("providerid").isNotNull() & (F.col("providerid") != "@")
    grouped = encounters.withColumn("enc_type", _fold_other(F.col("enc_type"))).groupBy("enc_type").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patid").alias("patients"),
        F.count_if(known).alias("known_provider_encounters"),
        F.count_distinct(F.struct("patid", "admit_date", "providerid")).alias("visits"),
    )
    total = F.sum("encounters").over(Window.partitionBy())
    return grouped.select(
        "enc_type",
        "encounters",
        _pct(F.col("encounters"), total).alias("pct"),
        "patients",
        F.round(F.col("encounters") / F.greatest(F.col("patients"), F.lit(1)), 2).alias("encounters_per_patient"),
        "known_provider_encounters",
        "visits",
        F.round(F.col("known_provider_encounters") / F.greatest(F.col("visits"), F.lit(1)), 2).alias(
            "known_provider_encounters_per_visit"
        ),
    )


def diagnoses_per_encounter(diagnosis: DataFrame) -> DataFrame:
    """Per encounter type: diagnosis records, distinct encounters and records per encounter."""
    return (
        diagnosis.groupBy("enc_type")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("encounterid").alias("encounters"))
        .withColumn("per_encounter", F.round(F.col("records") / F.greatest(F.col("encounters"), F.lit(1)), 2))
    )


def procedures_per_encounter(procedures: DataFrame) -> DataFrame:
    """Per encounter type: procedure records and encounters, overall and for known code types only."""
    known = F.col("px_type").isin(*KNOWN_PX_TYPES)
    return (
        procedures.withColumn("enc_type", _fold_other(F.col("enc_type"), "Missing / Other"))
        .groupBy("enc_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("encounterid").alias("encounters"),
            F.count_if(known).alias("known_type_records"),
            F.count_distinct(F.when(known, F.col("encounterid"))).alias("known_type_encounters"),
        )
        .withColumn("per_encounter", F.round(F.try_divide(F.col("records"), F.col("encounters")), 2))
        .withColumn(
            "known_type_per_encounter", F.round(F.try_divide(F.col("known_type_records"), F.col("known_type_encounters")), 2)
        )
    )


def table_profile(df: DataFrame, name: str, date_col: str, method: str) -> DataFrame:
    """``table_name, records, patients, date_lo, date_hi`` with the date range by ``method``.

    ``minmax``: earliest and latest date. ``discrete``: 5th and 95th percentile of ``yyyymm`` (smallest value
    whose cumulative share reaches the fraction). ``continuous``: interpolated percentiles of the day number,
    shown as ``yyyy-MM``. Percentiles are exact, computed from counts per distinct month or day.
    """
    d = F.col(date_col)
    counts = df.agg(F.count(F.lit(1)).alias("records"), F.count_distinct("patid").alias("patients"))
    if method == "minmax":
        rng = df.agg(F.date_format(F.min(d), "yyyy-MM-dd").alias("date_lo"), F.date_format(F.max(d), "yyyy-MM-dd").alias("date_hi"))
    elif method == "discrete":
        months = value_counts(df, F.year(d) * 100 + F.month(d))
        lo = percentile_disc(months, 0.05).select(F.col("v").cast("string").alias("date_lo"))
        hi = percentile_disc(months, 0.95).select(F.col("v").cast("string").alias("date_hi"))
        rng = lo.withColumn("k", F.lit(1)).join(hi.withColumn("k", F.lit(1)), "k").drop("k")
    elif method == "continuous":
        days = value_counts(df, F.unix_date(d))

        def as_month(c):
            return F.date_format(F.date_from_unix_date(F.floor(c).cast("int")), "yyyy-MM")

        lo = percentile_cont(days, 0.05).select(as_month(F.col("v")).alias("date_lo"))
        hi = percentile_cont(days, 0.95).select(as_month(F.col("v")).alias("date_hi"))
        rng = lo.withColumn("k", F.lit(1)).join(hi.withColumn("k", F.lit(1)), "k").drop("k")
    else:
        raise ValueError(f"unknown profile method {method}")
    # Both sides are single aggregate rows joined on a constant key.
    return (
        counts.withColumn("k", F.lit(1))
        .join(rng.withColumn("k", F.lit(1)), "k")
        .select(F.lit(name).alias("table_name"), "records", "patients", "date_lo", "date_hi")
    )


def dispensing_trend(dispensing: DataFrame) -> DataFrame:
    """Dispensings per calendar month with a text bar of ``min(22, trunc(1 + log2(n + 1)))`` stars."""
    d = F.col("dispense_date")
    grouped = dispensing.where(d.isNotNull()).groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    stars = F.least(F.lit(MAX_BAR), F.floor(F.lit(1) + F.log2(F.col("n") + 1)).cast("int"))
    return grouped.withColumn("bar", F.repeat(F.lit("*"), stars))


def dispensing_missingness(fills: DataFrame) -> DataFrame:
    """Records, fills without days of supply (count and percent), product codes not 11 characters long."""
    return fills.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("days_suply_num").isNull()).alias("no_supply"),
        F.count_if(F.col("prod_srvc_id").isNotNull() & (F.length("prod_srvc_id") != 11)).alias("bad_length"),
    ).select(
        "records",
        "no_supply",
        _pct(F.col("no_supply"), F.col("records")).cast("double").alias("pct_no_supply"),
        "bad_length",
    )


def illogical_dates(
    death: DataFrame,
    birth: DataFrame,
    events: dict[str, DataFrame],
    population: DataFrame,
) -> DataFrame:
    """Patients with events after death (and births after death), each as a percent of the population.

    ``death``/``birth`` have ``patid, dt``; ``events`` maps a check name to ``patid, dt`` rows. Each input is
    reduced to one row per person (earliest death, latest event) before any join.
    """
    first_death = death.groupBy("patid").agg(F.min("dt").alias("death"))
    parts = []
    checks = {"death_before_birth": birth, **events}
    for name, ev in checks.items():
        latest = ev.where(F.col("dt").isNotNull()).groupBy("patid").agg(F.max("dt").alias("latest"))
        parts.append(
            latest.join(first_death, "patid")
            .agg(F.count_if(F.col("latest") > F.col("death")).alias("patients"))
            .select(F.lit(name).alias("check_name"), "patients")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    size = population.select("patid").distinct().count()
    return out.select("check_name", "patients", _pct(F.col("patients"), F.lit(size)).cast("double").alias("pct"))


def coverage_overlaps(spans: DataFrame) -> DataFrame:
    """Overlapping medical spans of one person sharing Medicare part A or B: pair and patient totals.

    A sweep over the days on which a person's spans start and end: a span that starts makes a pair with each one that is
    open then, so no pair is ever materialised. Ranges are inclusive, so starts come before the ends of their day. Pairs
    sharing A or B = pairs among A spans + pairs among B spans - pairs among spans holding both.
    """
    basis = F.coalesce(F.col("raw_basis"), F.lit(""))
    has_a, has_b = F.instr(basis, "A") > 0, F.instr(basis, "B") > 0
    days = F.array(
        F.struct(F.col("enr_start_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("enr_end_date").alias("day"), F.lit(-1).alias("step")),
    )
    events = spans.where(has_a | has_b).select("patid", has_a.alias("a"), has_b.alias("b"), F.inline(days))
    earlier = Window.partitionBy("patid").orderBy("day", F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)

    def open_with(held: Column) -> Column:
        count = F.sum(F.when(held, F.col("step")).otherwise(0)).over(earlier)
        return F.when(held, F.coalesce(count, F.lit(0))).otherwise(0)

    a, b = F.col("a"), F.col("b")
    pairs = open_with(a) + open_with(b) - open_with(a & b)
    per = events.withColumn("pairs", pairs).where("step = 1").groupBy("patid").agg(F.sum("pairs").alias("pairs"))
    return per.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("overlap_pairs"),
        F.count_if(F.col("pairs") > 0).alias("patients"),
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once with their row counts (``n``); null parts group as values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def site_year_crosstab(visits: DataFrame, patients: DataFrame, crosswalk: DataFrame, sites: list[str]) -> DataFrame:
    """Patients and visits per patient by claims linkage, visit type and year, one column pair per site."""
    linked = crosswalk.select("patient_num_hash").distinct().withColumn("has_claims", F.lit(True))
    flags = patients.select("patient_num", "patient_num_hash").join(linked, "patient_num_hash", "left").select(
        "patient_num", F.coalesce("has_claims", F.lit(False)).alias("has_claims")
    )
    v = visits.join(flags, "patient_num", "left").withColumn("has_claims", F.coalesce("has_claims", F.lit(False)))
    grouped = (
        v.groupBy("has_claims", "inout_cd", F.year("start_date").alias("year"))
        .pivot("site", sites)
        .agg(F.count_distinct("patient_num").alias("patients"), F.count(F.lit(1)).alias("visits"))
    )
    cols = ["has_claims", "inout_cd", "year"]
    for s in sites:
        p, n = F.col(f"{s}_patients"), F.col(f"{s}_visits")
        cols += [
            F.when(p > 0, p).cast("long").alias(f"{s}_patients"),
            F.when(p > 0, F.round(n / p, 2)).alias(f"{s}_visits_per_patient"),
        ]
    return grouped.select(*cols)


def age_distribution(patients: DataFrame, as_of: dt.date, bins: int = 25) -> DataFrame:
    """Age statistics and an equal-width histogram, overall (``all``) and per site.

    Age is days from birth to death (or ``as_of``) / 365.25; null births and negative ages are excluded.
    Bins split [min, max] of the group; the maximum falls in the last bin. Patients are counted per site and age in days
    first, and everything is rolled up from these counts, which a life's length bounds.
    """
    end = F.coalesce(F.col("death_date"), F.lit(as_of).cast("timestamp_ntz"))
    ages = (
        patients.select("site", F.datediff(end, F.col("birth_date")).alias("days"))
        .where(F.col("days") >= 0)
        .groupBy("site", "days")
        .agg(F.count("*").alias("patients"))
        .select(F.explode(F.array(F.lit("all"), F.col("site"))).alias("grp"), (F.col("days") / 365.25).alias("age"), "patients")
    )
    stats = ages.groupBy("grp").agg(
        F.sum("patients").alias("n"),
        (F.sum(F.col("age") * F.col("patients")) / F.sum("patients")).alias("mean_age"),
        F.min("age").alias("lo_all"),
        F.max("age").alias("hi_all"),
    )
    squares = F.sum(F.col("patients") * F.pow(F.col("age") - F.col("mean_age"), 2))
    spread = ages.join(stats, "grp").groupBy("grp").agg(
        F.sqrt(F.try_divide(squares, F.first("n") - 1)).alias("sd_age")
    )
    stats = stats.join(spread, "grp")
    width = (F.col("hi_all") - F.col("lo_all")) / bins
    binned = (
        ages.join(stats.select("grp", "lo_all", "hi_all"), "grp")
        .withColumn(
            "bin",
            F.when(width > 0, F.least(F.lit(bins), F.floor((F.col("age") - F.col("lo_all")) / width).cast("int") + 1))
            .otherwise(F.lit(bins)),
        )
        .groupBy("grp", "bin")
        .agg(F.sum("patients").alias("n_bin"))
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, ["grp", "bin"], "left").select(
        "grp",
        "bin",
        (F.col("lo_all") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("lo_all") + F.col("bin") * width).alias("hi"),
        F.coalesce("n_bin", F.lit(0)).cast("long").alias("n_bin"),
        "n",
        "mean_age",
        "sd_age",
    )


def encounter_code_summary(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Diagnoses, principal diagnoses, procedures and first date per encounter and person.

    Both tables carry ``encounterid``, ``patid``, ``enc_type`` and ``providerid``. Repeated records all count.
    """
    keys = ["encounterid", "patid", "enc_type", "providerid"]
    dx = diagnoses.select(*keys, F.lit(1).alias("dx"), (F.col("pdx") == "P").alias("main"), F.col("admit_date").alias("day"))
    px = procedures.select(*keys, F.lit(0).alias("dx"), F.lit(False).alias("main"), F.col("px_date").alias("day"))
    return dx.unionByName(px).groupBy("encounterid", "patid").agg(
        F.min("enc_type").alias("enc_type"),
        F.min("providerid").alias("providerid"),
        F.sum("dx").alias("diagnoses"),
        F.count_if("main").alias("principal"),
        F.sum(1 - F.col("dx")).alias("procedures"),
        F.min("day").alias("first_date"),
    )


def load_throughput(ledger: DataFrame) -> DataFrame:
    """Per upload status: uploads, id and time range, rows loaded, thousand rows per minute."""
    grouped = ledger.groupBy("load_status").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.min("upload_id").alias("first_upload_id"),
        F.max("upload_id").alias("last_upload_id"),
        F.min("load_date").alias("first_load"),
        F.max("end_date").alias("last_end"),
        F.sum("loaded_record").alias("rows_loaded"),
    )
    seconds = F.unix_timestamp("last_end") - F.unix_timestamp("first_load")
    return grouped.withColumn(
        "krows_per_minute", F.round(F.try_divide(F.col("rows_loaded") / 1000.0, seconds / 60.0), 3)
    )


def attachment_losses(fact_sets: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """``fact_set, facts, attached, lost, people_lost``: what is lost when facts are attached to ``known`` people.

    Each set has its person in ``person``, as ``known`` does. Facts are counted by person first, so the lookup moves a
    row for each person of a set, not for each fact. A set without facts shows 0; facts that name nobody are lost.
    """
    counts = None
    for name, facts in fact_sets.items():
        part = facts.groupBy("person").agg(F.count("*").alias("n")).withColumn("fact_set", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    met = counts.join(known.select("person", F.lit(True).alias("found")).distinct(), "person", "left")
    lost = F.col("found").isNull()
    sums = met.groupBy("fact_set").agg(
        F.sum("n").alias("facts"), F.sum(F.when(lost, 0).otherwise(F.col("n"))).alias("attached"),
        F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("lost"), F.count(F.when(lost, F.col("person"))).alias("people_lost"),
    )
    names = known.sparkSession.createDataFrame([(name,) for name in fact_sets], "fact_set string")
    return names.join(sums, "fact_set", "left").na.fill(0)
