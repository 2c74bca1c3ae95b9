"""De-identification: date spans, birth-date shifts, pseudonym maps, table rewrites and age audits.

Identity of a person is ``bene_id`` when present, otherwise the Medicaid pair ``(msis_id, state_cd)``.
Pseudonym numbers are dense and assigned in the order of a keyed hash, so they do not reveal the order of
real ids; day shifts are a keyed hash of the id, so they are stable across runs with the same secret.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import add_months_keep_end, months_between_exact
from carelake.functions.keys import day_shift, medicaid_key, order_key
from carelake.functions.numbering import dense_number

MAX_AGE = 89
# A person's data may span at most MAX_AGE years, in months.
MAX_SPAN_MONTHS = 12 * MAX_AGE
PERSON_KEYS = ["bene_id", "msis_id", "state_cd"]
# Birth-date masking: by the month shift, or by a map birth date whose year 1900 marks a masked birth.
BIRTH_MONTHS = "months"
BIRTH_SENTINEL = "sentinel"
SENTINEL_YEAR = 1900

# Column-name rules of the rewrite, first match wins.
BIRTH_DATE_COLUMNS = ("BENE_BIRTH_DT", "EL_DOB", "DOB_DT")
UNSHIFTED_DATE_COLUMNS = ("EXTRACT_DT",)
ID_COLUMNS = ("BENE_ID", "MSIS_ID")
GEOGRAPHY_MARKERS = ("COUNTY", "CNTY", "ZIP")
GEOGRAPHY_EXCEPTION = "PRVDR"
YEAR_END_AGE_COLUMNS = ("AGE_AT_END_REF_YR", "BENE_AGE_AT_END_REF_YR")
ADMISSION_AGE_COLUMNS = ("BENE_AGE_CNT",)


def _date_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]


def _named_keys(df: DataFrame) -> list[Column]:
    """The person's ids; null where a table lacks them. Medicaid ids count only together with their state."""
    medicaid = "msis_id" in df.columns and "state_cd" in df.columns
    known = {"bene_id": "bene_id" in df.columns, "msis_id": medicaid, "state_cd": medicaid}
    return [(F.col(c) if there else F.lit(None).cast("string")).alias(c) for c, there in known.items()]


def date_events(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per non-null date cell of every table: ``table_name, bene_id, msis_id, state_cd, col_date, dt``.

    Medicaid keys come only from tables that carry both ``msis_id`` and ``state_cd``.
    """
    parts = []
    for name, df in tables.items():
        dates = _date_columns(df)
        if not dates:
            continue
        cells = F.array(*[F.struct(F.lit(c.lower()).alias("col_date"), F.col(c).alias("dt")) for c in dates])
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                *_named_keys(df),
                F.inline(cells),
            ).where(F.col("dt").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def person_keys(df: DataFrame) -> DataFrame:
    """Person identity columns: Medicaid keys are nulled on rows that have a ``bene_id``."""
    has_bene = F.col("bene_id").isNotNull()
    return df.withColumns(
        {
            "msis_id": F.when(has_bene, F.lit(None).cast("string")).otherwise(F.col("msis_id")),
            "state_cd": F.when(has_bene, F.lit(None).cast("string")).otherwise(F.col("state_cd")),
        }
    ).where(has_bene | (F.col("msis_id").isNotNull() & F.col("state_cd").isNotNull()))


def person_date_spans(tables: dict[str, DataFrame]) -> DataFrame:
    """Earliest and latest date per person: ``bene_id, msis_id, state_cd, min_dt, max_dt``.

    Each row's dates are reduced to its own span first, so no row is made for a single date.
    """
    spans = None
    for df in tables.values():
        if not _date_columns(df):
            continue
        dates = F.array(*_date_columns(df))
        row = df.select(*_named_keys(df), F.array_min(dates).alias("min_dt"), F.array_max(dates).alias("max_dt"))
        row = row.where(F.col("min_dt").isNotNull())
        spans = row if spans is None else spans.unionByName(row)
    return person_keys(spans).groupBy(*PERSON_KEYS).agg(F.min("min_dt").alias("min_dt"), F.max("max_dt").alias("max_dt"))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def widen_spans(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Extend current spans with spans of earlier deliveries; people seen only earlier are not emitted."""
    c = current.alias("c")
    p = prior.select(*PERSON_KEYS, F.col("min_dt").alias("p_min"), F.col("max_dt").alias("p_max")).alias("p")
    joined = c.join(p, _null_safe_on(c, p, PERSON_KEYS), "left")
    return joined.select(
        *[F.col(f"c.{k}").alias(k) for k in PERSON_KEYS],
        F.when(F.col("p_min").isNull(), F.col("c.min_dt")).otherwise(F.least("c.min_dt", "p_min")).alias("min_dt"),
        F.when(F.col("p_max").isNull(), F.col("c.max_dt")).otherwise(F.greatest("c.max_dt", "p_max")).alias("max_dt"),
    )


def dob_shift(spans: DataFrame, max_span_months: int = MAX_SPAN_MONTHS) -> DataFrame:
    """Birth-date month shift per person: ``ceil(months between max and min) - limit`` when positive, else null."""
    m = F.ceil(months_between_exact(F.col("max_dt"), F.col("min_dt")))
    shift = m - max_span_months
    return spans.select(
        *PERSON_KEYS, F.when(shift > 0, shift).otherwise(F.lit(None)).cast("int").alias("dob_shift_months")
    )


def person_universe(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null ``bene_id`` over all tables."""
    ids = None
    for df in tables.values():
        if "bene_id" not in df.columns:
            continue
        part = df.select("bene_id").where(F.col("bene_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def _max_or_zero(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def assign_pseudonyms(
    ids: DataFrame, secret: str, dob_shifts: DataFrame | None = None, prior: DataFrame | None = None
) -> DataFrame:
    """Pseudonym map ``bene_id, bene_id_deid, date_shift_days, dob_shift_months``.

    Returning people (in ``prior``) keep their row exactly. New people are numbered densely above the prior
    maximum in keyed-hash order and get a keyed day shift in [-364, 0] and their birth-date month shift.
    """
    if not secret:
        raise ValueError("a secret key is required to assign pseudonyms")
    ids = ids.select("bene_id").where(F.col("bene_id").isNotNull()).distinct()
    start = 1
    returning = None
    if prior is not None:
        prior = prior.select("bene_id", "bene_id_deid", "date_shift_days", "dob_shift_months")
        returning = prior.join(ids, "bene_id", "left_semi")
        ids = ids.join(prior.select("bene_id"), "bene_id", "left_anti")
        start = _max_or_zero(prior, "bene_id_deid") + 1
    new = dense_number(ids.withColumn("__order", order_key(secret, "bene_id")), ["__order", "bene_id"], "bene_id_deid", start)
    new = new.withColumn("date_shift_days", day_shift(secret, "bene_id")).drop("__order")
    if dob_shifts is not None:
        bene_shifts = dob_shifts.where(F.col("bene_id").isNotNull()).select("bene_id", "dob_shift_months")
        new = new.join(bene_shifts, "bene_id", "left")
    else:
        new = new.withColumn("dob_shift_months", F.lit(None).cast("int"))
    new = new.select("bene_id", "bene_id_deid", "date_shift_days", "dob_shift_months")
    return new if returning is None else returning.unionByName(new)


def check_medicaid_identity(medicaid: DataFrame) -> None:
    """Fail when one ``(msis_id, state_cd)`` carries two different non-null ``bene_id``."""
    clashes = (
        medicaid.where(F.col("bene_id").isNotNull())
        .groupBy("msis_id", "state_cd")
        .agg(F.count_distinct("bene_id").alias("n"))
        .where("n > 1")
        .limit(1)
        .count()
    )
    if clashes:
        raise ValueError("a Medicaid person (msis_id, state_cd) carries two different bene_id")


def medicaid_persons(
    medicaid: DataFrame, secret: str, dob_shifts: DataFrame | None = None, prior: DataFrame | None = None
) -> DataFrame:
    """Medicaid map ``bene_id, msis_id, state_cd, msis_id_deid, date_shift_days, dob_shift_months``.

    One pseudonym per ``msis_id`` whatever the state, so ids that collide across states share it. People
    without ``bene_id`` get a keyed day shift and their own birth shift; linked people use the bene's.
    """
    if not secret:
        raise ValueError("a secret key is required to assign pseudonyms")
    persons = medicaid.select(*PERSON_KEYS).where(F.col("msis_id").isNotNull()).distinct()
    check_medicaid_identity(persons)
    msis_map = medicaid_id_map(persons, secret, prior)
    out = persons.join(msis_map, "msis_id")
    unlinked = F.col("bene_id").isNull()
    out = out.withColumn(
        "date_shift_days", F.when(unlinked, day_shift(secret, "msis_id", "state_cd")).cast("int")
    )
    if prior is not None:
        prior_shift = prior.where(F.col("bene_id").isNull()).select(
            "msis_id", "state_cd", F.col("date_shift_days").alias("__prior_shift")
        )
        out = out.join(prior_shift, ["msis_id", "state_cd"], "left").withColumn(
            "date_shift_days",
            F.when(unlinked, F.coalesce("__prior_shift", "date_shift_days")),
        ).drop("__prior_shift")
    if dob_shifts is not None:
        m_shift = dob_shifts.where(F.col("bene_id").isNull()).select(
            "msis_id", "state_cd", F.col("dob_shift_months").alias("__dob")
        )
        out = out.join(m_shift, ["msis_id", "state_cd"], "left").withColumn(
            "dob_shift_months", F.when(unlinked, F.col("__dob")).cast("int")
        ).drop("__dob")
    else:
        out = out.withColumn("dob_shift_months", F.lit(None).cast("int"))
    return out.select(*PERSON_KEYS, "msis_id_deid", "date_shift_days", "dob_shift_months")


def medicaid_id_map(persons: DataFrame, secret: str, prior: DataFrame | None = None) -> DataFrame:
    """``msis_id -> msis_id_deid``: one number per Medicaid id, prior numbers reused."""
    ids = persons.select("msis_id").where(F.col("msis_id").isNotNull()).distinct()
    start = 1
    kept = None
    if prior is not None:
        prior_ids = prior.select("msis_id", "msis_id_deid").distinct()
        kept = prior_ids.join(ids, "msis_id", "left_semi")
        ids = ids.join(prior_ids.select("msis_id"), "msis_id", "left_anti")
        start = _max_or_zero(prior_ids, "msis_id_deid") + 1
    new = dense_number(ids.withColumn("__order", order_key(secret, "msis_id")), ["__order", "msis_id"], "msis_id_deid", start)
    new = new.select("msis_id", "msis_id_deid")
    return new if kept is None else kept.unionByName(new)


BENE_SOURCE = "(BENE_ID)"
MEDICAID_SOURCE = "(MSIS_ID, STATE_CD)"


def patient_mapping(
    bene_map: DataFrame, medicaid_map: DataFrame, source_cd: str = "CMS", project_id: str = "CMS"
) -> DataFrame:
    """Source person id -> warehouse ``patient_num``.

    Bene rows use the pseudonym as both id and number. Medicaid rows use pseudonym + state; linked people
    share the bene's number and the others are numbered above every bene pseudonym.
    """
    benes = bene_map.select(
        F.col("bene_id_deid").cast("string").alias("patient_ide"),
        F.lit(source_cd + BENE_SOURCE).alias("patient_ide_source"),
        F.col("bene_id_deid").cast("long").alias("patient_num"),
    )
    people = (
        medicaid_map.groupBy("msis_id_deid", "state_cd")
        .agg(F.max("bene_id").alias("bene_id"))
        .join(bene_map.select("bene_id", F.col("bene_id_deid").alias("__linked")), "bene_id", "left")
    )
    linked = people.where(F.col("__linked").isNotNull())
    unlinked = people.where(F.col("__linked").isNull())
    top = _max_or_zero(bene_map, "bene_id_deid")
    unlinked = dense_number(unlinked, ["msis_id_deid", "state_cd"], "__new", top + 1)
    medicaid_rows = linked.select("msis_id_deid", "state_cd", F.col("__linked").alias("patient_num")).unionByName(
        unlinked.select("msis_id_deid", "state_cd", F.col("__new").alias("patient_num"))
    )
    medicaid_rows = medicaid_rows.select(
        F.concat(F.col("msis_id_deid").cast("string"), F.col("state_cd")).alias("patient_ide"),
        F.lit(source_cd + MEDICAID_SOURCE).alias("patient_ide_source"),
        F.col("patient_num").cast("long"),
    )
    return benes.unionByName(medicaid_rows).select(
        "*", F.lit("A").alias("patient_ide_status"), F.lit(project_id).alias("project_id")
    )


def person_numbers(bene_map: DataFrame, medicaid_map: DataFrame) -> DataFrame:
    """``bene_id, patient_num`` of everyone in the patient mapping, with :func:`medicaid_key` for a missing ``bene_id``."""
    mapping = patient_mapping(bene_map, medicaid_map, source_cd="")
    numbers = mapping.where(F.col("patient_ide_source") == MEDICAID_SOURCE).select("patient_ide", "patient_num")
    unnamed = medicaid_map.where(F.col("bene_id").isNull()).select(
        medicaid_key().alias("bene_id"), F.concat(F.col("msis_id_deid").cast("string"), "state_cd").alias("patient_ide")
    )
    benes = bene_map.select("bene_id", F.col("bene_id_deid").cast("long").alias("patient_num"))
    return benes.unionByName(unnamed.join(numbers, "patient_ide").select("bene_id", "patient_num"))


def released_person_numbers(bene_map: DataFrame, medicaid_map: DataFrame) -> DataFrame:
    """:func:`person_numbers` by the pseudonyms that stand for the ids in released tables."""
    benes = bene_map.select("bene_id", F.col("bene_id_deid").cast("string").alias("__bene"))
    medicaid = medicaid_map.join(benes, "bene_id", "left").withColumns(
        {"bene_id": F.col("__bene"), "msis_id": F.col("msis_id_deid").cast("string")}
    )
    return person_numbers(bene_map.withColumn("bene_id", F.col("bene_id_deid").cast("string")), medicaid.drop("__bene"))


def person_shifts(bene_map: DataFrame, medicaid_map: DataFrame) -> DataFrame:
    """:func:`person_numbers` with each person's own shifts; a person of both maps has those of the bene map."""
    shifts = ["date_shift_days", "dob_shift_months"]
    people = person_numbers(bene_map, medicaid_map)
    benes = bene_map.select(F.col("bene_id_deid").cast("long").alias("patient_num"), *shifts)
    unnamed = medicaid_map.where(F.col("bene_id").isNull()).select(medicaid_key().alias("bene_id"), *shifts)
    others = people.join(unnamed, "bene_id").join(benes, "patient_num", "left_anti").select("patient_num", *shifts)
    return people.join(benes.unionByName(others), "patient_num", "left")


def shift_summary(df: DataFrame, people: DataFrame, birth: str, death: str) -> DataFrame:
    """A summary whose ``bene_id`` is the ``patient_num`` and whose birth and death are moved by the person's shifts."""
    if "msis_id" in df.columns:
        df = df.withColumn("bene_id", F.coalesce("bene_id", medicaid_key()))
    days = F.date_add(birth, F.col("date_shift_days"))
    months = F.col("dob_shift_months")
    return df.join(people, "bene_id").withColumns({
        "bene_id": F.col("patient_num"),
        birth: F.when(months.isNotNull(), add_months_keep_end(F.col(birth), months)).otherwise(days),
        death: F.date_add(death, F.col("date_shift_days")),
    }).drop(*[c for c in people.columns if c != "bene_id"])


@dataclass(frozen=True)
class Decision:
    column: str
    rule: str


def deid_decisions(df: DataFrame) -> list[Decision]:
    """Per-column rewrite decision, for review: shift, birth, pseudonym, drop_geo, age_year_end, age_admit, keep."""
    out = []
    for f in df.schema.fields:
        name = f.name.upper()
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)) and name not in UNSHIFTED_DATE_COLUMNS:
            rule = "birth" if name in BIRTH_DATE_COLUMNS else "shift"
        elif name in ID_COLUMNS:
            rule = "pseudonym"
        elif any(m in name for m in GEOGRAPHY_MARKERS) and GEOGRAPHY_EXCEPTION not in name:
            rule = "drop_geo"
        elif name in YEAR_END_AGE_COLUMNS:
            rule = "age_year_end"
        elif name in ADMISSION_AGE_COLUMNS:
            rule = "age_admit"
        else:
            rule = "keep"
        out.append(Decision(f.name, rule))
    return out


def decisions_frame(spark, decisions: list[Decision]) -> DataFrame:
    return spark.createDataFrame([(d.column, d.rule) for d in decisions], "column_name string, rule string")


def _shift_date(c: Column, days: Column, dtype) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_add(c, days)
    return c + F.make_dt_interval(days)


def deidentify(
    df: DataFrame,
    bene_map: DataFrame,
    medicaid_map: DataFrame | None = None,
    admit_col: str = "admsn_dt",
    max_age: int = MAX_AGE,
    birth_mode: str = BIRTH_MONTHS,
) -> tuple[DataFrame, list[Decision]]:
    """Rewrite any claims table by column-name rules; returns the released table and the decision list.

    Tables with ``msis_id`` and ``state_cd`` are Medicaid tables: they left-join the bene map, inner-join
    the Medicaid map and prefer the bene's shifts. Other tables inner-join the bene map, dropping unmapped
    rows.

    Birth dates follow ``birth_mode``: ``months`` moves them by the person's birth-date month shift when
    there is one (instead of the day shift); ``sentinel`` takes the bene map's own ``birth_date`` when its
    year is 1900, which also caps the year-end age. Otherwise a birth date moves by the day shift.

    Dates of a person without a day shift become null: a real date is never released.
    """
    if birth_mode not in (BIRTH_MONTHS, BIRTH_SENTINEL):
        raise ValueError(f"unknown birth mode {birth_mode}")
    decisions = deid_decisions(df)
    medicaid = medicaid_map is not None and "msis_id" in df.columns and "state_cd" in df.columns
    bm = bene_map.select(
        F.col("bene_id").alias("__bene_id"),
        F.col("bene_id_deid").alias("__bene_deid"),
        F.col("date_shift_days").alias("__b_shift"),
        F.col("dob_shift_months").alias("__b_dob"),
        (F.col("birth_date") if birth_mode == BIRTH_SENTINEL else F.lit(None).cast("date")).alias("__b_birth"),
    )
    if medicaid:
        mm = medicaid_map.select(
            F.col("bene_id").alias("__m_bene"),
            F.col("msis_id").alias("__m_msis"),
            F.col("state_cd").alias("__m_state"),
            F.col("msis_id_deid").alias("__msis_deid"),
            F.col("date_shift_days").alias("__m_shift"),
            F.col("dob_shift_months").alias("__m_dob"),
        )
        joined = df.join(
            mm,
            (df["msis_id"] == mm["__m_msis"]) & (df["state_cd"] == mm["__m_state"]) & df["bene_id"].eqNullSafe(mm["__m_bene"]),
        ).join(bm, F.col("bene_id") == F.col("__bene_id"), "left")
        shift = F.coalesce(F.col("__b_shift"), F.col("__m_shift"))
        dob = F.when(F.col("__bene_id").isNotNull(), F.col("__b_dob")).otherwise(F.col("__m_dob"))
    else:
        joined = df.join(bm, F.col("bene_id") == F.col("__bene_id"))
        shift = F.col("__b_shift")
        dob = F.col("__b_dob")
    sentinel = F.coalesce(F.year(F.col("__b_birth")) == SENTINEL_YEAR, F.lit(False))
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for d in decisions:
        c = F.col(d.column)
        if d.rule == "shift":
            e = _shift_date(c, shift, dtypes[d.column])
        elif d.rule == "birth" and birth_mode == BIRTH_SENTINEL:
            e = F.when(sentinel, F.col("__b_birth")).otherwise(_shift_date(c, shift, dtypes[d.column]))
        elif d.rule == "birth":
            e = F.when(dob.isNotNull(), add_months_keep_end(c, dob)).otherwise(_shift_date(c, shift, dtypes[d.column]))
        elif d.rule == "pseudonym":
            e = (F.col("__bene_deid") if d.column.upper() == "BENE_ID" else F.col("__msis_deid")).cast("string")
        elif d.rule == "drop_geo":
            e = F.lit(None).cast(dtypes[d.column])
        elif d.rule == "age_year_end":
            e = F.when((c > max_age) | (c.isNotNull() & sentinel), F.lit(max_age)).otherwise(c)
        elif d.rule == "age_admit" and admit_col in df.columns and "extract_dt" in df.columns:
            years = F.round(months_between_exact(F.col("extract_dt"), F.col(admit_col)) / 12)
            e = F.when(c + years > max_age, F.lit(max_age)).otherwise(c)
        else:
            e = c
        exprs.append(e.cast(dtypes[d.column]).alias(d.column))
    return joined.select(*exprs), decisions


def audit_reported_ages(tables: dict[str, DataFrame], max_age: int = MAX_AGE) -> DataFrame:
    """Rows whose reported age column exceeds the limit, counted over all tables (must be zero)."""
    total = None
    for df in tables.values():
        cols = [c for c in df.columns if c.upper() in YEAR_END_AGE_COLUMNS + ADMISSION_AGE_COLUMNS]
        if not cols:
            continue
        over = F.lit(False)
        for c in cols:
            over = over | F.coalesce(F.col(c) > max_age, F.lit(False))
        part = df.select(F.count_if(over).alias("violations"))
        total = part if total is None else total.unionByName(part)
    return total.agg(F.sum("violations").cast("long").alias("violations"))


def audit_apparent_ages(summary: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Rows more than ``max_age`` whole years from birth to death, or to the extract date (must be none)."""
    years = F.floor(
        months_between_exact(F.coalesce(F.col("bene_death_dt"), F.col("extract_dt")), F.col("bene_birth_dt")) / 12
    )
    return summary.select(F.count_if(F.coalesce(years > max_age, F.lit(False))).cast("long").alias("violations"))


def age_audit(released: dict[str, DataFrame], summary_name: str = "bene_summary") -> DataFrame:
    """Audit rows ``check_name, violations, ok`` for a released delivery."""
    reported = audit_reported_ages(released).select(F.lit("reported_age").alias("check_name"), "violations")
    apparent = audit_apparent_ages(released[summary_name]).select(F.lit("apparent_age").alias("check_name"), "violations")
    return reported.unionByName(apparent).withColumn("ok", F.col("violations") == 0)
