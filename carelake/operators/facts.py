"""Wide claims rows to entity-attribute-value facts.

Every builder makes one pass over its table: ``unpivot`` turns each row into candidate facts (one per column
or code slot), and empty cells are filtered out. No union per column, no join, no shuffle: fact building is
a narrow, per-partition map, so it scales with the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.codes import cpt_or_hcpcs, dx_concept, px_concept, scheme_concept
from carelake.functions.dates import as_midnight, year_start
from carelake.functions.keys import medicaid_key
from carelake.operators.encounters import encounter_of

NONE = "@"
NUMERIC_TVAL = "E"
PDX_SUFFIX = "+PDX"
PX_MODIFIER = "PX_SOURCE:CL"
# Strings wider than this are text facts (the value goes to tval_char), narrower ones are codes.
CODE_MAX_WIDTH = 7

FACT_FIELDS = [
    ("present", T.BooleanType()),
    ("slot", T.IntegerType()),
    ("position", T.IntegerType()),
    ("concept_cd", T.StringType()),
    ("modifier_cd", T.StringType()),
    ("valtype_cd", T.StringType()),
    ("tval_char", T.StringType()),
    ("nval_num", T.DoubleType()),
    ("start_date", T.TimestampNTZType()),
    ("end_date", T.TimestampNTZType()),
]


def fact(
    present: Column,
    concept: Column,
    *,
    modifier: Column | str = NONE,
    valtype: str = "@",
    tval: Column | str | None = None,
    nval: Column | None = None,
    start: Column | None = None,
    end: Column | None = None,
    slot: int | None = None,
    position: int = 0,
) -> Column:
    """One candidate fact as a struct with a fixed field list; ``present`` decides whether it is emitted."""
    values = {
        "present": present, "slot": slot, "position": position, "concept_cd": concept, "modifier_cd": modifier,
        "valtype_cd": valtype, "tval_char": tval, "nval_num": nval, "start_date": start, "end_date": end,
    }
    return F.struct(*[_field(name, dtype, values[name]) for name, dtype in FACT_FIELDS])


def _field(name: str, dtype: T.DataType, value: Column | str | int | None) -> Column:
    if isinstance(value, Column):
        return value.cast(dtype).alias(name)
    # Wide tables have hundreds of constant fields: one parsed expression each is quicker than a chain of calls.
    constant = "NULL" if value is None else f"'{value}'" if isinstance(value, str) else value
    return F.expr(f"CAST({constant} AS {dtype.simpleString()}) AS {name}")


def emit(df: DataFrame, carry: list[str | Column], candidates: list[Column]) -> DataFrame:
    """Unpivot candidate facts of each row and keep the present ones; ``carry`` columns ride along.

    An array of all candidates would be built by one generated method, which the JVM doesn't compile for wide tables;
    ``unpivot`` makes them one by one.
    """
    ids = df.select(*carry).columns
    # The first value sets the type of all: every field may be null.
    empty = F.lit(None).cast(T.StructType([T.StructField(name, dtype) for name, dtype in FACT_FIELDS]))
    values = [c.alias(f"__fact_{i}") for i, c in enumerate([empty, *candidates])]
    facts = df.unpivot([F.col(c) if isinstance(c, str) else c for c in carry], values, "__name", "__fact")
    return facts.where("__fact.present").select(*ids, "__fact.*").drop("present")


# ---------------------------------------------------------------------------------------------------------
# Code slots


@dataclass(frozen=True)
class SlotGroup:
    """Aligned numbered columns: ``name`` and its slots as (code column, version column or None, date column)."""

    name: str
    slots: tuple[tuple[str, str | None, str | None], ...]


def numbered(name: str, code: str, version: str | None, n: int, date: str | None = None) -> SlotGroup:
    """Group whose columns follow a ``{n}`` pattern, e.g. ``numbered('DGNS', 'dgns_{n}_cd', 'dgns_vrsn_cd_{n}', 10)``."""
    return SlotGroup(
        name,
        tuple(
            (code.format(n=i), version.format(n=i) if version else None, date.format(n=i) if date else None)
            for i in range(1, n + 1)
        ),
    )


CARRIER_DX_GROUPS = (
    SlotGroup("PRNCPAL_DGNS", (("prncpal_dgns_cd", "prncpal_dgns_vrsn_cd", None),)),
    numbered("ICD_DGNS", "icd_dgns_cd{n}", "icd_dgns_vrsn_cd{n}", 12),
)
STAY_DX_GROUPS = (
    SlotGroup("ADMTG_DGNS", (("admtg_dgns_cd", "admtg_dgns_vrsn_cd", None),)),
    numbered("DGNS", "dgns_{n}_cd", "dgns_vrsn_cd_{n}", 10),
    numbered("DGNS_E", "dgns_e_{n}_cd", "dgns_e_vrsn_cd_{n}", 3),
)
STAY_PX_GROUP = numbered("SRGCL_PRCDR", "srgcl_prcdr_{n}_cd", "srgcl_prcdr_vrsn_cd_{n}", 6, "srgcl_prcdr_prfrm_{n}_dt")


def _opt(df: DataFrame, name: str | None) -> Column:
    return F.col(name) if name and name in df.columns else F.lit(None).cast("string")


def diagnosis_candidates(
    df: DataFrame, groups, start: Column, end: Column, pdx_groups: tuple[str, ...] | None = None
) -> list[Column]:
    """Diagnosis facts of code slots: ``ICD<version>:<code>`` with modifier ``DX:<group>`` (+PDX on slot 1).

    ``pdx_groups`` limits the principal flag to some groups; None flags slot 1 of every group. A slot is
    empty only when its code is null. ``position`` counts slots across all groups from 0.
    """
    out = []
    position = 0
    for g in groups:
        for i, (code, version, _) in enumerate(g.slots, start=1):
            if code not in df.columns:
                position += 1
                continue
            flag = i == 1 and (pdx_groups is None or g.name in pdx_groups)
            out.append(
                fact(
                    F.col(code).isNotNull(),
                    dx_concept(_opt(df, version), F.col(code)),
                    modifier=f"DX:{g.name}{PDX_SUFFIX if flag else ''}",
                    start=start,
                    end=end,
                    slot=i,
                    position=position,
                )
            )
            position += 1
    return out


def procedure_candidates(df: DataFrame, group: SlotGroup, fallback_start: Column) -> list[Column]:
    """Procedure facts of code slots; the date is the slot's, else that of the nearest earlier slot with a date
    (and with or without a code), else ``fallback_start``. Systems 88 and 99 give no fact. No end date."""
    out = []
    for i, (code, version, date) in enumerate(group.slots, start=1):
        if code not in df.columns:
            continue
        system = _opt(df, version) if version else F.lit("HCPCS")
        concept = px_concept(system, F.col(code))
        earlier = [F.col(d) for _, _, d in reversed(group.slots[: i - 1]) if d and d in df.columns]
        own = [F.col(date)] if date and date in df.columns else []
        start = as_midnight(F.coalesce(*own, *earlier, fallback_start))
        out.append(
            fact(
                F.col(code).isNotNull() & concept.isNotNull(),
                concept,
                modifier=PX_MODIFIER,
                start=start,
                slot=i,
                position=i - 1,
            )
        )
    return out


def carrier_diagnosis_facts(claims: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Diagnosis facts of physician claims: principal and numbered slots, dated over the claim.

    Here and in the two functions below, columns named in ``keys`` ride along.
    """
    start = as_midnight(F.col("clm_from_dt"))
    end = as_midnight(F.col("clm_thru_dt"))
    return emit(claims, ["clm_id", "bene_id", *keys], diagnosis_candidates(claims, CARRIER_DX_GROUPS, start, end))


def stay_diagnosis_facts(stays: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Admitting, numbered and external-cause diagnosis facts of hospital stays; PDX on slot 1 of DGNS."""
    start = as_midnight(F.col("admsn_dt"))
    end = as_midnight(F.col("dschrg_dt"))
    carry = ["medpar_id", "bene_id", "ltst_clm_acrtn_dt", *keys]
    return emit(stays, carry, diagnosis_candidates(stays, STAY_DX_GROUPS, start, end, pdx_groups=("DGNS",)))


def stay_procedure_facts(stays: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Surgical procedure facts of hospital stays with filled-in procedure dates."""
    carry = ["medpar_id", "bene_id", "ltst_clm_acrtn_dt", *keys]
    return emit(stays, carry, procedure_candidates(stays, STAY_PX_GROUP, F.col("admsn_dt")))


# ---------------------------------------------------------------------------------------------------------
# Plain columns


@dataclass(frozen=True)
class TableSpec:
    """How one claims table becomes facts.

    ``roles`` are key, date and provider columns that give no facts. ``wide_text`` are string columns wider
    than the code width (text facts). ``codes`` are columns that hold codes even if their type is a number.
    ``schemes`` override the upper-cased column name as concept prefix.
    """

    roles: tuple[str, ...]
    wide_text: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    schemes: dict = field(default_factory=dict)


BENE_SUMMARY_SPEC = TableSpec(roles=("bene_id", "extract_dt"), wide_text=("zip_cd",))


def plain_candidates(
    df: DataFrame, spec: TableSpec, start: Column, end: Column, skip=(), only: frozenset | None = None
) -> list[Column]:
    """One candidate fact per non-role column, classed by type: code, text, number or date.

    With ``only``, columns whose scheme is not listed give no candidate.
    """
    out = []
    for f in df.schema.fields:
        name = f.name
        if name in spec.roles or name in skip:
            continue
        scheme = spec.schemes.get(name, name.upper())
        if only is not None and scheme not in only:
            continue
        c = F.col(name)
        present = c.isNotNull()
        if name in spec.codes and isinstance(f.dataType, T.NumericType):
            # A file may deliver codes as 3.0; the code is 3.
            out.append(fact(present, scheme_concept(scheme, c.cast("long").cast("string")), start=start, end=end))
        elif isinstance(f.dataType, T.StringType):
            if name in spec.wide_text:
                out.append(fact(present, F.lit(f"{scheme}:"), valtype="T", tval=c, start=start, end=end))
            else:
                out.append(fact(present, scheme_concept(scheme, c), start=start, end=end))
        elif isinstance(f.dataType, T.DateType):
            ts = as_midnight(c)
            out.append(fact(present, F.lit(f"{scheme}:"), valtype="D", tval=F.date_format(c, "yyyy-MM-dd"),
                            start=ts, end=ts))
        elif isinstance(f.dataType, T.NumericType):
            out.append(fact(present, F.lit(f"{scheme}:"), valtype="N", tval=NUMERIC_TVAL, nval=c,
                            start=start, end=end))
    return out


def bene_summary_facts(summary: DataFrame, spec: TableSpec = BENE_SUMMARY_SPEC) -> DataFrame:
    """Person-year summary rows to one fact per non-null cell, dated 1 January to the extract date."""
    # Row dates are computed once per row, not once per candidate fact.
    dated = summary.withColumns(
        {"__start": as_midnight(year_start(F.col("bene_enrollmt_ref_yr"))), "__end": as_midnight(F.col("extract_dt"))}
    )
    carry = [F.col("bene_id").alias("bene_id"), F.col("bene_enrollmt_ref_yr").alias("bene_enrollmt_ref_yr")]
    return emit(dated, carry, plain_candidates(summary, spec, F.col("__start"), F.col("__end")))


def medicaid_summary_facts(summary: DataFrame) -> DataFrame:
    """Medicaid person-years to one fact per non-null cell, dated 1 January to the extract date.

    Codes stay codes where a delivery has them as numbers. People without a ``bene_id`` keep their Medicaid id.
    """
    start, end = as_midnight(year_start(F.year("extract_dt"))), as_midnight(F.col("extract_dt"))
    dated = summary.withColumns({"__start": start, "__end": end})
    carry = [F.col(c).alias(c) for c in ("msis_id", "state_cd", "bene_id")]
    return emit(dated, carry, plain_candidates(summary, MEDICAID_SUMMARY_SPEC, F.col("__start"), F.col("__end")))


# Schemes of the claim-line candidates, in candidate order.
LINE_SCHEMES = (
    ("CPT", "HCPCS"), ("ICD9", "ICD10"), ("NDC",), ("HCPCS_1ST_MDFR_CD",), ("LINE_PLACE_OF_SRVC_CD",),
    ("LINE_SRVC_CNT",), ("LINE_NCH_PMT_AMT",),
)


def line_candidates(only: frozenset | None = None) -> list[Column]:
    """Candidate facts of a claim line: procedure, diagnosis, drug, modifier, place of service and amounts.

    With ``only``, candidates whose schemes are not listed are left out (positions stay as they are).
    """
    thru = as_midnight(F.col("clm_thru_dt"))
    px_start = as_midnight(F.coalesce(F.col("line_1st_expns_dt"), F.col("clm_thru_dt")))
    every = [
        fact(F.col("hcpcs_cd").isNotNull(), cpt_or_hcpcs(F.col("hcpcs_cd")), start=px_start, position=0),
        fact(
            F.col("line_icd_dgns_cd").isNotNull(),
            dx_concept(F.col("line_icd_dgns_vrsn_cd"), F.col("line_icd_dgns_cd")),
            modifier=f"DX:LINE_ICD_DGNS{PDX_SUFFIX}",
            start=thru,
            position=1,
        ),
        fact(F.col("line_ndc_cd").isNotNull(), scheme_concept("NDC", F.col("line_ndc_cd")), start=thru, position=2),
        fact(F.col("hcpcs_1st_mdfr_cd").isNotNull(), scheme_concept("HCPCS_1ST_MDFR_CD", F.col("hcpcs_1st_mdfr_cd")),
             start=thru, position=3),
        fact(F.col("line_place_of_srvc_cd").isNotNull(),
             scheme_concept("LINE_PLACE_OF_SRVC_CD", F.col("line_place_of_srvc_cd")), start=thru, position=4),
        fact(F.col("line_srvc_cnt").isNotNull(), F.lit("LINE_SRVC_CNT:"), valtype="N", tval=NUMERIC_TVAL,
             nval=F.col("line_srvc_cnt"), start=thru, position=5),
        fact(F.col("line_nch_pmt_amt").isNotNull(), F.lit("LINE_NCH_PMT_AMT:"), valtype="N",
             tval=NUMERIC_TVAL, nval=F.col("line_nch_pmt_amt"), start=thru, position=6),
    ]
    if only is None:
        return every
    return [c for c, schemes in zip(every, LINE_SCHEMES) if only.intersection(schemes)]


def carrier_line_facts(lines: DataFrame) -> DataFrame:
    """Claim lines to procedure, diagnosis, drug, code and amount facts; provider is the performing NPI."""
    carry = ["clm_id", "line_num", "bene_id", F.coalesce(F.col("prf_physn_npi"), F.lit(NONE)).alias("provider_id")]
    return emit(lines, carry, line_candidates())


def fill_candidates() -> list[Column]:
    """Candidate facts of a prescription fill: the product and the fill number, dated on the service day."""
    day = as_midnight(F.col("srvc_dt"))
    return [
        fact(F.col("prod_srvc_id").isNotNull(), scheme_concept("NDC", F.col("prod_srvc_id")), start=day, end=day),
        fact(F.col("fill_num").isNotNull(), F.lit("FILL_NUM:"), valtype="N", tval=NUMERIC_TVAL,
             nval=F.col("fill_num"), start=day, end=day, position=1),
    ]


def drug_fill_facts(fills: DataFrame) -> DataFrame:
    """Prescription fills to a product fact and a fill-number fact, both carrying quantity and supply."""
    carry = [
        "pde_id",
        "bene_id",
        F.col("qty_dspnsd_num").cast("double").alias("quantity_num"),
        F.col("days_suply_num").cast("double").alias("confidence_num"),
        F.coalesce(F.col("prscrbr_id"), F.lit(NONE)).alias("provider_id"),
    ]
    return emit(fills, carry, fill_candidates())


def lines_with_claim_dates(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Every claim line with its claim header's start date (null when the claim is absent)."""
    return lines.join(claims.select("clm_id", "clm_from_dt"), "clm_id", "left")


# ---------------------------------------------------------------------------------------------------------
# Whole-table fact loads: every table's facts in one common shape, ready for keys and audit columns.


@dataclass(frozen=True)
class LoadSpec:
    """Roles of one claims table in the fact load.

    ``key`` columns identify a source row; ``start``/``end``/``update`` give the fact dates; ``provider``
    the provider column; ``stay`` the column holding the fact's own stay id, if any. ``diagnoses`` and ``procedures``
    are its code slots, ``principal`` the diagnosis groups whose first slot is the principal one (None: all).
    ``quantity`` and ``supply`` ride along with each fact of a prescription.
    """

    key: tuple[str, ...]
    start: str | None
    end: str | None
    update: str | None
    provider: str | None = None
    stay: str | None = None
    roles: tuple[str, ...] = ()
    schemes: dict = field(default_factory=dict)
    wide_text: tuple[str, ...] = ()
    year: str | None = None
    diagnoses: tuple[SlotGroup, ...] = ()
    procedures: SlotGroup | None = None
    principal: tuple[str, ...] | None = None
    quantity: str | None = None
    supply: str | None = None


def _slot_columns(groups) -> tuple[str, ...]:
    cols = []
    for g in groups:
        for code, version, date in g.slots:
            cols += [c for c in (code, version, date) if c]
    return tuple(cols)


_POA = tuple(f"poa_dgns_{n}_ind_cd" for n in range(1, 11))

# The Medicaid person-year summary. Some deliveries have its codes as numbers.
MEDICAID_SUMMARY_SPEC = TableSpec(
    roles=("bene_id", "extract_dt", "msis_id"), codes=("state_cd", "el_sex_cd", "el_race_ethncy_cd")
)

LOAD_SPECS = {
    "bene_summary": LoadSpec(("bene_id", "bene_enrollmt_ref_yr"), None, "extract_dt", None, wide_text=("zip_cd",),
                             year="bene_enrollmt_ref_yr"),
    "medicaid_summary": LoadSpec(("msis_id", "state_cd", "max_yr_dt"), None, "extract_dt", None, year="extract_dt"),
    "inpatient_stays": LoadSpec(
        ("medpar_id", "ltst_clm_acrtn_dt"), "admsn_dt", "dschrg_dt", "ltst_clm_acrtn_dt", "org_npi_num", "medpar_id",
        roles=_POA, schemes={"drg_cd": "MSDRG"}, diagnoses=STAY_DX_GROUPS, procedures=STAY_PX_GROUP, principal=("DGNS",),
    ),
    "carrier_claims": LoadSpec(
        ("clm_id",), "clm_from_dt", "clm_thru_dt", "nch_wkly_proc_dt", diagnoses=CARRIER_DX_GROUPS
    ),
    "carrier_lines": LoadSpec(("clm_id", "line_num"), "clm_thru_dt", "clm_thru_dt", "line_last_expns_dt", "prf_physn_npi"),
    "drug_events": LoadSpec(("pde_id",), "srvc_dt", "srvc_dt", "srvc_dt", "prscrbr_id", quantity="qty_dspnsd_num",
                            supply="days_suply_num"),
    # Sources of other deliveries: outpatient and Medicaid claims, and prescriptions of earlier years. Medicaid
    # claims don't tell the version of a diagnosis.
    "outpatient_base_claims_k": LoadSpec(
        ("clm_id",), "clm_from_dt", "clm_thru_dt", "nch_wkly_proc_dt", "at_physn_npi",
        diagnoses=(CARRIER_DX_GROUPS[0], numbered("ICD_DGNS", "icd_dgns_cd{n}", "icd_dgns_vrsn_cd{n}", 25)),
        procedures=numbered("ICD_PRCDR", "icd_prcdr_cd{n}", "icd_prcdr_vrsn_cd{n}", 25, "prcdr_dt{n}"),
    ),
    "outpatient_revenue_center_k": LoadSpec(
        ("clm_id", "clm_line_num"), "clm_thru_dt", "clm_thru_dt", "rev_cntr_dt", "rndrng_physn_npi",
        procedures=SlotGroup("HCPCS", (("hcpcs_cd", None, None),)),
    ),
    "maxdata_ip": LoadSpec(
        ("msis_id", "srvc_bgn_dt"), "srvc_bgn_dt", "srvc_end_dt", "srvc_end_dt", "npi", schemes={"drg_rel_group": "DRG"},
        diagnoses=(numbered("DIAG", "diag_cd_{n}", None, 10),),
        procedures=numbered("PRCDR", "prcdr_cd_{n}", "prcdr_cd_sys_{n}", 6),
    ),
    "maxdata_ot": LoadSpec(
        ("msis_id", "srvc_bgn_dt"), "srvc_bgn_dt", "srvc_end_dt", "srvc_end_dt", "npi",
        diagnoses=(numbered("DIAG", "diag_cd_{n}", None, 2),),
        procedures=SlotGroup("PRCDR", (("prcdr_cd", "prcdr_cd_sys", None),)),
    ),
    "maxdata_rx": LoadSpec(
        ("msis_id", "prscrptn_fill_dt"), "prscrptn_fill_dt", "prscrptn_fill_dt", "prscrptn_fill_dt", "npi",
        quantity="qty_srvc_units", supply="days_supply",
    ),
    "pde_saf": LoadSpec(
        ("pde_id",), "srvc_dt", "srvc_dt", "srvc_dt", "prscrbr_id", schemes={"prod_srvc_id": "NDC"},
        quantity="qty_dspnsd_num", supply="days_suply_num",
    ),
}

LOAD_COLUMNS = [
    "source_table", "bene_id", "stay_id", "src_ix", "position", "provider_id", "concept_cd", "modifier_cd",
    "valtype_cd", "tval_char", "nval_num", "quantity_num", "confidence_num", "start_date", "end_date", "update_date",
]


def source_row_index(df: DataFrame, key: tuple[str, ...]) -> Column:
    """Stable 48-bit index of a source row from its declared key (no shuffle, no numbering pass)."""
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("long")


def scan_claims(
    df: DataFrame, first: str | None = None, last: str | None = None, extract_year: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of a claims table for an inclusive person-id range, optionally of one extract year.

    ``columns`` limits the scan to the columns a load reads (role columns are always kept). The filters
    are plain comparisons, so they reach the Parquet scan as pushed filters.
    """
    cond = F.col("bene_id").isNotNull()
    if first is not None:
        cond = cond & (F.col("bene_id") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("bene_id") <= F.lit(last))
    if extract_year is not None:
        cond = cond & F.col("extract_dt").between(F.lit(f"{extract_year}-01-01").cast("date"),
                                                  F.lit(f"{extract_year}-12-31").cast("date"))
    out = df.where(cond)
    if columns is not None:
        keep = ["bene_id", "extract_dt", *[c for c in columns if c not in ("bene_id", "extract_dt")]]
        out = out.select(*[c for c in keep if c in df.columns])
    return out


def _row_start(spec: LoadSpec) -> Column:
    if spec.year:
        year = F.year(spec.year) if spec.year.endswith("_dt") else F.col(spec.year)
        return as_midnight(year_start(year))
    return as_midnight(F.col(spec.start)) if spec.start else F.lit(None).cast("timestamp_ntz")


def _with_person(name: str, df: DataFrame) -> DataFrame:
    """People known to Medicaid alone get their Medicaid key as ``bene_id``."""
    return df.withColumn("bene_id", F.coalesce("bene_id", medicaid_key())) if name == "medicaid_summary" else df


def _keyed_rows(name: str, df: DataFrame, people: DataFrame, numbers: DataFrame, keep_unmapped: bool = False) -> DataFrame:
    """Source rows with the columns of ``people``, their day (``__day``) and its encounter (``__encounter``).

    ``people`` are the person keys of :func:`carelake.operators.encounters.person_keys`. Rows of unmapped people drop,
    or keep a null ``patient_num`` with ``keep_unmapped``.
    """
    spec = LOAD_SPECS[name]
    rows = _with_person(name, df).join(people, "bene_id", "left" if keep_unmapped else "inner")
    own = F.lit(None).cast("long")
    if spec.stay:
        stays = numbers.select(F.col("medpar_id").alias(spec.stay), F.col("encounter_num").alias("__stay"))
        rows, own = rows.join(stays, spec.stay, "left"), F.col("__stay")
    rows = rows.withColumn("__day", F.to_date(_row_start(spec)))
    return rows.withColumn("__encounter", F.coalesce(own, encounter_of(F.col("__day")))).drop("__stay")


def in_files(rows: DataFrame, name: str, files: int, ranges: int = 1, range_number: Column | None = None) -> DataFrame:
    """Rows of a claims table, each in the partition of its file: ``files`` for each of ``ranges`` person-id ranges."""
    share = F.pmod(F.xxhash64("bene_id", *LOAD_SPECS[name].key), F.lit(files))
    first = (range_number - 1) * files if range_number is not None else F.lit(0)
    return rows.repartitionById(files * ranges, (first + share).cast("int"))


def encounter_records(name: str, df: DataFrame, people: DataFrame, numbers: DataFrame) -> DataFrame:
    """``encounter_num, patient_num, start_date, end_date`` of each source row that belongs to an encounter."""
    return _keyed_rows(name, df, people, numbers).where(F.col("__encounter").isNotNull()).select(
        F.col("__encounter").alias("encounter_num"), "patient_num", _row_start(LOAD_SPECS[name]).alias("start_date"),
        as_midnight(F.col(LOAD_SPECS[name].end)).alias("end_date"),
    )


def keyed_facts(
    name: str, df: DataFrame, people: DataFrame, numbers: DataFrame, schemes: frozenset | None = None, keep_unmapped: bool = False,
    place: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The facts of :func:`table_facts` with ``encounter_num``, ``instance_num`` and the columns of ``people``.

    Source rows are keyed before they become facts (see :func:`_keyed_rows`), so one row moves where its dozens of
    facts would. A stay's facts take the stay's number in ``numbers``; others take the encounter of their day, which is
    that of the row for nearly all. ``place`` may deal the keyed rows over partitions; their facts stay there.
    """
    keys = [c for c in people.columns if c != "bene_id"]
    rows = _keyed_rows(name, df, people, numbers, keep_unmapped)
    rows = place(rows) if place else rows
    facts = table_facts(name, rows, schemes, keys=(*keys, "__day", "__encounter"))
    day = F.to_date("start_date")
    same = F.col("stay_id").isNotNull() | (day == F.col("__day"))
    encounter = F.when(same, F.col("__encounter")).otherwise(encounter_of(day))
    instance = F.col("src_ix") * 1000 + F.col("position")
    return facts.withColumns({"encounter_num": encounter, "instance_num": instance}).drop("__day", "__encounter", "stay_days")


def table_facts(name: str, df: DataFrame, schemes: frozenset | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """All facts of one claims table in the common load shape (see :data:`LOAD_COLUMNS`), in one pass.

    ``schemes`` limits the facts to those concept schemes (e.g. the codes that set visit fields), so the
    unpivot emits only facts that will be used; code slots are kept only when all schemes are. Facts of people
    known to Medicaid alone carry their Medicaid key as ``bene_id``. Columns named in ``keys`` ride along.
    """
    spec = LOAD_SPECS[name]
    df = _with_person(name, df)
    # Row dates are computed once per row, not once per candidate fact.
    row_start = _row_start(spec)
    row_end = as_midnight(F.col(spec.end)) if spec.end else F.lit(None).cast("timestamp_ntz")
    src_df = df.withColumns({"__src": source_row_index(df, spec.key), "__start": row_start, "__end": row_end})
    end = F.col("__end") if spec.end else None
    if name in ("bene_summary", "medicaid_summary"):
        start = F.col("__start")
        summary_spec = BENE_SUMMARY_SPEC if name == "bene_summary" else MEDICAID_SUMMARY_SPEC
        candidates = plain_candidates(df, summary_spec, start, end, keys, only=schemes)
    elif name == "carrier_lines":
        candidates = line_candidates(schemes)
    elif name == "drug_events":
        candidates = fill_candidates() if schemes is None or "NDC" in schemes or "FILL_NUM" in schemes else []
    else:
        start = F.col("__start")
        slots = _slot_columns((*spec.diagnoses, *([spec.procedures] if spec.procedures else [])))
        roles = {*spec.key, spec.start, spec.end, spec.update, spec.provider, spec.quantity, spec.supply, "bene_id",
                 "extract_dt", *spec.roles, *slots}
        plain_spec = TableSpec(roles=tuple(r for r in roles if r), wide_text=spec.wide_text, schemes=spec.schemes)
        candidates = plain_candidates(df, plain_spec, start, end, keys, only=schemes)
        if schemes is None:
            candidates += diagnosis_candidates(df, spec.diagnoses, start, end, spec.principal)
        if schemes is None and spec.procedures:
            candidates += procedure_candidates(df, spec.procedures, F.col(spec.start))
    if not candidates:
        # Keeps the fact columns while emitting nothing.
        candidates = [fact(F.lit(False), F.lit(None).cast("string"))]
    carry = [
        "bene_id",
        "__src",
        (F.coalesce(F.col(spec.provider), F.lit(NONE)) if spec.provider else F.lit(NONE)).alias("provider_id"),
        (as_midnight(F.col(spec.update)) if spec.update else F.lit(None).cast("timestamp_ntz")).alias("update_date"),
        (F.col(spec.stay) if spec.stay else F.lit(None).cast("string")).alias("stay_id"),
    ]
    if spec.quantity:
        carry += [F.col(spec.quantity).cast("double").alias("quantity_num"),
                  F.col(spec.supply).cast("double").alias("confidence_num")]
    return _conform(emit(src_df, [*carry, *keys], candidates), name, keys)


def is_coded() -> Column:
    """Whether a fact is a diagnosis, a procedure, a diagnosis-related group or a drug."""
    modifier, concept = F.col("modifier_cd"), F.col("concept_cd")
    return modifier.startswith("DX:") | (modifier == PX_MODIFIER) | concept.startswith("DRG:") | concept.startswith("NDC:")


def _conform(facts: DataFrame, name: str, keys: tuple[str, ...] = ()) -> DataFrame:
    cols = {
        "source_table": F.lit(name),
        "bene_id": F.col("bene_id"),
        "stay_id": F.col("stay_id"),
        "src_ix": F.col("__src"),
        "position": F.col("position"),
        "provider_id": F.col("provider_id"),
        "concept_cd": F.col("concept_cd"),
        "modifier_cd": F.col("modifier_cd"),
        "valtype_cd": F.col("valtype_cd"),
        "tval_char": F.col("tval_char"),
        "nval_num": F.col("nval_num"),
        "quantity_num": F.col("quantity_num") if "quantity_num" in facts.columns else F.lit(None).cast("double"),
        "confidence_num": F.col("confidence_num") if "confidence_num" in facts.columns else F.lit(None).cast("double"),
        "start_date": F.col("start_date"),
        "end_date": F.col("end_date"),
        "update_date": F.col("update_date"),
    }
    return facts.select(*[cols[c].alias(c) for c in LOAD_COLUMNS], *keys)
