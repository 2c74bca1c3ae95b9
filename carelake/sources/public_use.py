"""Public-use synthetic claims files presented as the summary, carrier, line and stay tables the loads read.

Public-use files carry dates as ``yyyymmdd`` text, ICD-9 codes without versions, no claim types and a
claim id plus segment for stays. Each adapter is one ``select``; the claim type of a stay is picked by a
hash of its claim id, so the choice is stable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stay claim types chosen by hash of the claim id, in hash-bucket order.
STAY_CLAIM_TYPES = ("60", "61", "20", "30")
# Place of service given to every adapted claim line: office.
OFFICE = "11"
SUMMARY_DIAGNOSIS_SLOTS = 8


def _date(c: str) -> Column:
    return F.try_to_date(F.col(c), "yyyyMMdd")


def _with_version(code: Column) -> Column:
    return F.when(code.isNotNull(), F.lit("9"))


def adapt_summary(summary: DataFrame, ref_year: int | Column) -> DataFrame:
    """Person summaries: ids, parsed dates, sex, race and year-end age.

    ``ref_year`` is the year of the file, or a column with each row's year where files of several years are read.
    """
    ref_year = F.lit(ref_year).cast("int")
    year_end = F.make_date(ref_year, F.lit(12), F.lit(31))
    birth = _date("bene_birth_dt")
    return summary.select(
        F.col("desynpuf_id").alias("bene_id"),
        ref_year.alias("bene_enrollmt_ref_yr"),
        birth.alias("bene_birth_dt"),
        _date("bene_death_dt").alias("bene_death_dt"),
        F.col("bene_sex_ident_cd").alias("sex_ident_cd"),
        F.col("bene_race_cd"),
        F.floor(F.datediff(year_end, birth) / 365.25).cast("int").alias("age_at_end_ref_yr"),
        year_end.alias("extract_dt"),
    )


def adapt_carrier(claims: DataFrame, processed: dt.date, extract: dt.date | Column) -> DataFrame:
    """Physician claims: parsed dates, diagnosis slots with version ``9`` beside each non-null code."""
    slots = []
    for n in range(1, 13):
        source = f"icd9_dgns_cd_{n}"
        code = F.col(source) if source in claims.columns else F.lit(None).cast("string")
        slots += [code.alias(f"icd_dgns_cd{n}"), _with_version(code).alias(f"icd_dgns_vrsn_cd{n}")]
    return claims.select(
        F.col("desynpuf_id").alias("bene_id"),
        F.col("clm_id").cast("long").alias("clm_id"),
        _date("clm_from_dt").alias("clm_from_dt"),
        _date("clm_thru_dt").alias("clm_thru_dt"),
        F.lit(processed).alias("nch_wkly_proc_dt"),
        *slots,
        F.lit(extract).alias("extract_dt"),
    )


def adapt_lines(claims: DataFrame, extract: dt.date | Column) -> DataFrame:
    """One office line per physician claim, so visits get a place of service."""
    return claims.select(
        F.col("desynpuf_id").alias("bene_id"),
        F.col("clm_id").cast("long").alias("clm_id"),
        F.lit(1).alias("line_num"),
        _date("clm_thru_dt").alias("clm_thru_dt"),
        F.lit(OFFICE).alias("line_place_of_srvc_cd"),
        F.lit(extract).alias("extract_dt"),
    )


def adapt_stays(inpatient: DataFrame, extract: dt.date | Column) -> DataFrame:
    """Hospital stays: stay id ``clm_id.segment``, parsed dates, a hash-picked claim type, first diagnosis."""
    pick = F.pmod(F.xxhash64(F.col("clm_id").cast("string")), F.lit(len(STAY_CLAIM_TYPES)))
    claim_type = F.element_at(F.array(*[F.lit(t) for t in STAY_CLAIM_TYPES]), (pick + 1).cast("int"))
    return inpatient.select(
        F.col("desynpuf_id").alias("bene_id"),
        F.concat_ws(".", F.col("clm_id").cast("string"), F.col("segment").cast("string")).alias("medpar_id"),
        claim_type.alias("nch_clm_type_cd"),
        "prvdr_num",
        _date("nch_bene_dschrg_dt").alias("ltst_clm_acrtn_dt"),
        _date("clm_admsn_dt").alias("admsn_dt"),
        _date("nch_bene_dschrg_dt").alias("dschrg_dt"),
        F.col("clm_utlztn_day_cnt").try_cast("int").alias("utlztn_day_cnt"),
        F.col("clm_drg_cd").alias("drg_cd"),
        F.col("icd9_dgns_cd_1").alias("dgns_1_cd"),
        _with_version(F.col("icd9_dgns_cd_1")).alias("dgns_vrsn_cd_1"),
        F.lit(extract).alias("extract_dt"),
    )
