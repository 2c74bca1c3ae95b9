"""Concept-code formats for diagnoses, procedures and plain columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Procedure code systems: the first give PROC|system:code, the second choose between CPT and HCPCS
# by the code's first character, and the last are skipped. Anything else is read as ICD-9 procedures.
PROC_SYSTEMS = ("14", "15", "16")
CPT_HCPCS_SYSTEMS = ("CPT", "HCPCS", "01", "06", "10")
SKIPPED_PROC_SYSTEMS = ("88", "99")


def dotted(code: Column, after: int) -> Column:
    """Insert a dot after character ``after`` when the code is longer."""
    return F.when(
        F.length(code) > after,
        F.concat(F.substring(code, 1, after), F.lit("."), F.substr(code, F.lit(after + 1))),
    ).otherwise(code)


def dx_concept(version: Column, code: Column) -> Column:
    """``ICD<version>:<code>``, version defaulting to 9, dot after the third character."""
    return F.concat(F.lit("ICD"), F.coalesce(version, F.lit("9")), F.lit(":"), dotted(code, 3))


def cpt_or_hcpcs(code: Column) -> Column:
    """``HCPCS:`` for codes starting with a capital letter, else ``CPT:``."""
    return F.when(F.substring(code, 1, 1).rlike("^[A-Z]$"), F.concat(F.lit("HCPCS:"), code)).otherwise(
        F.concat(F.lit("CPT:"), code)
    )


def px_concept(system: Column, code: Column) -> Column:
    """Procedure concept by code system; null for skipped systems."""
    return (
        F.when(system.isin(*SKIPPED_PROC_SYSTEMS), F.lit(None).cast("string"))
        .when(system.isin(*PROC_SYSTEMS), F.concat(F.lit("PROC|"), system, F.lit(":"), code))
        .when(system.isin(*CPT_HCPCS_SYSTEMS), cpt_or_hcpcs(code))
        .otherwise(F.concat(F.lit("ICD9:"), dotted(code, 2)))
    )


def scheme_concept(scheme: str, value: Column) -> Column:
    """``SCHEME:value`` for a coded column."""
    return F.concat(F.lit(f"{scheme}:"), value)
