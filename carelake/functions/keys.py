"""Keyed hashes, secret day shifts and the fallback day-encounter number.

Hash values are the first 15 hex digits of a digest read as a 60-bit integer, which DuckDB and Spark
compute identically, so the rules can be checked against plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day shift lies in [-(SHIFT_RANGE - 1), 0] days.
SHIFT_RANGE = 365


def hex60(digest_hex: Column) -> Column:
    """First 15 hex digits of a digest as a non-negative bigint."""
    return F.conv(F.substring(digest_hex, 1, 15), 16, 10).cast("long")


def keyed_hash(secret: str, purpose: str, *cols: Column | str) -> Column:
    """60-bit SHA-256 of ``secret:purpose|c1|c2...``; null when any input is null."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    text = F.concat(F.lit(f"{secret}:{purpose}"), *[F.concat(F.lit("|"), p) for p in parts])
    return hex60(F.sha2(text, 256))


def day_shift(secret: str, *cols: Column | str) -> Column:
    """Secret per-person day shift in [-364, 0], fixed by the id and the secret alone."""
    return (-(keyed_hash(secret, "shift", *cols) % SHIFT_RANGE)).cast("int")


def order_key(secret: str, *cols: Column | str) -> Column:
    """Secret ordering key so that pseudonym numbers do not reveal the order of real ids."""
    return keyed_hash(secret, "order", *cols)


def patient_day(day: Column, person: Column) -> Column:
    """Patient-day key text: ``yyyyMMdd``, a space, then the person id."""
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit(" "), person)


def day_encounter_num(day: Column, person: Column) -> Column:
    """Stable negative encounter number for a person-day outside any stay: -(1 + md5 60-bit value)."""
    return -(F.lit(1).cast("long") + hex60(F.md5(patient_day(day, person))))


def medicaid_key() -> Column:
    """Stands for ``bene_id`` where a person has none: the Medicaid id, which is unique within a state, and the state."""
    return F.concat("msis_id", F.lit("|"), "state_cd")
