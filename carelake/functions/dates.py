"""Date rules that differ between SQL dialects, written once as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_keep_end(d: Column, months: Column) -> Column:
    """Add months; a month-end input stays a month-end (28 Feb + 1 month is 31 Mar)."""
    moved = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)


def months_between_exact(later: Column, earlier: Column) -> Column:
    """Months between two dates: whole when days match or both are month ends, else days / 31 fraction."""
    return F.months_between(later, earlier, roundOff=False)


def as_midnight(d: Column) -> Column:
    """A date as a timestamp at midnight."""
    return d.cast("timestamp_ntz")


def year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def add_days_ts(ts: Column, days: Column) -> Column:
    """Move a timestamp by whole days, keeping its time of day."""
    return ts + F.make_dt_interval(days.cast("int"))


def whole_month_shift(days: Column) -> Column:
    """Day shift as whole months, truncated toward zero (-59 days is -1 month)."""
    return (days.cast("int") / 30).cast("int")
