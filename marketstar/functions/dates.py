"""Calendar keys in UTC and whole-minute durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """Calendar date of an instant; the session zone is pinned to UTC."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of an instant, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", _col(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero.

    Computed on microseconds since the epoch, so it does not depend on the
    session zone or on clock changes.  NULL if either side is NULL.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return truncating_div(diff, MICROS_PER_MINUTE)


def truncating_div(value: Column, divisor: int) -> Column:
    """Integer division of a long by a positive constant, toward zero.

    The remainder keeps the dividend's sign, so ``value - remainder`` is an
    exact multiple and the decimal division below is exact.
    """
    whole = (value - value % F.lit(divisor)).cast("decimal(38,0)")
    return (whole / F.lit(divisor)).cast("bigint")
