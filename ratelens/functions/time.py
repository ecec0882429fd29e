"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an epoch-second value, by exact integer arithmetic; null outside the range of dates."""
    ts = _col(c)
    days = F.try_subtract(ts, F.pmod(ts, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def utc_year(c: Column | str) -> Column:
    """The UTC calendar year of an epoch-second value (1577836799 -> 2019, 1577836800 -> 2020)."""
    return F.year(utc_date(c))
