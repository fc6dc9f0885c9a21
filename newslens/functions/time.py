"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day of a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week_start(ts: Column | str) -> Column:
    """The Monday that starts the UTC week of a timestamp (1970-01-01 was a Thursday)."""
    d = utc_day_number(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))
