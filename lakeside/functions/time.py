"""Calendar helpers that give UTC results whatever the session time zone.

They work on the microsecond count since the epoch, which does not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts, unit: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(ts))


def utc_hour_start(ts) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))
