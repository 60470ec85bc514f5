"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
EPOCH = date(1970, 1, 1)


def utc_day(timestamp: str) -> Column:
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on `day`. The result is constant-folded, allowing predicate pushdown."""
    return F.timestamp_seconds(F.lit((day - EPOCH).days * SECONDS_PER_DAY))


def add_hours(timestamp: str | Column, hours: int) -> Column:
    """Add elapsed hours. Unlike interval addition, this ignores DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)
