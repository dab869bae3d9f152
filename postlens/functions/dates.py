"""Calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: Column | str) -> Column:
    """The date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """The Monday that begins the ISO week of an instant, taken in UTC."""
    days = F.floor(F.unix_seconds(timestamp) / 86400)
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """The first day of the month of an instant in UTC."""
    return F.trunc(utc_day(timestamp), "month")
