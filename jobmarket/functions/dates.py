"""Calendar values of instants in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date holding ``ts``."""
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date holding ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of the UTC date holding ``ts``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_iso_week_start(ts: Column) -> Column:
    """The Monday (UTC date) of the ISO week holding ``ts``; 1970-01-01 was a Thursday."""
    days = utc_day_number(ts)
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))
