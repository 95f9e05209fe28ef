"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(s: Column | str) -> Column:
    """Remove surrounding white space of every kind (not only blanks)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def parse_day(s: Column | str, pattern: str = "yyyy-M-d") -> Column:
    """Parse a calendar date; impossible dates (30 February) give null.

    The default pattern accepts padded and unpadded month and day.
    """
    return F.try_to_date(strip_space(s), pattern)


def parse_iso_day(s: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` date, as the historical feed writes it."""
    return F.try_to_date(_col(s), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC starting a date."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY)


def at_utc_hour(day: Column | str, hour: Column | str) -> Column:
    """The instant of ``hour`` o'clock on ``day`` read as UTC; null unless 0-23."""
    day, hour = _col(day), _col(hour)
    seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY + hour.cast("long") * 3600
    return F.when(hour.between(0, 23), F.timestamp_seconds(seconds))


def compact_day(day: Column | str) -> Column:
    """A date as ``yyyyMMdd``."""
    return F.date_format(_col(day), "yyyyMMdd")


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or an ISO string."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    seconds = int(value.timestamp())
    micros = value.microsecond
    return F.timestamp_micros(F.lit(seconds * 1_000_000 + micros))


def day_literal(value: dt.date | str) -> Column:
    """A date literal from a date or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    """Normalise a datetime argument to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
