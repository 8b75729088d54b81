"""Scalar column helpers: period labels, normalised texts and UTC day arithmetic.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def month_label(date_col: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def year_label(date_col: Column | str) -> Column:
    """``yyyy`` label of a date."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy")


def normalised(text: Column | str) -> Column:
    """Text trimmed and lower-cased, used for status events."""
    return F.lower(F.trim(F.col(text) if isinstance(text, str) else text))


def reason_key(reason: Column | str) -> Column:
    """Return reason before its first ':', trimmed and lower-cased; 'unknown' when null or empty."""
    head = normalised(F.substring_index(F.col(reason) if isinstance(reason, str) else reason, ":", 1))
    return F.when(head.isNull() | (head == ""), F.lit("unknown")).otherwise(head)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(date_col: Column | str) -> Column:
    """Timestamp of midnight UTC at the start of a date."""
    days = F.unix_date(F.col(date_col) if isinstance(date_col, str) else date_col).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def utc_instant(value: str | dt.datetime) -> Column:
    """A literal timestamp read as UTC, e.g. '2024-01-31T00:00:00'."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: str | dt.date) -> Column:
    """A date literal from ISO text."""
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)
