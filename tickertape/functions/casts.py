"""Casts that turn wire strings into refined values, and UTC calendar helpers.

All of them are null-safe built-in expressions, so they stay inside whole-stage
codegen and behave the same with ANSI mode on or off and in any session time zone.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertape.schema import MEASURE_TYPE

# A rank is the integer part of text shaped: optional spaces, sign, digits, optional fraction.
RANK_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Largest |epoch seconds| that a microsecond timestamp can hold.
_MAX_EPOCH_SECONDS = 9223372036854

_MICROS_PER_DAY = 86_400_000_000


def to_measure(text: Column, scale: int = 5, fill: int | None = 0) -> Column:
    """Decimal(38, scale) of the text, rounded half up; bad text or overflow gives `fill`.

    Leading and trailing spaces and exponents are accepted; `NaN`, `1,000` or more than
    33 integer digits are not.  With `fill=None` the null is kept.
    """
    dtype = MEASURE_TYPE if scale == 5 else f"decimal(38,{scale})"
    value = text.try_cast(dtype)
    if fill is None:
        return value
    return F.coalesce(value, F.lit(fill).cast(dtype))


def to_rank(text: Column) -> Column:
    """Integer part of a rank text ('1.9' gives 1); anything else, or out of int range, gives null."""
    return F.regexp_extract(text, RANK_PATTERN, 1).try_cast("int")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, truncated toward zero to whole seconds (UTC).

    Exact decimal division, then a cast to bigint that truncates toward zero; values a
    timestamp cannot hold give null instead of an error.
    """
    seconds = (ms.cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start(day) -> Column:
    """UTC midnight opening a date (a Column, ISO string or date), as a timestamp."""
    return F.timestamp_micros(F.unix_date(date_literal(day)).cast("long") * F.lit(_MICROS_PER_DAY))


def timestamp_literal(at) -> Column:
    """A timestamp Column from a Column, an ISO string (read as UTC) or a datetime.

    Naive datetimes are taken as UTC; aware ones are converted exactly.
    """
    if isinstance(at, Column):
        return at.cast("timestamp")
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    if isinstance(at, _dt.date) and not isinstance(at, _dt.datetime):
        at = _dt.datetime(at.year, at.month, at.day)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    micros = calendar.timegm(at.utctimetuple()) * 1_000_000 + at.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_literal(day) -> Column:
    """A date Column from a Column, an ISO string or a date."""
    if isinstance(day, Column):
        return day.cast("date")
    if isinstance(day, _dt.datetime):
        day = day.date()
    if isinstance(day, _dt.date):
        day = day.isoformat()
    return F.lit(str(day)).cast("date")
