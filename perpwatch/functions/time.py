"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def to_micros(value: str | dt.datetime) -> int:
    """Epoch microseconds of a UTC time given as text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ts: Column | str, step_micros: int) -> Column:
    """Start of the fixed-width bucket [b, b + step) holding ``ts``."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def minute_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def ms_between_rounded(later_us: Column, earlier_us: Column) -> Column:
    """Milliseconds from ``earlier`` to ``later``, rounded half up, exactly in integers."""
    shifted = later_us - earlier_us + F.lit(500)
    return ((shifted - F.pmod(shifted, F.lit(1000))) / F.lit(1000)).cast("long")


def ms_between_truncated(later_us: Column, earlier_us: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = later_us - earlier_us
    return F.when(diff >= 0, F.floor(diff / F.lit(1000))).otherwise(-F.floor(-diff / F.lit(1000))).cast("long")
