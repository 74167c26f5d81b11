"""Time arithmetic in whole microseconds, fixed to UTC.

Calendar days are cut at UTC midnight whatever the session time zone is, so a
report gives the same rows on every cluster.  Working on epoch microseconds
keeps comparisons exact and lets Parquet filters and sort keys stay integers.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F

DAY_US = 86_400_000_000


def epoch_micros(col: Column | str, ntz: bool = False) -> Column:
    """Microseconds since 1970-01-01 UTC.

    ``ntz`` marks a TIMESTAMP_NTZ column, whose wall-clock value is read as UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not ntz:
        return F.unix_micros(c)
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    seconds = (c - epoch).cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def micros_to_timestamp(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(c)


def day_index(us: Column) -> Column:
    """UTC day number of an epoch-microsecond value (floor division)."""
    return ((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("bigint")


def band_bounds(us: Column) -> tuple[Column, Column]:
    """The calendar search band of an instant.

    It runs from midnight starting the day before the instant's UTC date to
    midnight starting the day after, both inclusive: 24 to 48 hours back and
    up to 24 hours ahead.
    """
    day = day_index(us)
    lo = (day - F.lit(1)) * F.lit(DAY_US)
    hi = (day + F.lit(1)) * F.lit(DAY_US)
    return lo, hi


def utc_instant(text: str) -> datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS[.ffffff]' as an aware UTC datetime for literals."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def instant_micros(value: datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
