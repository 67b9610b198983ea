"""UTC date and time helpers. Integer arithmetic keeps them independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS = 1_000_000


def midnight(date_col: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on a date."""
    return timestamp_seconds(unix_date(date_col).cast("long") * DAY_SECONDS)


def after_midnight(seconds_col: str, date_col: str = "run_date") -> Column:
    """Convert an offset in seconds from 00:00 UTC on a date to a timestamp."""
    return timestamp_micros(
        unix_micros(midnight(date_col))
        + (col(seconds_col) * float(MICROS)).cast("long")
    )


def period_start(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Truncate a timestamp to the start of its UTC period, such as the hour."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(period_seconds)))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit_seconds: int) -> Column:
    """Return the unrounded duration from ``start`` to ``end`` in units of ``unit_seconds``."""
    return (unix_micros(end) - unix_micros(start)) / float(unit_seconds * MICROS)
