"""Helpers for selecting the dates and rows that a job processes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from orbitscreen.functions.utc import HOUR_SECONDS, elapsed, midnight
from orbitscreen.operators.nights import filter_by_nights
from orbitscreen.sources.warehouse import partition_values

Dates = Sequence[date]


def select_nights(
    df: DataFrame, dates: Dates | None, date_column: str = "run_date"
) -> tuple[DataFrame, Dates]:
    """Return ``df`` filtered to ``dates``, along with those dates. If ``dates`` is None, use all dates in ``df``."""
    if dates is None:
        return df, partition_values(df, date_column)
    return filter_by_nights(df, dates, date_column), dates


def split_late_arrivals(
    df: DataFrame, date_column: str = "run_date"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into on-time rows (landed before 01:00 UTC on their date) and late-arriving rows."""
    is_on_time = elapsed(midnight(date_column), "landed_at", HOUR_SECONDS) < 1
    return df.filter(is_on_time), df.filter(~is_on_time)
