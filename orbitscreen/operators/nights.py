"""Run calendar helpers. Calendar tables have one row per night, so their size is independent of data volume."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    lag,
    lead,
    row_number,
    unix_date,
)
from pyspark.sql.window import WindowSpec


def get_distinct_nights(df: DataFrame, column: str = "run_date") -> DataFrame:
    """Return the distinct dates in ``column``."""
    return df.select(column).distinct()


def create_nights_df(
    spark: SparkSession, dates: Iterable[date], column: str = "run_date"
) -> DataFrame:
    """Create a single-column DataFrame with one row per distinct date."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"explode(CAST(array({_date_literals_sql(dates)}) AS ARRAY<DATE>)) AS {column}"
    )


def filter_by_nights(
    df: DataFrame, dates: Iterable[date], column: str = "run_date"
) -> DataFrame:
    """Filter to the given dates, using a literal predicate to allow partition and row group pruning."""
    literals = _date_literals_sql(dates)
    return df.filter(f"{column} IN ({literals})" if literals else "false")


def _date_literals_sql(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))


def run_order_window() -> WindowSpec:
    """Return an unpartitioned window ordered by run date, for tables with one row per night."""
    return Window.orderBy("run_date")


def trailing_days_window(days: int) -> WindowSpec:
    """Return a rolling window of ``days`` calendar days ending on each night, for tables with one row per night."""
    return Window.orderBy(unix_date("run_date")).rangeBetween(
        1 - days, Window.currentRow
    )


def with_calendar(df: DataFrame, nights: DataFrame) -> DataFrame:
    """Add the run sequence number ``run_no`` and the adjacent run dates ``previous_date`` and ``next_date``."""
    window = run_order_window()
    calendar = nights.select(
        "run_date",
        row_number().over(window).alias("run_no"),
        lag("run_date").over(window).alias("previous_date"),
        lead("run_date").over(window).alias("next_date"),
    )
    return df.join(broadcast(calendar), "run_date")


def stack_with_previous_run(df: DataFrame, nights: DataFrame) -> DataFrame:
    """Emit each row for its own run and again for the next run with ``is_previous`` set.

    This lets a single aggregation compare every run with the run on its ``previous_date``.
    The first run is excluded because it has no predecessor.
    """
    columns = [name for name in df.columns if name != "run_date"]
    stack_sql = """inline(array(
        struct(run_date, previous_date, false AS is_previous),
        struct(next_date AS run_date, run_date AS previous_date, true AS is_previous)))"""
    stacked = with_calendar(df, nights).selectExpr(*columns, stack_sql)
    return stacked.filter("run_date IS NOT NULL AND previous_date IS NOT NULL")


def all_nights_array(nights: DataFrame) -> Column:
    """Return a scalar subquery with an array of all run dates, for filling gaps in nightly series."""
    return nights.agg(collect_list("run_date")).scalar()
