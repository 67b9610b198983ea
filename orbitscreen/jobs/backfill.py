"""Backfill positions, conjunctions and trend history from the bronze archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orbitscreen.jobs import gold, silver
from orbitscreen.operators.gold import LEVEL_COUNT_COLUMNS
from orbitscreen.operators.nights import create_nights_df, filter_by_nights
from orbitscreen.runtime import repartition_small_scan
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Table, Warehouse, partition_values

NIGHTS_PER_BATCH = 31

_HISTORY_TABLES = (tables.CONJUNCTIONS, tables.TRENDS)
_SUMMARY_TABLES = tuple(
    table for table in tables.SCREENING_TABLES if table not in _HISTORY_TABLES
)


def backfill(
    warehouse: Warehouse,
    archive: DataFrame,
    first: date = date.min,
    last: date = date.max,
    name: str = "backfill",
    nights_per_step: int = NIGHTS_PER_BATCH,
    summary_tables: Sequence[Table] = _SUMMARY_TABLES,
) -> DataFrame:
    """Reprocess archived run dates from ``first`` to ``last`` inclusive, and return metrics for each date.

    Progress is checkpointed under ``name`` once all tables for a batch are written. A restart with the same name
    skips completed dates, so an interruption loses at most one batch. Use a new name to reprocess completed dates.

    ``summary_tables`` lists the other gold tables to rebuild. Any table omitted keeps its stale data.
    Risk records, alerts and advice are preserved as an audit trail of what operators were told.
    """
    dates = [
        run_date for run_date in partition_values(archive) if first <= run_date <= last
    ]
    completed_dates = set(
        partition_values(
            warehouse.read(tables.BACKFILL_PROGRESS).filter(col("backfill") == name)
        )
    )
    pending_dates = [run_date for run_date in dates if run_date not in completed_dates]
    for start in range(0, len(pending_dates), nights_per_step):
        batch_dates = pending_dates[start : start + nights_per_step]
        dates_df = create_nights_df(warehouse.spark, batch_dates)
        silver.transform_positions(
            warehouse,
            batch_dates,
            repartition_small_scan(filter_by_nights(archive, batch_dates)),
        )
        positions = warehouse.read(tables.SILVER_POSITIONS, batch_dates)
        gold.build_gold(
            warehouse,
            positions,
            batch_dates,
            (*_HISTORY_TABLES, *summary_tables),
            dates_df,
        )
        warehouse.append(
            tables.BACKFILL_PROGRESS, dates_df.withColumn("backfill", lit(name))
        )

    metrics = warehouse.read(tables.POSITION_REPORT, dates).join(
        warehouse.read(tables.TRENDS, dates), "run_date"
    )
    return metrics.selectExpr(
        "run_date",
        "clean_rows AS positioned",
        "quarantined_rows AS quarantined",
        *LEVEL_COUNT_COLUMNS,
        "closest_km",
    )
