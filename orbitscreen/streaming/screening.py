"""Streaming jobs for positions, which arrive incrementally and sometimes days late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from orbitscreen.functions.scales import CRITICAL_KM
from orbitscreen.jobs.gold import build_gold
from orbitscreen.jobs.scope import Dates
from orbitscreen.operators.positions import clean
from orbitscreen.operators.proximity import find_pairs_between
from orbitscreen.runtime import read_once
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse, partition_values
from orbitscreen.streaming.runner import Run


def screen_on_arrival(positions: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Update the fact table for the run dates affected by each batch of Parquet files.

    Duplicate input rows all count, so rows are keyed by source file and row index to distinguish them from
    a replayed batch. The batch and the existing rows for its run dates are each read from storage only once.
    """
    history_table = tables.ARRIVED_POSITIONS

    def process_batch(batch_df: DataFrame) -> None:
        with read_once(batch_df):
            dates, file_ids = _collect_dates_and_file_ids(batch_df)
            incoming_df = clean(batch_df)
            with read_once(warehouse.read(history_table, dates)) as existing_df:
                # Only a replayed batch has files in the history table. Otherwise Spark optimizes away the anti-joins.
                replayed_dates = partition_values(
                    existing_df.filter(col("file_id").isin(file_ids))
                )
                new_df = incoming_df.join(
                    warehouse.read(history_table, replayed_dates),
                    list(history_table.key),
                    "left_anti",
                )
                build_gold(
                    warehouse,
                    existing_df.unionByName(new_df),
                    dates,
                    [tables.CONJUNCTIONS],
                )
            warehouse.insert_new(history_table, incoming_df, replayed_dates)

    lineage_columns = {
        "file_id": xxhash64("_metadata.file_path"),
        "row_no": col("_metadata.row_index"),
    }
    run.each_batch(
        positions.withColumns(lineage_columns).select(history_table.columns),
        process_batch,
    )


def alert_on_arrival(positions: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Append one alert per run date and critical pair to the outbox, in the batch that completes the pair.

    Only new points are probed against the stored points for their run dates.
    """

    def process_batch(batch_df: DataFrame) -> None:
        dates = partition_values(batch_df)
        warehouse.append(tables.WATCHED_POINTS, clean(batch_df))
        pairs = find_pairs_between(
            batch_df, warehouse.read(tables.WATCHED_POINTS, dates), CRITICAL_KM
        ).selectExpr(
            "run_date",
            "least(target.satellite_number, threat.satellite_number) AS target_number",
            "greatest(target.satellite_number, threat.satellite_number) AS threat_number",
        )
        warehouse.insert_new(tables.PAIR_ALERTS, pairs.distinct(), dates)

    run.each_batch(positions.select(tables.WATCHED_POINTS.columns), process_batch)


def _collect_dates_and_file_ids(batch_df: DataFrame) -> tuple[Dates, list[int]]:
    """Collect the batch's distinct run dates and source file IDs in a single pass."""
    rows = partition_values(
        batch_df.selectExpr("struct(run_date, file_id) AS piece"), "piece"
    )
    return sorted({row.run_date for row in rows}), sorted({row.file_id for row in rows})
