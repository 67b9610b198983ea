"""Streaming jobs for catalog downloads and bronze records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_micros, when

from orbitscreen.functions.utc import utc_day
from orbitscreen.jobs import nightly
from orbitscreen.jobs.scope import Dates
from orbitscreen.operators import catalog_files, drag
from orbitscreen.runtime import materialize_lookup, materialize
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse, partition_values
from orbitscreen.streaming.runner import Run

# Initial lookback window for finding the predecessor of a late-arriving element set.
LOOKBACK_DAYS = 8


def ingest_distinct_records(files: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Ingest each run date's records, deduplicating across retries and overlapping sources."""
    table = tables.BRONZE_DISTINCT_RECORDS

    def process_batch(batch_df: DataFrame) -> None:
        records = catalog_files.parse_valid_records(catalog_files.line_groups(batch_df))
        warehouse.insert_new(
            table, records.select(table.columns).distinct(), partition_values(batch_df)
        )

    run.each_batch(files, process_batch)


def run_nights_on_arrival(files: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Run new catalog files through bronze, positions and screening to produce each date's risk record and alert.

    A pair may span two files, so every affected run date is rescreened in full.
    """
    run.each_batch(
        files,
        lambda batch_df: nightly.assess_nights(
            warehouse, _ingest_to_bronze(warehouse, batch_df)
        ),
    )


def publish_nights_on_arrival(files: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Like ``run_nights_on_arrival``, but also update the advice and the dashboard's screening tables."""
    run.each_batch(
        files,
        lambda batch_df: nightly.publish_nights(
            warehouse, _ingest_to_bronze(warehouse, batch_df)
        ),
    )


def flag_orbit_changes(bronze: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Maintain the table of burns and sudden altitude drops. A late element set may retract a change spanning it.

    An in-order element set is compared with its object's latest altitude from the state table. The altitude history
    is read only for late arrivals. State is written last, so a retried batch reprocesses any unfinished updates.
    """

    def merge_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(
            changes, list(tables.ORBIT_CHANGES.key), "left_anti"
        ).unionByName(drag.orbit_changes(changes))

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.recover(tables.NEWEST_ALTITUDES)
        state = warehouse.read(tables.NEWEST_ALTITUDES)
        state = state.selectExpr(
            "satellite_number", "struct(first_epoch, epoch, altitude_km) AS known"
        )
        incoming = drag.epoch_altitudes(batch_df).join(
            state, "satellite_number", "left"
        )
        updates = materialize(
            incoming.filter(
                "NOT (epoch <=> known.epoch AND altitude_km >= known.altitude_km)"
            )
        )
        warehouse.append(
            tables.EPOCH_ALTITUDES, updates.withColumn("day", utc_day("epoch"))
        )

        spans = updates.groupBy("satellite_number", "known")
        spans = materialize_lookup(
            spans.agg(expr("min(epoch) AS earliest"), expr("max(epoch) AS latest"))
        )
        last_known = spans.filter("known IS NOT NULL").select(
            "satellite_number", "known.epoch", "known.altitude_km"
        )
        altitudes = (
            updates.select(last_known.columns)
            .union(last_known)
            .union(_read_late_arrival_history(warehouse, spans))
        )
        changes = drag.compute_altitude_changes(
            _get_span_altitudes_with_neighbors(
                altitudes.join(spans, "satellite_number")
            )
        )
        warehouse.merge(
            tables.ORBIT_CHANGES,
            changes.withColumn("day", utc_day("epoch")),
            merge_changes,
        )
        warehouse.fold_in(
            tables.NEWEST_ALTITUDES, updates.withColumn("first_epoch", col("epoch"))
        )

    run.each_batch(bronze, process_batch)


def _read_late_arrival_history(warehouse: Warehouse, spans: DataFrame) -> DataFrame:
    """Read enough altitude history to include each late element set's predecessor, or no rows if none is late."""
    late_spans = spans.filter("earliest <= known.epoch")
    bounds = (
        F.min(utc_day("known.first_epoch")),
        F.min(utc_day("earliest")),
        F.max(utc_day("known.epoch")),
    )
    history_start, start, end = late_spans.agg(*bounds).first()
    lookback_days = LOOKBACK_DAYS
    while True:
        days = (
            [
                start + timedelta(offset)
                for offset in range(-lookback_days, (end - start).days + 1)
            ]
            if start
            else []
        )
        altitudes = warehouse.read(tables.EPOCH_ALTITUDES, days).drop("day")
        if not days or days[0] <= history_start:
            return altitudes
        min_epochs = altitudes.groupBy("satellite_number").agg(
            expr("min(epoch) AS start")
        )
        with_predecessor = late_spans.filter("known.first_epoch < earliest").join(
            min_epochs, "satellite_number", "left"
        )
        if with_predecessor.filter("start IS NULL OR start >= earliest").isEmpty():
            return altitudes
        lookback_days *= 8


def _ingest_to_bronze(warehouse: Warehouse, files: DataFrame) -> Dates:
    """Insert new records into the bronze table and return the files' run dates."""
    dates = partition_values(files)
    warehouse.insert_new(
        tables.BRONZE_SATELLITES,
        catalog_files.parse_valid_records(catalog_files.line_groups(files)),
        dates,
    )
    return dates


def _get_span_altitudes_with_neighbors(altitudes: DataFrame) -> DataFrame:
    """Return each object's minimum altitude per epoch from ``earliest`` to ``latest``, plus one epoch on each side.

    Partial aggregation reduces the rest of an object's history to those two neighboring rows before the shuffle.
    """
    side = expr(
        "CASE WHEN epoch < earliest THEN -1 WHEN epoch > latest THEN 1 ELSE 0 END"
    )
    nearest = F.min(struct(side * unix_micros("epoch"), "altitude_km", "epoch")).alias(
        "nearest"
    )
    grouped = altitudes.groupBy("satellite_number", side, when(side == 0, col("epoch")))
    return grouped.agg(nearest).select(
        "satellite_number", "nearest.epoch", "nearest.altitude_km"
    )
