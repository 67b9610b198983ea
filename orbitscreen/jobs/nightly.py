"""End-to-end nightly pipeline, from the three downloaded feeds to alerting."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from orbitscreen.functions.scales import FLARE_CLASSES
from orbitscreen.jobs import advice, gold, ingest, silver
from orbitscreen.jobs.scope import Dates
from orbitscreen.operators.gold import LEVEL_COUNT_COLUMNS
from orbitscreen.operators.nights import create_nights_df
from orbitscreen.runtime import run_concurrently
from orbitscreen.sources import tables
from orbitscreen.sources.landing import read_downloads
from orbitscreen.sources.warehouse import Table, Warehouse, partition_values

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Downloads:
    """Downloaded files for the three feeds, one row per file."""

    catalog: DataFrame
    asteroids: DataFrame
    weather: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, dates: Dates | None = None
    ) -> Downloads:
        return cls(
            *(
                read_downloads(spark, data_dir, name, dates)
                for name in ("tle_files", "neo_files", "flux_files")
            )
        )


def run_nights(
    warehouse: Warehouse,
    downloads: Downloads,
    dates: Dates | None = None,
    advice_limit: int | None = None,
    model: GBTClassificationModel | None = None,
) -> DataFrame:
    """Run the pipeline for ``dates`` (default: all with a catalogue file) and return one report row per date.

    Each stage processes all dates together, reads the previous stage's stored output and overwrites its own date
    partitions, so an interrupted run can be completed by repeating the call. ``advice_limit`` and ``model`` are passed
    to ``advice.generate_advice``: by default every critical pair gets advice, without a collision probability.
    """
    spark = warehouse.spark
    dates = partition_values(downloads.catalog) if dates is None else dates

    def ingest_and_screen_catalog() -> None:
        ingest.ingest_catalog(warehouse, downloads.catalog, dates)
        publish_nights(warehouse, dates, advice_limit, model)

    # Screening does not depend on the other two feeds, so ingest them concurrently.
    run_concurrently(
        spark,
        ingest_and_screen_catalog,
        lambda: ingest.ingest_asteroids(
            warehouse, downloads.asteroids, dates, with_monitor=True
        ),
        lambda: _ingest_weather_if_possible(warehouse, downloads.weather, dates),
    )
    return build_nightly_report(warehouse, dates)


def build_nightly_report(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Join the metrics stored by each stage into one row per date."""
    columns_by_table: dict[Table, list[str]] = {
        tables.CATALOG_REPORT: ["record_count AS satellite_count"],
        tables.ASTEROID_REPORT: ["asteroid_count"],
        tables.BRONZE_WEATHER_DAYS: ["record_count AS flux_count", "flare_class"],
        tables.POSITION_REPORT: [
            "clean_rows AS positioned",
            "quarantined_rows AS quarantined",
        ],
        tables.RISK_RECORDS: LEVEL_COUNT_COLUMNS,
        tables.ADVICE_REPORT: ["pairs_processed AS pairs_advised"],
    }
    report_df = create_nights_df(warehouse.spark, dates)
    for table, columns in columns_by_table.items():
        stage_df = warehouse.read(table, dates).selectExpr(
            f"{table.partition} AS run_date", *columns
        )
        report_df = report_df.join(stage_df, "run_date", "left")
    return (
        report_df.fillna(0)
        .fillna(FLARE_CLASSES.labels[0])
        .selectExpr("*", "critical_count > 0 AS alert_fired")
    )


def assess_nights(warehouse: Warehouse, dates: Dates) -> None:
    """Run only the stages needed to produce risk records and alerts from stored bronze data for the given dates."""
    silver.transform_positions(warehouse, dates)
    gold.build_gold(
        warehouse,
        warehouse.read(tables.SILVER_POSITIONS, dates),
        dates,
        [tables.CONJUNCTIONS],
    )
    advice.record_risks(warehouse, warehouse.read(tables.CONJUNCTIONS, dates), dates)


def publish_nights(
    warehouse: Warehouse,
    dates: Dates,
    advice_limit: int | None = None,
    model: GBTClassificationModel | None = None,
) -> None:
    """Write all outputs of ``assess_nights``, plus the summaries and advice shown on the dashboard."""
    silver.transform_positions(warehouse, dates)
    positions_df = warehouse.read(tables.SILVER_POSITIONS, dates)
    nights_df = create_nights_df(warehouse.spark, dates)

    def screen_conjunctions() -> None:
        gold.build_gold(
            warehouse, positions_df, dates, tables.SCREENING_TABLES, nights_df
        )
        run_concurrently(
            warehouse.spark,
            lambda: advice.record_risks(
                warehouse, warehouse.read(tables.CONJUNCTIONS, dates), dates
            ),
            lambda: warehouse.register(tables.SILVER_POSITIONS, *tables.GOLD_TABLES),
        )

    # Advice needs coordinates, which the fact table lacks, so it computes its own few pairs and can run concurrently.
    run_concurrently(
        warehouse.spark,
        screen_conjunctions,
        lambda: advice.generate_advice(
            warehouse, positions_df, dates, advice_limit, model
        ),
    )


def _ingest_weather_if_possible(
    warehouse: Warehouse, files: DataFrame, dates: Dates
) -> None:
    """Ingest weather on a best-effort basis: unreadable flux downloads must not block collision warnings."""
    try:
        ingest.ingest_weather(warehouse, files, dates)
    except (PySparkException, Py4JJavaError):
        log.exception(
            "The solar flux feed could not be ingested; the run goes on without it"
        )
