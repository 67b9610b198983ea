"""Ingest downloaded files into the bronze layer.

``files`` has one row per download, as read by ``sources.landing``. Each job overwrites only the date
partitions it processes and writes an ingestion report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orbitscreen.jobs.scope import Dates, select_nights
from orbitscreen.operators import asteroids, catalog_files, weather
from orbitscreen.operators.nights import create_nights_df
from orbitscreen.runtime import (
    cached,
    materialize,
    run_concurrently,
    repartition_small_scan,
)
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse, partition_values


def ingest_catalog(
    warehouse: Warehouse, files: DataFrame, dates: Dates | None = None
) -> None:
    """Write valid records to bronze, quarantine rejected lines, and report record and failed download counts."""
    files, dates = select_nights(files, dates)
    with cached(
        catalog_files.line_groups(repartition_small_scan(files))
    ) as line_groups_df:
        report_df = line_groups_df.groupBy("run_date").agg(
            expr("count_if(reason IS NULL) AS record_count"),
            expr("count_if(failed) AS failed_downloads"),
        )
        outputs = {
            tables.BRONZE_SATELLITES: catalog_files.parse_valid_records(line_groups_df),
            tables.QUARANTINED_LINES: catalog_files.get_rejected_records(
                line_groups_df
            ),
            tables.CATALOG_REPORT: report_df,
        }
        warehouse.replace_all(outputs, dates)


def ingest_asteroids(
    warehouse: Warehouse,
    files: DataFrame,
    dates: Dates | None = None,
    with_monitor: bool = False,
) -> None:
    """Write approaches from the week before each fetch to bronze, and report approach and unreadable document counts.

    If ``with_monitor`` is set, also write the dashboard's asteroid monitor table, reusing the parsed documents.
    """
    files, dates = select_nights(files, dates, "fetched_date")
    with cached(
        asteroids.parse_feed(repartition_small_scan(files)).select(
            "file_id", "fetched_date", "objects"
        )
    ) as parsed_df:
        report_df = parsed_df.groupBy("fetched_date").agg(
            F.sum(asteroids.count_in_fetch_window()).alias("asteroid_count"),
            expr("count_if(objects IS NULL) AS unreadable_documents"),
        )
        listings_df = asteroids.explode_listings(parsed_df)
        outputs = {
            tables.BRONZE_ASTEROIDS: asteroids.filter_to_fetch_window(listings_df),
            tables.ASTEROID_REPORT: report_df,
        }
        if with_monitor:
            outputs[tables.ASTEROID_MONITOR] = asteroids.rank_approaches(listings_df)
        warehouse.replace_all(outputs, dates)


def ingest_weather(
    warehouse: Warehouse, files: DataFrame, dates: Dates | None = None
) -> None:
    """Write both feeds' readings to bronze, with a daily summary of peak flux, class and failed or missing feeds."""
    files, dates = select_nights(files, dates, "fetched_date")
    fetch_dates_df = create_nights_df(warehouse.spark, dates, "fetched_date")
    with cached(
        weather.parse(repartition_small_scan(files)).drop("bad_body")
    ) as parsed_df:
        outputs = {
            tables.BRONZE_WEATHER: weather.readings(parsed_df),
            tables.BRONZE_WEATHER_DAYS: weather.build_daily_summary(
                parsed_df, fetch_dates_df
            ),
        }
        warehouse.replace_all(outputs, dates)


def audit_documents(
    warehouse: Warehouse, neo_files: DataFrame, flux_files: DataFrame
) -> DataFrame:
    """Validate every JSON download, quarantine invalid ones with their bodies, and return all audit results."""
    asteroid_audit_df = asteroids.audit_feed(
        asteroids.parse_feed(repartition_small_scan(neo_files))
    )
    audit_df = materialize(
        asteroid_audit_df.union(
            weather.audit(weather.parse(repartition_small_scan(flux_files)))
        )
    )
    dates = partition_values(audit_df, "fetched_date")
    warehouse.replace(
        tables.QUARANTINED_DOCUMENTS, audit_df.filter("status != 'ok'"), dates
    )
    return audit_df.drop("bad_body")


def apply_downloads(warehouse: Warehouse, files: DataFrame) -> None:
    """Merge downloads, keeping the latest usable one per night and source. Batches may arrive out of order."""
    files, dates = select_nights(files, None)
    with cached(
        catalog_files.line_groups(repartition_small_scan(files))
    ) as line_groups_df:
        records_df = catalog_files.parse_valid_records(line_groups_df)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(
                tables.BRONZE_LATEST_DOWNLOADS,
                records_df,
                catalog_files.newest_download_only,
                dates,
            ),
            lambda: warehouse.insert_new(
                tables.DOWNLOAD_LOG, catalog_files.downloads(line_groups_df), dates
            ),
        )
