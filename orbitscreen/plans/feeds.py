"""Queries over the asteroid and solar X-ray feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.jobs import ingest, silver
from orbitscreen.jobs.scope import split_late_arrivals
from orbitscreen.operators import asteroids, catalog_files, documents, weather
from orbitscreen.runtime import repartition_small_scan
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_input
from orbitscreen.sources.landing import read_downloads
from orbitscreen.sources.warehouse import Warehouse


def asteroid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze asteroid table from each download's approaches in the week up to its fetch date."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_asteroids(warehouse, read_downloads(spark, data_dir, "neo_files"))
    return warehouse.read(tables.BRONZE_ASTEROIDS)


def neo_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each night's asteroid approaches by ascending miss distance, in lunar distances."""
    return asteroids.rank_approaches(
        asteroids.explode_listings(
            asteroids.parse_feed(_files(spark, data_dir, "neo_files"))
        )
    )


def asteroid_approach_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the on-time downloads, then the late-arriving ones, and return the latest record per approach."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_late_arrivals(
        _files(spark, data_dir, "neo_files"), "fetched_date"
    ):
        silver.merge_approaches(warehouse, batch)
    return warehouse.read(tables.ASTEROID_APPROACHES).drop(
        "file_id", "feed_date", "list_place", "week"
    )


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bronze weather and return the stored nightly record count, peak flux, flare class and failed file count."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_weather(warehouse, read_downloads(spark, data_dir, "flux_files"))
    return warehouse.read(tables.BRONZE_WEATHER_DAYS).drop("missing_feeds")


def flux_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings from both downloaded X-ray feeds, tagged with their source file and feed."""
    return weather.readings(weather.parse(_files(spark, data_dir, "flux_files")))


def flare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the X-ray readings into flare events with a start, peak, end and class."""
    return weather.detect_flare_events(read_input(spark, data_dir, "xray_readings"))


def flux_feed_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single X-ray series, applying corrections and falling back to the secondary feed."""
    return weather.apply_feed_failover(read_input(spark, data_dir, "xray_readings"))


def feed_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validation status of every JSON download and quarantine the invalid files."""
    neo_files, flux_files = (
        read_downloads(spark, data_dir, name) for name in ("neo_files", "flux_files")
    )
    return ingest.audit_documents(Warehouse.scratch(spark), neo_files, flux_files)


def ingest_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received files, files that yielded no records, and records per night and feed."""
    catalog = catalog_files.downloads(
        catalog_files.line_groups(_files(spark, data_dir, "tle_files"))
    )
    return documents.count_feed_ingests(
        {
            "catalog": catalog.select("run_date", "record_count"),
            "asteroids": asteroids.parse_feed(
                _files(spark, data_dir, "neo_files")
            ).select("fetched_date", "entries"),
            "weather": weather.parse(_files(spark, data_dir, "flux_files")).select(
                "fetched_date", "entries"
            ),
        }
    )


def _files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_scan(read_downloads(spark, data_dir, name))
