"""Queries for the satellite catalogue: raw downloads, bronze records and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.jobs import ingest, silver
from orbitscreen.jobs.scope import split_late_arrivals
from orbitscreen.operators import catalog_files, elements
from orbitscreen.runtime import repartition_small_scan
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_bronze
from orbitscreen.sources.landing import read_downloads
from orbitscreen.sources.warehouse import Warehouse


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded catalogue files and return the bronze satellite table."""
    return _build_catalog_warehouse(spark, data_dir).read(tables.BRONZE_SATELLITES)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line groups quarantined during ingestion, with their rejection reasons."""
    return _build_catalog_warehouse(spark, data_dir).read(tables.QUARANTINED_LINES)


def catalog_redownload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download stored in bronze for each night and source after applying late arrivals."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_late_arrivals(read_downloads(spark, data_dir, "tle_files")):
        ingest.apply_downloads(warehouse, batch)
    latest_downloads = warehouse.read(tables.BRONZE_LATEST_DOWNLOADS)
    return catalog_files.summarize_downloads(
        warehouse.read(tables.DOWNLOAD_LOG), latest_downloads
    )


def typed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze record's epoch, drag term and orbital elements into typed columns."""
    return elements.parse_typed_elements(read_bronze(spark, data_dir))


def tle_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze records that fail TLE line length, checksum or catalogue number validation."""
    return elements.find_format_errors(
        repartition_small_scan(read_bronze(spark, data_dir))
    )


def current_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latest element set after upserting on-time records and then late arrivals."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_late_arrivals(read_bronze(spark, data_dir)):
        silver.merge_catalog(warehouse, batch)
    return warehouse.read(tables.CURRENT_CATALOG).drop(
        "run_date", "landed_at", "bucket"
    )


def catalog_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects added, removed, renamed or updated between consecutive nightly catalogue snapshots."""
    return elements.detect_daily_changes(read_bronze(spark, data_dir))


def element_set_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's distinct element sets with their validity intervals (SCD Type 2)."""
    return elements.build_element_set_history(read_bronze(spark, data_dir))


def element_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of the element sets used to compute each night's positions."""
    return elements.summarize_staleness(read_bronze(spark, data_dir))


def _build_catalog_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_catalog(warehouse, read_downloads(spark, data_dir, "tle_files"))
    return warehouse
