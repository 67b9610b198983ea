"""Tests for batch job output, including reruns, failure recovery and empty input."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from orbitscreen.jobs import advice, gold, ingest, silver
from orbitscreen.jobs.backfill import backfill
from orbitscreen.jobs.dashboard import PANELS, Dashboard
from orbitscreen.jobs.nightly import Downloads, run_nights
from orbitscreen.operators import catalog_files, reports, screening
from orbitscreen.plans import advice_sql, catalog_sql, feeds_sql
from orbitscreen.plans.advice import trajectory_summary_upsert
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_bronze, read_input, read_positions
from orbitscreen.sources.warehouse import Warehouse
from tests import odd_tables
from tests.builders import (
    RUN_DATE,
    make_download,
    make_dataframe,
    make_timestamp,
    night,
    position,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, select_fields, collect_rows, run_sql
from tests.faults import data_files, stops_after_writing

FEEDS = ("tle_files", "neo_files", "flux_files")
NIGHTLY_TABLES = (
    tables.BRONZE_SATELLITES,
    tables.BRONZE_ASTEROIDS,
    tables.BRONZE_WEATHER,
    tables.SILVER_POSITIONS,
    tables.QUARANTINED_POSITIONS,
    *tables.GOLD_TABLES,
    tables.RISK_RECORDS,
    tables.TRAJECTORY_SUMMARIES,
    tables.RECOMMENDATIONS,
    tables.NIGHT_ALERTS,
)


@pytest.fixture(scope="module")
def downloads(spark, odd_dir):
    return Downloads(*(read_input(spark, odd_dir, name) for name in FEEDS))


@pytest.fixture(scope="module")
def finished(spark, downloads, tmp_path_factory):
    """Return a warehouse populated by a successful nightly run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    run_nights(warehouse, downloads)
    return warehouse


def test_rerun_completes_interrupted_nightly_run(warehouse, downloads, finished):
    with stops_after_writing(tables.RECOMMENDATIONS):
        run_nights(warehouse, downloads)
    run_nights(warehouse, downloads)
    for table in NIGHTLY_TABLES:
        expected = collect_rows(finished.read(table))
        assert expected, table.name
        assert_same_rows(warehouse.read(table), expected)


def test_rerun_with_failed_downloads_clears_only_its_partition(
    spark, warehouse, downloads, finished
):
    run_nights(warehouse, downloads, [night(0), night(1)])
    failed_downloads = Downloads(
        *(
            make_dataframe(spark, name, [make_download(1, None, night(1))])
            for name in FEEDS
        )
    )
    (metrics,) = collect_rows(run_nights(warehouse, failed_downloads))
    assert set(metrics.values()) == {night(1), 0, "A"}
    for table in (
        *NIGHTLY_TABLES[:9],
        tables.TRAJECTORY_SUMMARIES,
        tables.RECOMMENDATIONS,
    ):
        assert_same_rows(warehouse.read(table), finished.read(table, [night(0)]))
    assert [
        row.conjunction_count
        for row in warehouse.read(tables.TRENDS, [night(1)]).collect()
    ] == [0]


def test_unreadable_flux_table_does_not_fail_run(
    spark, warehouse, downloads, tmp_path, caplog
):
    # Simulate a corrupt file with arbitrary bytes.
    (tmp_path / "flux_files.parquet").write_bytes(b"this is no Parquet file")
    corrupt_downloads = Downloads(
        downloads.catalog,
        downloads.asteroids,
        read_input(spark, str(tmp_path), "flux_files"),
    )
    (metrics,) = collect_rows(run_nights(warehouse, corrupt_downloads, [night(1)]))
    assert (metrics["flux_count"], metrics["flare_class"], metrics["alert_fired"]) == (
        0,
        "A",
        True,
    )
    assert "flux feed could not be ingested" in caplog.text


def test_ingestion_reports_record_counts_and_failures(finished):
    def read_metrics(table, run_date):
        return tuple(finished.read(table, [run_date]).first())[1:]

    assert read_metrics(tables.CATALOG_REPORT, RUN_DATE) == (
        finished.read(tables.BRONZE_SATELLITES, [RUN_DATE]).count(),
        1,
    )
    assert read_metrics(tables.CATALOG_REPORT, night(2)) == (0, 0)
    assert read_metrics(tables.ASTEROID_REPORT, RUN_DATE) == (
        finished.read(tables.BRONZE_ASTEROIDS, [RUN_DATE]).count(),
        0,
    )
    assert read_metrics(tables.BRONZE_WEATHER_DAYS, night(1)) == (
        2,
        1e-4,
        "X",
        6,
        ["long"],
    )
    assert read_metrics(tables.BRONZE_WEATHER_DAYS, RUN_DATE) == (
        0,
        0,
        "A",
        0,
        ["short", "long"],
    )


def test_dashboard_skips_dates_without_conjunctions_unless_requested(finished):
    dashboard = Dashboard(finished)
    assert dashboard.dates == [night(1)]
    assert all(getattr(dashboard, panel)().count() > 0 for panel in PANELS)
    assert Dashboard(finished, night(4)).summary().first().total_conjunctions == 0


def test_recommendation_with_null_distance_sorts_as_999(spark):
    rows = [
        (RUN_DATE, "1", "2", 1000.0),
        (RUN_DATE, "1", "3", None),
        (RUN_DATE, "1", "4", 5.0),
    ]
    recommendations_df = spark.createDataFrame(
        rows, [*screening.PAIR_KEYS, "closest_km"]
    )
    assert [
        row.closest_km
        for row in reports.rank_urgent_recommendations(recommendations_df)
        .orderBy("rank")
        .collect()
    ] == [5, None, 1000]


@pytest.mark.parametrize("failed", [None, math.nan, math.inf])
def test_parquet_statistics_do_not_prune_rows_to_quarantine(
    spark, warehouse, tmp_path, failed
):
    input_dir = write_tables(
        tmp_path, satellite_positions=[position("1", 7000.0), position("2", failed)]
    )
    silver.write_snapshot(warehouse, read_positions(spark, input_dir))
    assert [
        row.satellite_number
        for row in warehouse.read(tables.SILVER_POSITIONS).collect()
    ] == ["1"]
    assert [
        row.satellite_number
        for row in warehouse.read(tables.QUARANTINED_POSITIONS).collect()
    ] == ["2"]


def test_every_bronze_record_lands_in_silver_or_quarantine(finished):
    bronze_df, silver_df, quarantined_df = (
        finished.read(table).select("run_date", "satellite_number")
        for table in (
            tables.BRONZE_SATELLITES,
            tables.SILVER_POSITIONS,
            tables.QUARANTINED_POSITIONS,
        )
    )
    assert_same_rows(silver_df.union(quarantined_df), bronze_df)


def test_published_tables_can_be_queried_by_name(spark, warehouse, odd_dir):
    dates = silver.import_bronze(warehouse, read_bronze(spark, odd_dir), [RUN_DATE])
    gold.publish_gold(warehouse, silver.publish_positions(warehouse, dates))
    for table in (tables.SILVER_POSITIONS, *tables.GOLD_TABLES):
        # The catalog lists the partition column last.
        table_df = spark.newSession().sql(f"SELECT * FROM {table.name}")
        assert sorted(table_df.columns) == sorted(table.columns)
        assert_same_rows(table_df.select(table.columns), warehouse.read(table))


def test_conjunction_files_are_sorted_by_distance(finished):
    for file in data_files(finished, tables.CONJUNCTIONS):
        distances = pq.ParquetFile(file).read()["distance_km"].to_pylist()
        assert distances == sorted(distances)


def test_invalid_documents_are_quarantined_with_raw_body(warehouse, downloads):
    audit_rows = collect_rows(
        ingest.audit_documents(warehouse, downloads.asteroids, downloads.weather)
    )
    bodies = {
        "asteroids": odd_tables.make_asteroid_files(),
        "weather": odd_tables.flux_files(),
    }
    bodies = {
        (feed, row["file_id"]): row["body"]
        for feed, rows in bodies.items()
        for row in rows
    }
    expected = [
        select_fields(row, "feed", "file_id", "fetched_date", "status")
        | {"bad_body": bodies[row["feed"], row["file_id"]]}
        for row in audit_rows
        if row["status"] != "ok"
    ]
    assert_same_rows(warehouse.read(tables.QUARANTINED_DOCUMENTS), expected)


def test_rerun_overwrites_risk_record_without_duplicate_alert(spark, warehouse):
    for count in (2, 3):
        positions_df = make_dataframe(
            spark,
            "satellite_positions",
            [position(str(n), 7000.0 + n / 2000) for n in range(count)],
        )
        advice.record_risks(
            warehouse,
            screening.find_conjunctions_with_counts(positions_df),
            [RUN_DATE, night(1)],
        )
    critical_record, empty_record = (
        warehouse.read(tables.RISK_RECORDS).orderBy("run_date").collect()
    )
    assert (
        critical_record.critical_count,
        len(json.loads(critical_record.top_pairs)),
    ) == (6, 5)
    assert (
        empty_record.distance_km,
        empty_record.top_pairs,
        empty_record.alert_fired,
    ) == (999, "[]", False)
    (alert,) = warehouse.read(tables.NIGHT_ALERTS).collect()
    assert alert.subject == "Alert: 2 Critical Conjunctions on 2025-11-01"
    assert alert.pair_lines == ["SAT-0 ↔ SAT-1: 0.0005 km", "SAT-1 ↔ SAT-0: 0.0005 km"]


def test_appending_trend_row_does_not_rewrite_existing_files(spark, warehouse):
    rows = [
        position(number, 7000.0, day=night(day)) for number in "12" for day in (0, 1)
    ]
    positions_df = make_dataframe(spark, "satellite_positions", rows)
    gold.build_gold(warehouse, positions_df, [night(0)], [tables.TRENDS])
    existing_files = data_files(warehouse, tables.TRENDS)
    gold.build_gold(warehouse, positions_df, [night(1)], [tables.TRENDS])
    assert existing_files < data_files(warehouse, tables.TRENDS)


def test_backfill_resumes_after_failure_and_preserves_other_partitions(
    spark, warehouse, odd_dir, tmp_path
):
    archive_df = read_bronze(spark, odd_dir)
    reference_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    expected = collect_rows(backfill(reference_warehouse, archive_df))

    backfill(warehouse, archive_df, last=night(0), name="earlier")
    with stops_after_writing(tables.CONJUNCTIONS, occurrence=2):
        backfill(warehouse, archive_df, first=night(1), nights_per_step=3)
    completed_files = set().union(
        *(
            data_files(warehouse, tables.SILVER_POSITIONS, night(day))
            for day in range(4)
        )
    )
    resumed_df = backfill(warehouse, archive_df, first=night(1), nights_per_step=3)

    assert_same_rows(
        resumed_df, [row for row in expected if row["run_date"] >= night(1)]
    )
    assert completed_files < data_files(warehouse, tables.SILVER_POSITIONS)
    for table in (
        tables.SILVER_POSITIONS,
        tables.QUARANTINED_POSITIONS,
        tables.CONJUNCTIONS,
        tables.TRENDS,
    ):
        assert_same_rows(warehouse.read(table), reference_warehouse.read(table))


@pytest.fixture
def load_out_of_order(spark, warehouse):
    """Load the newest rows first, then fail and retry an overlapping load of all older rows."""

    def run_loads(job, input_name: str, table):
        rows = sorted(
            odd_tables.make_all_tables()[input_name],
            key=lambda row: (row["run_date"], row["landed_at"]),
        )
        job(warehouse, make_dataframe(spark, input_name, rows[len(rows) // 6 :]))
        older_df = make_dataframe(spark, input_name, rows[: len(rows) // 2])
        with stops_after_writing(table):
            job(warehouse, older_df)
        job(warehouse, older_df)
        return warehouse.read(table)

    return run_loads


def test_catalog_upsert_is_idempotent_and_order_independent(load_out_of_order, odd_dir):
    stored_df = load_out_of_order(
        silver.merge_catalog, "bronze_satellites", tables.CURRENT_CATALOG
    )
    expected = run_sql(catalog_sql.CURRENT_CATALOG_UPSERT, odd_dir)
    assert_same_rows(stored_df.select(*expected[0]), expected)


def test_asteroid_upsert_is_idempotent_and_order_independent(
    load_out_of_order, odd_dir
):
    stored_df = load_out_of_order(
        silver.merge_approaches, "neo_files", tables.ASTEROID_APPROACHES
    )
    expected = run_sql(feeds_sql.ASTEROID_APPROACH_UPSERT, odd_dir)
    assert_same_rows(stored_df.select(*expected[0]), expected)


def test_apply_downloads_is_idempotent_and_order_independent(
    load_out_of_order, warehouse, odd_dir
):
    stored_df = load_out_of_order(
        ingest.apply_downloads, "tle_files", tables.BRONZE_LATEST_DOWNLOADS
    )
    status_df = catalog_files.summarize_downloads(
        warehouse.read(tables.DOWNLOAD_LOG), stored_df
    )
    assert_same_rows(
        status_df, run_sql(catalog_sql.CATALOG_REDOWNLOAD_REPLACE, odd_dir)
    )


def test_incremental_trajectory_upsert_matches_full_load(spark, data_dir):
    positions = read_rows(data_dir, "satellite_positions")
    rerun_dates = {
        row["run_date"]
        for row in positions
        if row["landed_at"] >= make_timestamp(row["run_date"], 60)
    }
    json_fields = ("min_dist", "min_hour", "best_hour", "best_dist", "recommendation")
    expected = [
        select_fields(row, *screening.PAIR_KEYS)
        | {
            "satellite_pair": f"{row['target_sat']} || {row['threat_sat']}",
            "epoch_hour": 0,
        }
        | {
            "trajectory_json": select_fields(row, *json_fields),
            "closest_approach_km": row["min_dist"],
        }
        | {
            "maneuver_window_hour": row["best_hour"],
            "written_by": 2 if row["run_date"] in rerun_dates else 1,
        }
        for row in run_sql(
            f"WITH {advice_sql.ADVICE_CTES} SELECT * FROM advice", data_dir
        )
    ]
    actual = collect_rows(trajectory_summary_upsert(spark, data_dir))
    assert_same_rows(
        [
            row | {"trajectory_json": json.loads(row["trajectory_json"])}
            for row in actual
        ],
        expected,
    )
