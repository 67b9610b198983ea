"""Tests for stored advice, incremental tables, the published dashboard and the catalog."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orbitscreen.jobs import advice, gold, silver
from orbitscreen.jobs.dashboard import Dashboard, publish_dashboard, bootstrap_dashboard
from orbitscreen.plans import advice_sql, dashboard_sql
from orbitscreen.runtime import clone_session
from orbitscreen.sources import tables
from orbitscreen.sources import warehouse as storage
from orbitscreen.sources.catalog import crawl
from orbitscreen.sources.inputs import read_positions
from orbitscreen.sources.warehouse import Table, Warehouse, partition_values
from tests.builders import (
    RUN_DATE,
    make_asteroid,
    make_asteroid_feed,
    make_download,
    make_tle_lines,
    make_dataframe,
    night,
    position,
    record,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import data_files, stops_after_writing


def test_stored_advice_covers_every_critical_pair(spark, warehouse, odd_dir):
    positions = read_positions(spark, odd_dir)
    advice.generate_advice(warehouse, positions, partition_values(positions))
    stored = warehouse.read(tables.RECOMMENDATIONS).drop("pc")
    assert_same_rows(stored, run_sql(advice_sql.RECOMMENDATION_TEXTS, odd_dir))
    assert_same_rows(
        warehouse.read(tables.ADVICE_REPORT),
        run_sql(advice_sql.AVOIDANCE_DIGEST, odd_dir),
    )
    expected = run_sql(dashboard_sql.LATEST_RECOMMENDATIONS, odd_dir)
    assert_same_rows(
        Dashboard(warehouse, expected[0]["run_date"]).recommendations().drop("pc"),
        expected,
    )


def test_reprocessing_run_date_removes_stale_advice(spark, warehouse):
    for numbers in ("12", "34"):
        advice.generate_advice(
            warehouse,
            make_dataframe(
                spark, "satellite_positions", [position(n, 7000.0) for n in numbers]
            ),
            [RUN_DATE],
        )
    for table in (tables.RECOMMENDATIONS, tables.TRAJECTORY_SUMMARIES):
        assert sorted(row.target_number for row in warehouse.read(table).collect()) == [
            "3",
            "4",
        ]


def test_bootstrapped_dashboard_does_not_serve_truncated_trends(spark, warehouse):
    rows = [
        position(number, 7000.0, day=night(day)) for number in "12" for day in range(5)
    ]
    positions = make_dataframe(spark, "satellite_positions", rows)
    assert not hasattr(bootstrap_dashboard(warehouse, positions), "trends")
    assert Dashboard(warehouse).trends().isEmpty()
    bootstrap_dashboard(warehouse, positions, [tables.TRENDS])
    assert Dashboard(warehouse).trends().count() == 5


def test_conjunctions_are_sorted_by_distance_across_partition_files(spark, tmp_path):
    session = clone_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path))
    positions = make_dataframe(
        session,
        "satellite_positions",
        [position(str(n), 7000.0 + n) for n in range(40)],
    )
    gold.build_gold(warehouse, positions, wanted=[tables.CONJUNCTIONS])
    files = sorted(data_files(warehouse, tables.CONJUNCTIONS))
    expected = [float(km) for km in range(1, 40) for _ in range(2 * (40 - km))]
    assert len(files) > 2
    assert [
        km
        for file in files
        for km in pq.ParquetFile(file).read()["distance_km"].to_pylist()
    ] == expected
    assert [
        row.distance_km
        for row in warehouse.read_in_order(tables.CONJUNCTIONS).collect()
    ] == expected
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_small_catalog_loads_are_append_only_until_bucket_compaction(
    spark, warehouse, monkeypatch
):
    def load_catalog(numbers: range, day: int) -> set[Path]:
        rows = [
            record(make_tle_lines(str(number), f"2530{day}.00000000"), night(day))
            for number in numbers
        ]
        silver.merge_catalog(
            warehouse, make_dataframe(spark, "bronze_satellites", rows)
        )
        return data_files(warehouse, tables.CURRENT_CATALOG)

    monkeypatch.setattr(storage, "MAX_LOADS", 2)
    initial_files = load_catalog(range(200), 0)
    assert initial_files < load_catalog(range(1), 1)
    with stops_after_writing(tables.CURRENT_CATALOG, occurrence=2):
        load_catalog(range(1), 2)
    assert len(data_files(warehouse, tables.CURRENT_CATALOG)) == len(initial_files)
    assert len(initial_files - load_catalog(range(1), 2)) == 1
    seen_ranges = [
        (row.first_seen, row.last_seen)
        for row in sorted(warehouse.read(tables.CURRENT_CATALOG).collect())
    ]
    assert seen_ranges == [(night(0), night(2))] + [(night(0), night(0))] * 199


def test_asteroid_load_rewrites_only_affected_weekly_partitions(spark, warehouse):
    files = []
    for file_id, days in enumerate((range(100), range(93, 100))):
        feed = make_asteroid_feed(
            {
                "2025-11-01": [
                    make_asteroid(str(day), on=str(night(day))) for day in days
                ]
            }
        )
        silver.merge_approaches(
            warehouse,
            make_dataframe(spark, "neo_files", [make_download(file_id, feed)]),
        )
        files.append(data_files(warehouse, tables.ASTEROID_APPROACHES))
    assert (len(files[0]), len(files[0] - files[1])) == (15, 1)


def test_republishing_with_empty_input_clears_only_target_dates(spark, warehouse):
    rows = [
        position(number, 7000.0, day=night(day)) for number in "12" for day in (0, 1)
    ]
    feed = [
        make_download(
            1, make_asteroid_feed({"2025-11-02": [make_asteroid("1")]}), night(1)
        )
    ]
    publish_dashboard(
        warehouse,
        make_dataframe(spark, "satellite_positions", rows),
        make_dataframe(spark, "neo_files", feed),
    )
    assert Dashboard(warehouse).published().select("panel").distinct().count() == 8
    files_before = data_files(warehouse, tables.PANEL_ITEMS, RUN_DATE)
    publish_dashboard(
        warehouse,
        make_dataframe(spark, "satellite_positions", []),
        make_dataframe(spark, "neo_files", []),
        [night(1)],
    )
    assert partition_values(warehouse.read(tables.PANEL_ITEMS)) == [RUN_DATE]
    assert data_files(warehouse, tables.PANEL_ITEMS, RUN_DATE) == files_before


def test_recrawl_picks_up_partition_changes_and_new_columns(spark, warehouse):
    notes_table = Table("crawled/notes", "run_date DATE, id INT")
    evolved_table = replace(notes_table, schema="run_date DATE, id INT, text STRING")
    json_table = replace(notes_table, folder="lines", format="json")

    def write_rows(table: Table, *rows: tuple) -> None:
        warehouse.replace(table, spark.createDataFrame(rows, table.schema))

    def read_catalog_table(name: str, *columns: str) -> list[tuple]:
        return sorted(
            map(
                tuple,
                spark.newSession().table(name).select("run_date", *columns).collect(),
            )
        )

    write_rows(notes_table, (night(0), 1), (night(1), 2))
    write_rows(json_table, (night(0), 7))
    assert crawl(spark.newSession(), warehouse.root) == ["crawled_notes", "lines"]
    assert read_catalog_table("crawled_notes", "id") == [(night(0), 1), (night(1), 2)]
    assert read_catalog_table("lines", "id") == [(night(0), 7)]

    write_rows(evolved_table, (night(1), 3, "replaced"), (night(2), 4, "new"))
    for table in (notes_table, json_table):
        shutil.rmtree(f"{warehouse.path(table)}/run_date={night(0)}")
    for _ in range(2):
        crawl(spark, warehouse.root)
        assert read_catalog_table("crawled_notes", "id", "text") == [
            (night(1), 3, "replaced"),
            (night(2), 4, "new"),
        ]
        assert read_catalog_table("lines") == []


def test_register_rejects_name_conflict_with_non_external_table(spark, warehouse):
    spark.range(1).createOrReplaceTempView("taken")
    with pytest.raises(ValueError, match="taken"):
        warehouse.register(Table("taken", "run_date DATE, id INT"))
