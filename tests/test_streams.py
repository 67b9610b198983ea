"""Tests for streaming jobs with out-of-order input, mid-batch failures and checkpoint recovery."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from orbitscreen.plans import streams_sql
from orbitscreen.sources import tables
from orbitscreen.streaming import catalog, feeds, metrics, screening
from orbitscreen.streaming.runner import Run, replay_input, stream_input
from tests.builders import (
    make_arrow_table,
    make_asteroid,
    make_asteroid_feed,
    make_catalog_text,
    make_download,
    make_tle_lines,
    night,
    make_metric_point,
    position,
    read_rows,
    record,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import data_files, stops_after_writing
from tests.workload import workload

# Maps each job to its input table, output table and reference SQL for the final output.
JOBS = {
    catalog.ingest_distinct_records: (
        "tle_files",
        tables.BRONZE_DISTINCT_RECORDS,
        streams_sql.STREAM_CATALOG_INGEST,
    ),
    catalog.flag_orbit_changes: (
        "bronze_satellites",
        tables.ORBIT_CHANGES,
        streams_sql.STREAM_ORBIT_CHANGES,
    ),
    screening.screen_on_arrival: (
        "satellite_positions",
        tables.CONJUNCTIONS,
        streams_sql.STREAM_SCREEN_NEW_RUNS,
    ),
    screening.alert_on_arrival: (
        "satellite_positions",
        tables.PAIR_ALERTS,
        streams_sql.STREAM_CRITICAL_ALERTS,
    ),
    metrics.roll_up: (
        "run_metrics",
        tables.METRIC_WINDOWS,
        streams_sql.STREAM_METRIC_ROLLUP,
    ),
    metrics.track_failure_bursts: (
        "run_metrics",
        tables.FAILURE_BURSTS,
        streams_sql.STREAM_FAILURE_BURSTS,
    ),
    feeds.track_flare_class: (
        "xray_readings",
        tables.FLARE_WINDOWS,
        streams_sql.STREAM_FLARE_CLASS,
    ),
    feeds.keep_watchlist: (
        "neo_files",
        tables.ASTEROID_WATCHLIST,
        streams_sql.STREAM_ASTEROID_WATCHLIST,
    ),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a new landing file and runs the job from its checkpoint."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, input_name: str, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(input_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job(
            stream_input(spark, str(landing_dir), input_name, files_per_batch=1),
            warehouse,
            Run(str(tmp_path / "checkpoint")),
        )

    return write_and_run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_with_out_of_order_rows_and_retry(
    deliver, warehouse, odd_dir, job
):
    input_name, table, sql = JOBS[job]
    rows = read_rows(odd_dir, input_name)
    Random(5).shuffle(rows)
    with stops_after_writing(table):
        deliver(job, input_name, rows[::2])
    deliver(job, input_name, rows[1::2])
    expected = run_sql(sql, odd_dir)
    assert_same_rows(warehouse.read(table).select(*expected[0]), expected)


def test_late_file_completes_pair_and_alerts_once(deliver, warehouse):
    first, second = (
        make_catalog_text([record(make_tle_lines(number))]) for number in "12"
    )
    deliver(catalog.run_nights_on_arrival, "tle_files", [make_download(1, first)])
    assert not warehouse.read(tables.RISK_RECORDS).first().alert_fired
    with stops_after_writing(tables.NIGHT_ALERTS):
        deliver(catalog.run_nights_on_arrival, "tle_files", [make_download(2, second)])
    deliver(catalog.run_nights_on_arrival, "tle_files", [])
    assert [
        row.critical_count for row in warehouse.read(tables.RISK_RECORDS).collect()
    ] == [2]
    assert (
        warehouse.read(tables.SILVER_POSITIONS).count(),
        warehouse.read(tables.NIGHT_ALERTS).count(),
    ) == (2, 1)


def test_batch_preserves_fact_files_of_other_run_dates(deliver, warehouse):
    deliver(
        screening.screen_on_arrival,
        "satellite_positions",
        [position(n, 7000.0) for n in "12"],
    )
    files_before = data_files(warehouse, tables.CONJUNCTIONS)
    deliver(
        screening.screen_on_arrival,
        "satellite_positions",
        [position(n, 7000.0, day=night(1)) for n in "12"],
    )
    assert files_before < data_files(warehouse, tables.CONJUNCTIONS)


def test_screening_reads_batch_and_existing_run_date_rows_once(
    spark, deliver, monkeypatch
):
    original_each_batch = Run.each_batch
    read_counts = []

    def instrumented_each_batch(runner, stream, handle):
        def measure_batch(batch):
            with workload(spark) as batch_metrics:
                handle(batch)
            read_counts.append(batch_metrics.read_rows)

        original_each_batch(runner, stream, measure_batch)

    monkeypatch.setattr(Run, "each_batch", instrumented_each_batch)
    for prefix in "AB":
        rows = [position(f"{prefix}{n}", 7000.0 + 300 * n) for n in range(500)]
        deliver(screening.screen_on_arrival, "satellite_positions", rows)
    # Spark also counts one input record for each cached block it reads from an executor.
    assert read_counts == pytest.approx([500, 1000], abs=50)


@pytest.mark.parametrize(
    "last_written",
    [tables.CONJUNCTIONS, tables.ARRIVED_POSITIONS],
    ids=lambda table: table.name,
)
def test_screening_keeps_duplicate_positions_but_ignores_replayed_files(
    spark, deliver, warehouse, tmp_path, last_written
):
    job = screening.screen_on_arrival
    input_name = "satellite_positions"
    first_batch = [
        position("1", 7000.0),
        position("1", 7000.0),
        position("", 7020.0),
        position("2", None),
    ]
    second_batch = [
        *first_batch,
        position("3", 7000.0),
        position("4", float("nan"), day=night(1)),
    ]
    late_batch = [position("5", 7040.0)]
    persisted_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    deliver(job, input_name, first_batch)
    with stops_after_writing(last_written):
        deliver(job, input_name, second_batch)
    deliver(job, input_name, [])
    deliver(job, input_name, late_batch)
    input_dir = write_tables(
        tmp_path, satellite_positions=first_batch + second_batch + late_batch
    )
    expected = run_sql(streams_sql.STREAM_SCREEN_NEW_RUNS, input_dir)
    assert_same_rows(warehouse.read(tables.CONJUNCTIONS), expected)

    job(
        stream_input(spark, str(tmp_path / "landing"), input_name, 3),
        warehouse,
        Run(str(tmp_path / "new-checkpoint")),
    )
    assert_same_rows(warehouse.read(tables.CONJUNCTIONS), expected)
    assert warehouse.read(tables.ARRIVED_POSITIONS).count() == 8
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdds_before


def test_alert_is_appended_when_batch_completes_pair(deliver, warehouse):
    def read_alert_pairs():
        return sorted(
            (row.target_number, row.threat_number)
            for row in warehouse.read(tables.PAIR_ALERTS).collect()
        )

    deliver(
        screening.alert_on_arrival,
        "satellite_positions",
        [position("2", 7000.0), position("3", 7009.0)],
    )
    files_before = data_files(warehouse, tables.PAIR_ALERTS)
    assert read_alert_pairs() == [("2", "3")]
    deliver(
        screening.alert_on_arrival,
        "satellite_positions",
        [position("1", 6995.0), position("3", 7008.0)],
    )
    assert read_alert_pairs() == [("1", "2"), ("2", "3")]
    assert files_before < data_files(warehouse, tables.PAIR_ALERTS)


def test_late_failure_merges_two_bursts_across_midnight(deliver, warehouse):
    deliver(
        metrics.track_failure_bursts,
        "run_metrics",
        [make_metric_point(1, 1410, "errors"), make_metric_point(2, 1470, "errors")],
    )
    assert warehouse.read(tables.FAILURE_BURSTS).count() == 2
    deliver(
        metrics.track_failure_bursts,
        "run_metrics",
        [
            make_metric_point(3, 1440, "errors", 2.5),
            make_metric_point(1, 1410, "errors"),
        ],
    )
    assert [
        (row.points, row.errors)
        for row in warehouse.read(tables.FAILURE_BURSTS).collect()
    ] == [(3, 4.5)]


def test_late_element_set_retracts_orbit_change_spanning_its_epoch(deliver, warehouse):
    first, middle, last = (
        record(make_tle_lines("1", f"2530{n}.00000000", motion=15 + 0.0025 * n))
        for n in range(3)
    )
    deliver(catalog.flag_orbit_changes, "bronze_satellites", [first, last])
    assert [
        row.direction for row in warehouse.read(tables.ORBIT_CHANGES).collect()
    ] == ["drop"]
    deliver(catalog.flag_orbit_changes, "bronze_satellites", [middle])
    assert warehouse.read(tables.ORBIT_CHANGES).isEmpty()


def test_in_order_element_sets_skip_history_and_late_set_finds_distant_predecessor(
    deliver, warehouse
):
    def make_element_set(day: int, motion: float) -> dict:
        return record(make_tle_lines("1", f"25{day}.00000000", motion=motion))

    def deliver_and_track_reads(*rows: dict) -> list:
        original_read = warehouse.read
        partitions_read = []

        def read_spy(table, partitions=None):
            partitions_read.extend(
                partitions if table == tables.EPOCH_ALTITUDES else ()
            )
            return original_read(table, partitions)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(warehouse, "read", read_spy)
            deliver(catalog.flag_orbit_changes, "bronze_satellites", list(rows))
        return partitions_read

    assert (
        deliver_and_track_reads(
            make_element_set(100, 14.0),
            make_element_set(260, 15.0),
            make_element_set(300, 15.1),
        )
        == []
    )
    assert (
        deliver_and_track_reads(
            make_element_set(300, 15.1), make_element_set(301, 15.2)
        )
        == []
    )
    assert min(deliver_and_track_reads(make_element_set(290, 15.1))) > night(-100)
    changes = sorted(
        (row.previous_epoch, row.epoch)
        for row in warehouse.read(tables.ORBIT_CHANGES).collect()
    )
    assert [
        round((epoch - previous) / timedelta(1)) for previous, epoch in changes
    ] == [160, 30, 1]


def test_watchlist_batch_does_not_rewrite_existing_files(deliver, warehouse):
    files = []
    for day in range(2):
        asteroids = [
            make_asteroid(
                str(n), on=str(night(day)), is_potentially_hazardous_asteroid=n == day
            )
            for n in range(9)
        ]
        deliver(
            feeds.keep_watchlist,
            "neo_files",
            [make_download(day, make_asteroid_feed({"": asteroids}), night(day))],
        )
        output_tables = tables.ASTEROID_WATCHLIST, tables.ASTEROID_SIGHTINGS
        files.append(
            {file for table in output_tables for file in data_files(warehouse, table)}
        )
    assert files[0] < files[1]
    watchlist = sorted(
        row[:4] for row in warehouse.read(tables.ASTEROID_WATCHLIST).collect()
    )
    assert watchlist == [("0", night(0), night(1), 2), ("1", night(1), night(1), 2)]


def test_polling_stream_picks_up_new_files_while_running(spark, tmp_path):
    landing_dir, seen_ids = tmp_path / "landing", []
    landing_dir.mkdir()

    def write_metric_file(point_id: int) -> None:
        pq.write_table(
            make_arrow_table("run_metrics", [make_metric_point(point_id, 0, "errors")]),
            landing_dir / f"{point_id}.parquet",
        )

    def process_batch(batch) -> None:
        seen_ids.extend(row.point_id for row in batch.collect())
        if len(seen_ids) == 2:
            raise RuntimeError("seen enough")
        write_metric_file(2)

    write_metric_file(1)
    runner = Run(str(tmp_path / "checkpoint"), every="100 milliseconds")
    with pytest.raises(Exception, match="seen enough"):
        runner.each_batch(
            stream_input(spark, str(landing_dir), "run_metrics"), process_batch
        )
    assert seen_ids == [1, 2]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, tmp_path: Path, files
):
    table_dir = tmp_path / "run_metrics.parquet"
    table_dir.mkdir()
    for file_index in range(files):
        rows = [make_metric_point(n, n, "errors") for n in range(file_index, 60, files)]
        pq.write_table(
            make_arrow_table("run_metrics", rows), table_dir / f"{file_index}.parquet"
        )
    batches = []
    stream = replay_input(spark, str(tmp_path), "run_metrics")
    runner = Run(str(tmp_path / "checkpoint"))
    runner.each_batch(
        stream, lambda batch: batches.append([row.point_id for row in batch.collect()])
    )
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(range(60))
