"""End-to-end CLI tests, from files in the landing directory to the dashboard."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from orbitscreen.cli import main
from orbitscreen.jobs.dashboard import PANELS
from orbitscreen.jobs.monitoring import monitored
from orbitscreen.jobs.silver import import_bronze
from orbitscreen.plans import feeds
from orbitscreen.sources import tables
from orbitscreen.sources.landing import read_satellite_arrays
from tests.builders import (
    RUN_DATE,
    make_asteroid,
    make_asteroid_feed,
    make_catalog_text,
    make_radar_observation,
    make_tle_lines,
    make_encounter,
    make_dataframe,
    night,
    make_metric_point,
    position,
    record,
    write_tables,
)
from tests.faults import data_files

RECORDS = [
    record(make_tle_lines("1"), name="ÉTOILE «1»"),
    record(make_tle_lines("2", anomaly=10.01), name="星-2"),
]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> list[dict]:
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def write_landing_files(base_dir: Path, files: dict[str, str]) -> Path:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return base_dir


@pytest.fixture
def landing(tmp_path) -> Path:
    files = {
        "catalog/run_date=2025-11-01/source=active/a.txt": make_catalog_text(
            RECORDS[:1], "\r\n"
        ),
        "catalog/run_date=2025-11-01/source=new/b.txt": make_catalog_text(RECORDS[1:]),
        "asteroids/fetched_date=2025-11-01/page.json": make_asteroid_feed(
            {"2025-11-01": [make_asteroid("1")]}, indent=2
        ),
    }
    return write_landing_files(tmp_path / "landing", files)


def test_nightly_run_populates_dashboard_from_landing_files(run, landing, warehouse):
    flux_files = {"band=short/x.json": '[\n{"flux": 2e-5}\n]', "band=long/x.json": "[{"}
    write_landing_files(landing / "weather/fetched_date=2025-11-01", flux_files)
    (stats,) = run("nightly", "--root", warehouse.root, "--data", landing)
    assert list(stats.values()) == ["2025-11-01", 2, 1, 1, "M", 2, 0, 2, 0, 0, 2, True]
    pairs = run("show", "conjunctions", "--root", warehouse.root)
    assert [(pair["rank"], pair["target_sat"]) for pair in pairs] == [
        (1, "ÉTOILE «1»"),
        (2, "星-2"),
    ]
    assert (
        run("show", "summary", "--root", warehouse.root, "--date", "2020-01-01") == []
    )
    assert [
        row["id"] for row in run("show", "asteroids", "--root", warehouse.root)
    ] == ["1"]
    heatmap = run("show", "heatmap", "--root", warehouse.root)
    assert [(row["shell_km"], row["object_count"]) for row in heatmap] == [(400, 2)]
    assert len(run("publish", "--root", warehouse.root, "--dates", RUN_DATE)) == 8
    object_counts = {
        row["table_name"]: row["object_count"]
        for row in run("crawl", "--root", warehouse.root)
    }
    assert (
        object_counts["bronze_satellites"]
        == object_counts["gold_fact_collision_risks"]
        == 2
    )


EMPTY_FILES = {
    "catalog/run_date=2025-11-01/source=active/empty.txt": "",
    "catalog/run_date=2025-11-01/source=active/marked.txt": "\n",
    "catalog/run_date=2025-11-01/source=active/_SUCCESS": "",
    "catalog/run_date=2025-11-02/source=active/empty.txt": "",
    "asteroids/fetched_date=2025-11-02/empty.json": "",
    "weather/fetched_date=2025-11-02/band=short/empty.json": "",
}


def test_empty_files_count_as_failures_and_their_dates_are_reported(
    spark, run, landing, warehouse
):
    stats = run(
        "nightly",
        "--root",
        warehouse.root,
        "--data",
        write_landing_files(landing, EMPTY_FILES),
    )
    assert [row["satellite_count"] for row in stats] == [2, 0]
    expected_failures = {
        tables.CATALOG_REPORT: ("failed_downloads", [2, 1]),
        tables.ASTEROID_REPORT: ("unreadable_documents", [0, 1]),
        tables.BRONZE_WEATHER_DAYS: ("failed_files", [0, 1]),
    }
    for table, (column, expected) in expected_failures.items():
        assert [
            row[column] for row in warehouse.read_in_order(table).collect()
        ] == expected
    counts = (
        feeds.ingest_run_counts(spark, str(landing))
        .filter(f"run_date = '{night(1)}'")
        .collect()
    )
    assert [(row.files, row.empty_files) for row in counts] == [(1, 1)] * 3
    audit = feeds.feed_schema_audit(spark, str(landing)).collect()
    assert sorted(row.status for row in audit) == ["missing", "missing", "ok"]


def test_stream_writes_risk_record_once_for_date_with_only_empty_files(
    run, landing, warehouse, tmp_path
):
    args = (
        "--job",
        "risks",
        "--root",
        warehouse.root,
        "--landing",
        landing,
        "--checkpoint",
        tmp_path / "state",
    )
    write_landing_files(landing, EMPTY_FILES)
    run("stream", *args)
    initial_files = data_files(warehouse, tables.RISK_RECORDS)
    write_landing_files(
        landing, {"catalog/run_date=2025-11-03/source=active/empty.txt": ""}
    )
    run("stream", *args)
    assert [
        row.critical_count
        for row in warehouse.read_in_order(tables.RISK_RECORDS).collect()
    ] == [2, 0, 0]
    assert initial_files < data_files(warehouse, tables.RISK_RECORDS)


def test_missing_feed_is_treated_as_empty(run, landing, warehouse):
    (stats,) = run(
        "nightly", "--root", warehouse.root, "--data", landing, "--dates", RUN_DATE
    )
    assert (stats["flux_count"], stats["flare_class"], stats["alert_fired"]) == (
        0,
        "A",
        True,
    )


def test_missing_data_directory_raises(run, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "nightly",
            "--root",
            warehouse.root,
            "--data",
            tmp_path / "missing",
            "--dates",
            RUN_DATE,
        )


def test_streamed_files_can_be_backfilled_from_bronze(
    run, landing, warehouse, tmp_path
):
    run(
        "stream",
        "--root",
        warehouse.root,
        "--landing",
        landing,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    (stats,) = run("backfill", "--root", warehouse.root, "--first", RUN_DATE)
    assert (stats["positioned"], stats["critical_count"]) == (2, 2)


def test_stream_populates_all_dashboard_panels(run, landing, warehouse, tmp_path):
    checkpoint = tmp_path / "checkpoint"
    run(
        "stream",
        "--root",
        warehouse.root,
        "--landing",
        landing,
        "--checkpoint",
        checkpoint,
        "--files-per-batch",
        1,
    )
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 2
    panels = {panel: run("show", panel, "--root", warehouse.root) for panel in PANELS}
    assert all(panels.values())
    assert panels["summary"][0]["critical_count"] == len(panels["recommendations"]) == 2


def test_backfill_refreshes_summary(spark, run, warehouse):
    for name, records in {
        "first": RECORDS,
        "corrected": [*RECORDS, record(make_tle_lines("3"))],
    }.items():
        import_bronze(warehouse, make_dataframe(spark, "bronze_satellites", records))
        run("backfill", "--root", warehouse.root, "--name", name)
    (summary,) = run("show", "summary", "--root", warehouse.root)
    assert (
        summary["total_conjunctions"]
        == len(run("show", "conjunctions", "--root", warehouse.root))
        == 6
    )


def test_streaming_jobs_ingest_json_and_parquet_sources(
    spark, run, warehouse, tmp_path
):
    feed = make_asteroid_feed(
        {
            "2025-11-01": [
                make_asteroid("1"),
                make_asteroid("2", is_potentially_hazardous_asteroid=True),
            ]
        }
    )
    landing = write_landing_files(
        tmp_path / "landing", {"asteroids/fetched_date=2025-11-01/page.json": feed}
    )
    make_dataframe(
        spark, "run_metrics", [make_metric_point(1, 0, "errors")] * 2
    ).write.parquet(str(landing / "run_metrics.parquet"))
    for job in ("watchlist", "metrics"):
        run(
            "stream",
            "--job",
            job,
            "--root",
            warehouse.root,
            "--landing",
            landing,
            "--checkpoint",
            tmp_path / job,
        )
    assert [row.id for row in warehouse.read(tables.ASTEROID_WATCHLIST).collect()] == [
        "2"
    ]
    assert [row.points for row in warehouse.read(tables.METRIC_WINDOWS).collect()] == [
        1,
        1,
    ]


def test_trained_model_scores_stored_positions(spark, run, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path,
        past_encounters=[make_encounter(n, n / 4, int(n < 40)) for n in range(200)],
    )
    positions = [
        position("1", 7000.0),
        position("2", 7001.0),
        position("3", 8000.0),
        position("4", 8040.0),
    ]
    warehouse.replace(
        tables.SILVER_POSITIONS, make_dataframe(spark, "satellite_positions", positions)
    )
    run("train", "--data", data_dir, "--model", tmp_path / "model")
    (stats,) = run("score", "--root", warehouse.root, "--model", tmp_path / "model")
    scores = {
        row.risk_level: row.pc
        for row in warehouse.read(tables.COLLISION_SCORES).collect()
    }
    assert stats["scored"] == 4
    assert stats["highest_pc"] == scores["CRITICAL"] > 0.5 > scores["SAFE"]


def test_nightly_run_with_model_adds_collision_probability_to_recommendations(
    run, landing, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        past_encounters=[make_encounter(n, n / 4, int(n < 40)) for n in range(200)],
    )
    run("train", "--data", data_dir, "--model", tmp_path / "model")
    run(
        "nightly",
        "--root",
        warehouse.root,
        "--data",
        landing,
        "--model",
        tmp_path / "model",
    )
    assert [
        row["pc"] > 0.5
        for row in run("show", "recommendations", "--root", warehouse.root)
    ] == [True, True]


def test_training_on_single_class_raises(run, tmp_path):
    data_dir = write_tables(
        tmp_path, past_encounters=[make_encounter(1, 5.0, 1), make_encounter(2, 40.0)]
    )
    with pytest.raises(ValueError, match="No model was saved"):
        run("train", "--data", data_dir, "--model", tmp_path / "model")


def test_radar_observations_are_screened_against_stored_positions(
    spark, run, warehouse, tmp_path
):
    warehouse.replace(
        tables.SILVER_POSITIONS,
        make_dataframe(spark, "satellite_positions", [position("1", 7000.0)]),
    )
    observations_df = make_dataframe(
        spark,
        "radar_observations",
        [
            make_radar_observation(1, 7000.5, 0.3),
            make_radar_observation(2, 7005.0, 0.3),
        ],
    )
    observations_df.write.parquet(str(tmp_path / "echoes"))
    (stats,) = run(
        "radar", "--root", warehouse.root, "--observations", tmp_path / "echoes"
    )
    assert (stats["matched"], stats["new_objects"], stats["new_critical"]) == (1, 1, 1)


def test_health_counts_runs_and_failures_of_write_commands(run, warehouse, tmp_path):
    for _ in range(2):
        with pytest.raises(FileNotFoundError):
            run("nightly", "--root", warehouse.root, "--data", tmp_path / "missing")
    run("backfill", "--root", warehouse.root)
    run("show", "trends", "--root", warehouse.root)
    runs, failures = Counter(), Counter()
    for row in run("health", "--root", warehouse.root):
        runs[row["component"]] += row["invocations"]
        failures[row["component"]] += row["errors"]
        assert row["avg_duration_ms"] > 0
    assert (dict(runs), dict(failures)) == (
        {"nightly": 2, "backfill": 1},
        {"nightly": 2, "backfill": 0},
    )


def test_monitoring_failure_does_not_mask_job_error(warehouse, caplog):
    write_landing_files(
        Path(warehouse.root), {"ops": "a file where a folder should be"}
    )
    with pytest.raises(KeyError), monitored(warehouse, "nightly"):
        raise KeyError
    assert "could not be stored" in caplog.text


def test_computes_positions_from_imported_bronze_json_arrays(
    spark, run, warehouse, tmp_path
):
    records = [
        {name.title(): value for name, value in row.items() if isinstance(value, str)}
        for row in RECORDS
    ]
    write_landing_files(tmp_path, {"array.json": json.dumps(records, indent=2)})
    import_bronze(
        warehouse, read_satellite_arrays(spark, str(tmp_path / "array.json"), RUN_DATE)
    )
    (stats,) = run("positions", "--root", warehouse.root, "--dates", RUN_DATE)
    assert (stats["clean_rows"], stats["quarantined_rows"]) == (2, 0)


def test_named_query_writes_parquet(spark, run, odd_dir, tmp_path):
    run("query", "orbital_density", "--data", odd_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "run_date",
        "altitude_band",
        "satellite_count",
    ]
