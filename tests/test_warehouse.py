from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest

from orbitscreen.sources.warehouse import Table, Warehouse
from tests.builders import night
from tests.faults import data_files, stops_after_writing

NOTES = Table(
    "test/notes", "run_date DATE, id INT, text STRING", key=("run_date", "id")
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        [(night(day), *values) for day, *values in rows], NOTES.schema
    )


def stored(warehouse, table=NOTES, partitions=None) -> list[tuple]:
    rows = warehouse.read(table, partitions).collect()
    return sorted(((row.run_date - night(0)).days, row.id, row.text) for row in rows)


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.read(NOTES).dtypes == [
        ("run_date", "date"),
        ("id", "int"),
        ("text", "string"),
    ]
    assert stored(warehouse) == []


@pytest.mark.parametrize(
    "table", [NOTES, replace(NOTES, format="json")], ids=["parquet", "json"]
)
def test_replace_overwrites_only_target_partitions_and_clears_those_without_rows(
    warehouse, notes, table
):
    warehouse.replace(table, notes((0, 1, "kept"), (1, 1, "old"), (2, 1, "old")))
    files_before = data_files(warehouse, table, night(0))
    for _ in range(2):
        warehouse.replace(
            table, notes((1, 2, ""), (1, 3, None)), [night(1), night(2), night(3)]
        )
        assert stored(warehouse, table) == [(0, 1, "kept"), (1, 2, ""), (1, 3, None)]
    assert data_files(warehouse, table, night(0)) == files_before
    assert stored(warehouse, table, [night(0), night(2), night(9)]) == [(0, 1, "kept")]


def test_insert_new_appends_only_missing_keys(warehouse, notes):
    warehouse.insert_new(NOTES, notes((0, 1, "first")), [night(0)])
    files_before = data_files(warehouse, NOTES)
    warehouse.insert_new(NOTES, notes((0, 1, "second"), (0, 2, "second")), [night(0)])
    assert stored(warehouse) == [(0, 1, "first"), (0, 2, "second")]
    assert files_before < data_files(warehouse, NOTES)


def test_upsert_merges_by_key_preserves_other_partitions_and_cleans_up_staging(
    warehouse, notes
):
    warehouse.upsert(NOTES, notes((0, 1, "old"), (1, 1, "old"), (1, 2, "old")))
    files_before = data_files(warehouse, NOTES, night(0))
    for _ in range(2):
        warehouse.upsert(NOTES, notes((1, 2, "new"), (2, 1, "new")))
        assert stored(warehouse) == [
            (0, 1, "old"),
            (1, 1, "old"),
            (1, 2, "new"),
            (2, 1, "new"),
        ]
    assert data_files(warehouse, NOTES, night(0)) == files_before
    assert not list(Path(warehouse.root, "_staging").iterdir())


def test_next_merge_recovers_interrupted_partition_swap(warehouse, notes):
    warehouse.upsert(NOTES, notes((0, 1, "old"), (0, 2, "old")))
    with stops_after_writing(NOTES):
        warehouse.upsert(NOTES, notes((0, 2, "new")))
    # Simulate the worst case: a crash after the old files are deleted but before the new ones are in place.
    for file in data_files(warehouse, NOTES):
        file.unlink()
    warehouse.upsert(NOTES, notes((5, 1, "other")))
    assert stored(warehouse) == [(0, 1, "old"), (0, 2, "new"), (5, 1, "other")]


def test_truncated_pending_merge_marker_is_ignored(warehouse, notes):
    warehouse.upsert(NOTES, notes((0, 1, "old")))
    Path(warehouse.path(NOTES), "_pending_merge").write_text('{"staging": "/nowh')
    warehouse.upsert(NOTES, notes((0, 2, "new")))
    assert stored(warehouse) == [(0, 1, "old"), (0, 2, "new")]


def test_registered_table_is_readable_via_sql_and_path(spark, warehouse, notes):
    warehouse.replace(NOTES, notes((0, 1, "a"), (1, 2, "b")))
    warehouse.register(NOTES)
    assert (
        spark.sql("SELECT text FROM test_notes WHERE run_date = '2025-11-02'")
        .first()
        .text
        == "b"
    )
    assert spark.read.parquet(warehouse.path(NOTES)).count() == 2


def test_register_supports_relative_root_with_special_characters(
    spark, notes, tmp_path
):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "it's here"))
    warehouse.replace(NOTES, notes((0, 1, "found")))
    warehouse.register(NOTES)
    assert spark.table("test_notes").first().text == "found"
