"""Helpers to run SQL in DuckDB and compare results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orbitscreen.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            if Path(path := input_path(data_dir, table_name)).exists():
                connection.read_parquet(path).create_view(table_name)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def pair_key(row: dict) -> tuple:
    return row["run_date"], row["target_number"], row["threat_number"]


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    abs_tol: float = 1e-14,
) -> None:
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, abs_tol
        ), f"\n found  {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, abs_tol: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(expected, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values()), abs_tol
        )
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, abs_tol) for pair in zip(actual, expected)
        )
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected
