"""Test element set history results and shuffle volume, with and without skewed keys."""

from __future__ import annotations

import pytest

from orbitscreen.operators import elements, ordering
from orbitscreen.plans import catalog, catalog_sql
from orbitscreen.runtime import get_target_parallelism
from tests.builders import make_tle_lines, make_dataframe, night, record, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.workload import workload


def make_catalog_record(
    satellite_number: str,
    epoch_day: int,
    day_offset: int,
    motion: float = 15.0,
    landed_minutes: float = 5,
) -> dict:
    """Build a synthetic bronze catalog record."""
    tle_lines = make_tle_lines(
        satellite_number, f"25{epoch_day:03}.50000000", motion=motion
    )
    return record(tle_lines, night(day_offset), landed_minutes=landed_minutes)


@pytest.mark.parametrize("repeats", [0, 2 * ordering.CROWDED_ROWS])
def test_records_are_shuffled_once_and_skewed_keys_are_preaggregated(
    spark, tmp_path, repeats
):
    rows = [
        make_catalog_record(str(number), 300 + day, day)
        for number in range(50)
        for day in range(20)
    ]
    input_dir = write_tables(
        tmp_path,
        bronze_satellites=rows + [make_catalog_record("HOT", 300, 0)] * repeats,
    )
    with workload(spark) as metrics:
        assert_same_rows(
            catalog.element_set_history(spark, input_dir),
            run_sql(catalog_sql.ELEMENT_SET_HISTORY, input_dir),
        )
    assert metrics.shuffled_rows < 1.2 * len(rows)


@pytest.mark.parametrize("crowded_rows", [0, 10, 1_000])
def test_edge_case_history_is_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, crowded_rows
):
    monkeypatch.setattr(ordering, "CROWDED_ROWS", crowded_rows)
    rows = [make_catalog_record("2", 100 + day // 2, day) for day in range(20)] + [
        make_catalog_record("", 300, 0),
        make_catalog_record("3", 300, 0),
    ]
    for number in "12":
        rows += [make_catalog_record(number, 300, day) for day in (0, 0, 2)]
        rows += [
            make_catalog_record(number, 300, 2, motion=15.1),
            make_catalog_record(number, 300, 1, motion=15.2),
            make_catalog_record(number, 299, 3),
        ]
        rows += [
            make_catalog_record(number, 301, 4, motion=14.9, landed_minutes=9),
            make_catalog_record(number, 301, 4),
        ]
    # Inject synthetic null and malformed values.
    invalid_overrides = (
        {"satellite_number": None},
        {"raw_line_1": None},
        {"raw_line_1": ""},
        {"raw_line_1": "1     1U unreadable"},
    )
    rows += [
        make_catalog_record("1", 302, 5) | override for override in invalid_overrides
    ]
    rows += [
        make_catalog_record("4", 302, 5) | {column: None}
        for column in ("raw_line_2", "run_date", "landed_at")
    ]
    input_dir = write_tables(tmp_path, bronze_satellites=rows)
    assert_same_rows(
        catalog.element_set_history(spark, input_dir),
        run_sql(catalog_sql.ELEMENT_SET_HISTORY, input_dir),
    )
    assert elements.build_element_set_history(
        make_dataframe(spark, "bronze_satellites", [])
    ).isEmpty()


@pytest.mark.parametrize("rows_per_key", [2, 200])
def test_skewed_key_detection_is_stable_as_row_count_grows(
    spark, monkeypatch, rows_per_key
):
    monkeypatch.setattr(ordering, "CROWDED_ROWS", 0)
    num_keys = 20 * get_target_parallelism(spark)
    df = spark.range(num_keys * rows_per_key).selectExpr(
        f"if(id % 5 = 0, -1, id % {num_keys}) AS key"
    )
    assert ordering.find_skewed_keys(df, "key") == [-1]
