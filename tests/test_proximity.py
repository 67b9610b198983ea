"""Test grid joins against brute-force results on typical and heavily skewed input."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from orbitscreen import runtime
from orbitscreen.functions import curve
from orbitscreen.functions.scales import RISK_LEVELS
from orbitscreen.operators import grid, neighbours, proximity, screening
from orbitscreen.plans import (
    advice,
    advice_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    screening_sql,
)
from tests.builders import make_dataframe, night, position, write_tables
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.workload import workload

# Generate values near zero, near cell boundaries, and far outside the cell index range.
coordinates = st.builds(
    lambda centre, offset: centre + offset,
    st.sampled_from([0.0, 0.0, 0.0, 250.0, 3e9, -1e150]),
    st.one_of(st.integers(-6, 6).map(lambda n: 10.0 * n), st.floats(-40, 40)),
)
satellite_numbers = st.sampled_from(["", "1", "01", "A", "B", "C"])
positions = st.builds(
    position,
    satellite_numbers,
    coordinates,
    coordinates,
    coordinates,
    st.sampled_from([night(0), night(1)]),
)


def count_pair_distances(conjunctions_df) -> Counter:
    return Counter(
        tuple(row.values())
        for row in collect_rows(
            conjunctions_df.select(*screening.PAIR_KEYS, "distance_km")
        )
    )


@pytest.fixture
def skewed(monkeypatch) -> list[dict]:
    """Shrink the block size and return a dense cluster at a cell corner, many duplicates and a key with many positions."""
    monkeypatch.setattr(grid, "CENSUS_SHARE", 1.0)
    monkeypatch.setattr(grid, "BLOCK_POINTS", 8)
    monkeypatch.setattr(proximity, "COPIES_PER_ROW", 7)
    rng = Random(1)
    dense_rows = [
        position(f"C{n}", *(centre + rng.uniform(-45, 45) for centre in (7000, 0, 0)))
        for n in range(100)
    ]
    hot_key_rows = [
        position("", rng.uniform(6800, 7200), rng.uniform(-200, 200), name="X DEB")
        for _ in range(100)
    ]
    return (
        dense_rows
        + hot_key_rows
        + [position("HOT", 7001.0, 2.0, 3.0)] * 100
        + [position("TWIN", 7001.0, 2.0, 3.0)] * 3
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (gold.risk_summary, gold_sql.RISK_SUMMARY),
        (gold.most_dangerous_satellites, gold_sql.MOST_DANGEROUS_SATELLITES),
        (advice.risk_scoring, advice_sql.RISK_SCORING),
        (advice.avoidance_planning, advice_sql.AVOIDANCE_PLANNING),
        (history.shell_risk_rates, history_sql.SHELL_RISK_RATES),
        (history.family_conjunction_matrix, history_sql.FAMILY_CONJUNCTION_MATRIX),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_preaggregated_duplicates_count_as_separate_rows(
    spark, skewed, tmp_path, query, sql
):
    input_dir = write_tables(tmp_path, satellite_positions=skewed)
    assert_same_rows(query(spark, input_dir), run_sql(sql, input_dir))


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (screening.debris_threats, screening_sql.DEBRIS_THREAT_SCREENING),
        (neighbours.nearest_neighbours, screening_sql.NEAREST_NEIGHBOUR),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_two_sided_joins_handle_skewed_cells(spark, skewed, tmp_path, operator, sql):
    expected = run_sql(sql, write_tables(tmp_path, satellite_positions=skewed))
    assert_same_rows(
        operator(make_dataframe(spark, "satellite_positions", skewed)), expected
    )


@pytest.mark.parametrize(
    ("block_points", "broadcast_limit"), [(1, 100_000), (150, 0), (100_000, 100)]
)
def test_nearest_neighbours_are_exact_regardless_of_block_boundaries(
    spark, skewed, tmp_path, monkeypatch, block_points, broadcast_limit
):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(neighbours, "CUBE_POINTS", 20)
    monkeypatch.setattr(grid, "BLOCK_POINTS", 200)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = Random(2)
    rows = skewed + [position("ALONE", 7000.0 + n, day=night(9)) for n in range(3)]
    for n in range(1_500):
        scale = rng.choice((0.01, 1.0, 300.0, 1e5))
        rows.append(
            position(
                f"R{n % 1_200}",
                *(scale * rng.randint(-9, 9) for _ in "xyz"),
                day=night(n % 3),
            )
        )
    expected = run_sql(
        screening_sql.NEAREST_NEIGHBOUR,
        write_tables(tmp_path, satellite_positions=rows),
    )
    assert_same_rows(
        neighbours.nearest_neighbours(
            make_dataframe(spark, "satellite_positions", rows)
        ),
        expected,
    )


def test_z_order_matches_between_spark_and_numpy(spark):
    rng = Random(3)
    points = [
        [rng.uniform(-scale, scale) for _ in "xyz"]
        for scale in (0.0, 1.0, 7e3, 3e5, 1e150) * 40
    ]
    positions_df = make_dataframe(
        spark, "satellite_positions", [position("1", *point) for point in points]
    )
    expected = curve.interleave_bits(curve.indices(np.array(points).T))
    assert [
        z_value for (z_value,) in positions_df.select(curve.z_order()).collect()
    ] == expected.tolist()


def test_nearest_neighbours_handle_duplicates_missing_ids_and_invalid_coordinates(
    spark,
):
    rows = [
        position("1", 7000.0),
        position("1", 7000.0),
        position("1", 9000.0),
        position("", 9002.0),
    ]
    rows += [
        position("2", None),
        position("3", float("nan")),
        position("4", 7000.0, day=night(1)),
    ]
    rows += [position(None, x, day=night(2)) for x in (7000.0, 7003.0)]
    result_df = neighbours.nearest_neighbours(
        make_dataframe(spark, "satellite_positions", rows)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (night(0), "", "1", 2.0),
        (night(0), "1", "", 2.0),
        (night(1), "4", None, None),
        (night(2), None, None, None),
    ]
    assert neighbours.nearest_neighbours(
        make_dataframe(spark, "satellite_positions", [])
    ).isEmpty()


@pytest.mark.parametrize("scale", [0.25, 3.0, 300.0, 1e5])
def test_lower_bounds_never_exceed_distance_to_unresolved_points(scale):
    rng = np.random.default_rng(4)
    points = scale * rng.integers(-20, 20, (3, 1_500))
    points = points[:, np.argsort(curve.interleave_bits(curve.indices(points)))]
    block = slice(200, 1_200)
    is_unresolved = np.ones(1_500, bool)
    is_unresolved[block] = rng.random(1_000) < 0.02
    z_values = curve.interleave_bits(curve.indices(points))
    lower_bounds = neighbours._distance_lower_bounds(
        z_values[block],
        points[:, block],
        ~is_unresolved[block],
        tuple(z_values[block][[0, -1]]),
    )
    distances = np.linalg.norm(
        points[:, block, None] - points[:, None, is_unresolved], axis=0
    )
    assert (lower_bounds <= distances.min(axis=1)).all()
    # Points in the same cell share a Z-order value, and out-of-range points are clamped to the outermost cells.
    assert (
        lower_bounds[~np.isin(z_values[block], z_values[is_unresolved])] > 0
    ).mean() > 0.5


def test_block_interior_points_are_not_shuffled_at_every_grid_level(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    points_per_side = 500
    lattice_df = spark.range(points_per_side**2).selectExpr(
        "DATE '2025-11-01' AS run_date",
        "string(id) AS satellite_number",
        f"10D * (id % {points_per_side}) AS x_km",
        f"10D * (id DIV {points_per_side}) AS y_km",
        "7000D AS z_km",
    )
    with workload(spark) as metrics:
        distance_counts = (
            neighbours.nearest_neighbours(lattice_df)
            .groupBy("distance_km")
            .count()
            .collect()
        )
    assert distance_counts == [(10.0, points_per_side**2)]
    # Each point is shuffled for Z-ordering, the per-satellite bound and the result. Each full grid pass would add a shuffle.
    assert metrics.shuffled_rows < 4 * points_per_side**2


def test_skewed_cell_is_split_into_block_sized_join_keys(spark):
    points_df = spark.range(6000).selectExpr(
        "DATE '2025-11-01' AS run_date",
        "7100D + id / 100 AS x_km",
        "100D AS y_km",
        "100D AS z_km",
    )
    indexed_df = grid.with_home_cell(points_df, "250D")
    sample_df = grid.sample_points(indexed_df)
    assert grid.estimate_occupancy(sample_df, ["run_date"]).is_crowded

    joined_df = grid.join_cells(
        indexed_df,
        indexed_df,
        ["run_date"],
        grid.find_skewed_cells(sample_df, sample_df, ["run_date"]),
    )
    rows_per_key = [
        row["count"] for row in joined_df.groupBy("a.key").count().collect()
    ]
    assert sum(rows_per_key) == 6000**2
    assert max(rows_per_key) < 2 * grid.BLOCK_POINTS**2


def test_duplicates_of_one_pair_are_spread_across_partitions(spark):
    duplicates_df = spark.range(1_000_001).selectExpr(
        "DATE '2025-11-01' run_date",
        "string(least(id, 1)) satellite_number",
        "7000D x_km",
        "0D y_km",
        "0D z_km",
    )
    pairs_df = proximity.find_close_pairs(duplicates_df, 50, itemize=True)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 400_000


def test_radius_and_risk_levels_are_configurable(spark):
    rows = [position(str(x), 7000.0 + x) for x in (0, 1, 6, 75)]
    risk_levels = replace(RISK_LEVELS, edges=(2, 6))
    conjunctions = screening.conjunctions(
        make_dataframe(spark, "satellite_positions", rows), 70, risk_levels
    ).collect()
    assert {row.distance_km: row.risk_level for row in conjunctions} == {
        1: "CRITICAL",
        5: "CAUTION",
        6: "SAFE",
        69: "SAFE",
    }


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        proximity.find_close_pairs(make_dataframe(spark, "satellite_positions", []), 0)
