"""Test the ephemeris distance join against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random
from orbitscreen.operators.octants import PAIRS_PER_BATCH, find_close_number_pairs
from tests.builders import night
from tests.compare import assert_same_rows

POINTS_SCHEMA = "run_date DATE, hour INT, satellite_number STRING, x_km DOUBLE, y_km DOUBLE, z_km DOUBLE"


def test_pairs_across_cell_boundaries_are_found_exactly_once(spark):
    rng = Random(1)
    points = [[rng.uniform(-120, 120) for _ in range(3)] for _ in range(400)]
    points += [
        [rng.choice((-50.0, -25.0, -0.0, 0.0, 25.0, 50.0)) for _ in range(3)]
        for _ in range(100)
    ]
    points += [
        [x, 0.0, 0.0] for x in (1e30, -1e30, math.nan, math.inf) for _ in range(4)
    ]
    rows = [(night(1), n % 2, str(n % 480), *point) for n, point in enumerate(points)]
    expected = [
        {
            "hour": a[1],
            "target_number": min(a[2], b[2]),
            "threat_number": max(a[2], b[2]),
            "distance_km": distance_km,
        }
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
        and a[2] != b[2]
        and (distance_km := math.dist(a[3:], b[3:])) < 50
    ]
    assert_same_rows(
        find_close_number_pairs(
            spark.createDataFrame(rows, POINTS_SCHEMA), 50, ["hour"]
        ),
        expected,
    )


def test_dense_cluster_spanning_multiple_batches_returns_all_pairs(spark):
    num_points = math.isqrt(5 * PAIRS_PER_BATCH)
    points_df = spark.createDataFrame(
        [(night(1), 0, str(n), 7000 + n / 100, 90.0, 90.0) for n in range(num_points)],
        POINTS_SCHEMA,
    )
    counts_df = find_close_number_pairs(points_df, 50, ["hour"]).selectExpr(
        "count(*)", "count(DISTINCT target_number, threat_number)"
    )
    assert tuple(counts_df.first()) == (math.comb(num_points, 2),) * 2
