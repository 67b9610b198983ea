from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from orbitscreen.operators import positions
from tests import odd_tables
from tests.builders import make_tle_lines, make_dataframe, record
from tests.compare import collect_rows


@pytest.mark.parametrize(
    "changes",
    [
        {"motion": 0},
        {"motion": 18},
        {"eccentricity": 9999999},
        {"epoch": "25200.00000000", "drag": " 50000-1", "motion": 16.3},
        {"epoch": "25304.5000000 "},
        {"drag": " 1000-03"},
    ],
)
def test_invalid_or_malformed_tles_are_quarantined(spark, changes):
    bronze_df = make_dataframe(
        spark,
        "bronze_satellites",
        [record(make_tle_lines("1", **changes)), record(make_tle_lines("2"))],
    )
    snapshot_df = positions.build_position_snapshot(bronze_df)
    assert [
        (row.satellite_number, row.quarantine_reason)
        for row in positions.quarantined(snapshot_df).collect()
    ] == [("1", "SGP4_error")]
    assert [row.satellite_number for row in positions.clean(snapshot_df).collect()] == [
        "2"
    ]


def test_positions_are_independent_of_partitioning(spark):
    bronze_df = make_dataframe(
        spark, "bronze_satellites", odd_tables.make_bronze_rows()
    )
    single_partition_rows, multi_partition_rows = (
        collect_rows(
            positions.clean(positions.build_position_snapshot(bronze_df.repartition(n)))
        )
        for n in (1, 16)
    )
    assert sorted(map(repr, single_partition_rows)) == sorted(
        map(repr, multi_partition_rows)
    )


def random_orbit(rng: Random, satellite_number: str) -> dict:
    mean_motion, eccentricity = rng.choice(
        [(15.2, 1500), (15.3, 200000), (16.2, 900), (2.006, 7400000), (6.0, 4600000)]
    )
    angles = {name: rng.uniform(0, 360) for name in ("node", "perigee", "anomaly")}
    elements = {
        "inclination": rng.uniform(0, 110),
        "eccentricity": eccentricity,
        "motion": mean_motion,
    }
    return record(
        make_tle_lines(
            satellite_number,
            drag=rng.choice([" 10000-3", " 20000-2"]),
            **elements,
            **angles,
        )
    )
