from __future__ import annotations

import math

import numpy as np
import pytest

from orbitscreen.jobs.radar import ingest_radar
from orbitscreen.operators.radar import screen_uncatalogued_objects
from orbitscreen.sources import tables
from tests.builders import make_radar_observation, make_dataframe, position, read_rows
from tests.workload import workload


def test_matching_uses_per_observation_uncertainty(spark, warehouse):
    catalog_rows = [
        position("1", 7000.0),
        position("1", 7000.0),
        position("2", 8000.0),
        position("3", 9000.0),
    ]
    cases = [
        (make_radar_observation(1, 7000.05, 0.05), "matched", "1"),
        (make_radar_observation(2, 7000.5, 0.05, "SOUTH"), "uncatalogued", "R-2"),
        (make_radar_observation(3, 7000.1, 0.05, " north"), "repeated", "1"),
        (make_radar_observation(4, 8100.0, 50.0), "matched", "2"),
        # Two stations each observe two objects, only one of which is in the catalog.
        *(
            (make_radar_observation(5 + n, 9000.0, 0.5, station), "matched", "3")
            for n, station in enumerate(("A", "B"))
        ),
        *(
            (make_radar_observation(7 + n, 9001.0, 0.5, station), "uncatalogued", "R-7")
            for n, station in enumerate(("A", "B"))
        ),
        # A high-uncertainty observation between two precise ones is assigned to the nearer one without merging them.
        (make_radar_observation(9, 12000.0, 0.02), "uncatalogued", "R-9"),
        (make_radar_observation(10, 12000.4, 0.02), "uncatalogued", "R-10"),
        (make_radar_observation(11, 12000.3, 5.0, "SOUTH"), "uncatalogued", "R-10"),
        (make_radar_observation(12, math.nan, 0.1), "unusable", None),
        (make_radar_observation(13, 7000.0, 0.0), "unusable", None),
    ]
    observations_df = make_dataframe(
        spark, "radar_observations", [case[0] for case in cases] * 2
    )
    ingest_radar(
        warehouse,
        observations_df,
        make_dataframe(spark, "satellite_positions", catalog_rows),
    )

    actual = (
        warehouse.read(tables.RADAR_OBSERVATIONS).orderBy("observation_id").collect()
    )
    assert [(row.status, row.satellite_number) for row in actual] == [
        case[1:] for case in cases
    ]
    (conjunction,) = (
        warehouse.read(tables.RADAR_CONJUNCTIONS)
        .filter("target_number = 'R-2'")
        .collect()
    )
    assert (
        conjunction.threat_number,
        conjunction.risk_level,
        conjunction.distance_km,
    ) == ("1", "CRITICAL", pytest.approx(0.5))


def test_only_pairs_with_duplicate_satellite_numbers_are_sorted_and_shuffled(spark):
    dense_rows = [position(str(n), 7000 + n / 100) for n in range(300)]
    catalog_df = make_dataframe(
        spark,
        "satellite_positions",
        [*dense_rows, dense_rows[1], position("0", 7010.0)],
    )
    uncatalogued_df = make_dataframe(
        spark,
        "satellite_positions",
        [position(f"R-{n}", 7011 + n / 100) for n in range(100)],
    )
    uncatalogued_df = uncatalogued_df.select(
        "run_date", "satellite_number", "x_km", "y_km", "z_km", "satellite_name"
    )
    with workload(spark) as metrics:
        conjunctions = screen_uncatalogued_objects(
            uncatalogued_df, catalog_df
        ).collect()
    distances = {
        (row.target_number, row.threat_number): row.distance_km for row in conjunctions
    }
    assert len(conjunctions) == len(distances) == 100 * (300 + 99)
    assert distances["R-0", "0"] == pytest.approx(1)
    assert metrics.shuffled_rows < len(conjunctions) / 5
