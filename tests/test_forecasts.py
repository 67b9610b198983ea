"""Test continuous screening, the globe view and forecast verification against row-by-row reference implementations."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from orbitscreen.operators.globe import sidereal_degrees
from tests.builders import make_tle_lines, read_rows, record, write_tables


@pytest.fixture(scope="module")
def swarm_dir(tmp_path_factory) -> str:
    """Write a bronze table of orbits that cross at a wide range of angles and return the data directory.

    Includes a dense orbital shell, plus orbits of varying eccentricity that meet at one point at irregular times.
    """
    rng, tles = Random(1), []
    for n in range(60):
        plane_elements = {
            "inclination": rng.uniform(0, 180),
            "node": rng.uniform(0, 360),
        }
        tles.append(
            make_tle_lines(
                f"S{n}", eccentricity=100, anomaly=rng.uniform(0, 360), **plane_elements
            )
        )
    for n in range(60):
        eccentricity = rng.choice((0.00001, 0.01, 0.2, 0.7))
        epoch = f"25305.{1234567 + n // 6 * 9876543:08d}"
        shape_elements = {
            "eccentricity": round(eccentricity * 1e7),
            "motion": 14 * (1 - eccentricity) ** 1.5,
        }
        tles.append(
            make_tle_lines(
                f"M{n}",
                epoch,
                inclination=rng.uniform(1, 179),
                perigee=0,
                anomaly=0,
                **shape_elements,
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("swarm"), bronze_satellites=list(map(record, tles))
    )


def test_sidereal_time_matches_published_example(spark):
    # Vallado, Fundamentals of Astrodynamics and Applications, example 3-5.
    degrees = (
        spark.range(1)
        .select(sidereal_degrees(lit(datetime(1992, 8, 20, 12, 14, tzinfo=UTC))))
        .first()[0]
    )
    assert degrees == pytest.approx(152.578788, abs=1e-5)
