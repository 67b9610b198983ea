"""Test collision probabilities against numerical integration, and trained models on held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from orbitscreen.operators import collision_model
from orbitscreen.plans import models
from tests.builders import make_encounter, night, position, read_rows, write_tables
from tests.compare import assert_same_rows, collect_rows
from tests.workload import workload

_erf = np.vectorize(math.erf)


def distinct_encounters(data_dir: str) -> dict[int, dict]:
    return {row["encounter_id"]: row for row in read_rows(data_dir, "past_encounters")}


def integrate_pc_by_strips(row: dict, strips: int) -> float | None:
    """Compute a reference Pc with the integration order swapped: erf along the miss vector, thin strips across it."""
    miss_km, sigma_x, sigma_y, hard_body_m = (
        row[name] for name in ("miss_km", "sigma_x_km", "sigma_y_km", "hard_body_m")
    )
    if not math.isfinite(miss_km) or not all(
        0 < (value or 0) < math.inf for value in (sigma_x, sigma_y, hard_body_m)
    ):
        return None
    radius = hard_body_m / 1000
    max_angle = math.asin(min(1, 10 * sigma_y / radius))
    angles = (np.arange(strips) + 0.5) * max_angle / strips
    y_offsets = radius * np.sin(angles)
    half_chord = radius * np.cos(angles)
    chord_probability = (
        _erf((half_chord - miss_km) / sigma_x / 2**0.5)
        + _erf((half_chord + miss_km) / sigma_x / 2**0.5)
    ) / 2
    density = np.exp(-((y_offsets / sigma_y) ** 2) / 2) / sigma_y / math.sqrt(math.tau)
    return float(2 * (chord_probability * density * half_chord).mean() * max_angle)


def assert_pc_is_accurate(spark, input_dir: str, strips: int) -> None:
    encounters = distinct_encounters(input_dir)
    actual = collect_rows(models.covariance_collision_probability(spark, input_dir))
    assert sorted(row["encounter_id"] for row in actual) == sorted(encounters)
    for row in actual:
        expected_pc = integrate_pc_by_strips(encounters[row["encounter_id"]], strips)
        assert row["pc"] == (
            None
            if expected_pc is None
            else pytest.approx(expected_pc, rel=1e-4, abs=5e-16)
        )


def test_covariance_probability(spark, data_dir):
    assert_pc_is_accurate(spark, data_dir, strips=200)


def test_covariance_probability_across_extreme_sigma_to_radius_ratios(spark, tmp_path):
    sigmas = (1e-4, 3e-3, 0.1, 1.0, 1e5)
    miss_cases = ((0, 0), (0.7, 0), (1, -2), (1, 0), (1, 5))
    rows = [
        make_encounter(
            n,
            max(0.0, base_km + z * sigma_x),
            sigma_x_km=sigma_x,
            sigma_y_km=sigma_y,
            hard_body_m=1000.0,
        )
        for n, (sigma_x, sigma_y, (base_km, z)) in enumerate(
            product(sigmas, sigmas, miss_cases)
        )
    ]
    assert_pc_is_accurate(
        spark, write_tables(tmp_path, past_encounters=rows), strips=40_000
    )


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_training_is_independent_of_holdout_labels_and_row_order(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    rows = read_rows(input_dir, "past_encounters")[::-1]
    cutoff = max(row["run_date"] for row in rows) - timedelta(90)
    relabelled = [
        (
            row | {"confirmed": int(row["confirmed"] != 1)}
            if row["run_date"] > cutoff
            else row
        )
        for row in rows
    ]
    input_dirs = (input_dir, write_tables(tmp_path, past_encounters=relabelled))
    original_scores, relabelled_scores = (
        collect_rows(models.collision_model_training(spark, path).drop("confirmed"))
        for path in input_dirs
    )
    assert original_scores and all(0 < row["pc"] < 1 for row in original_scores)
    assert_same_rows(original_scores, relabelled_scores)


def test_probability_is_null_with_single_class_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        past_encounters=[
            make_encounter(1, 5.0, 1, night(-200)),
            make_encounter(2, 9.0, None, night(-100)),
            make_encounter(3, 7.0, 1),
        ],
        satellite_positions=[position("1", 7000.0), position("2", 7001.0)],
    )
    assert collect_rows(models.collision_model_training(spark, input_dir)) == [
        {"encounter_id": 3, "confirmed": 1, "pc": None}
    ]
    assert [
        row["pc"]
        for row in collect_rows(models.collision_model_scoring(spark, input_dir))
    ] == [None, None]


@pytest.fixture(scope="module")
def scores(spark, data_dir) -> list[dict]:
    return collect_rows(models.collision_model_scoring(spark, data_dir))


def test_fit_fills_partitions_before_adding_tasks(spark):
    feature_exprs = (
        f"double(id % 97) AS {name}"
        for name in collision_model.FEATURES
        if name != "altitude_band"
    )
    training_df = spark.range(0, 150_000, 1, 2).selectExpr(
        "id AS encounter_id",
        "int(id % 97 < 20) AS confirmed",
        "string(NULL) AS altitude_band",
        *feature_exprs,
    )
    with workload(spark) as metrics:
        model = collision_model.fit(training_df)
    assert metrics.widest_stage_tasks == 12
    assert (
        collision_model.with_pc(training_df, model)
        .selectExpr("avg(int(round(pc) = confirmed))")
        .first()[0]
        > 0.97
    )


@pytest.mark.parametrize(
    ("motions", "regime_count"), [([15.1] * 3, 1), ([15.1, 15.1, 1.0], 2)]
)
def test_regime_clustering_with_fewer_distinct_orbits_than_clusters(
    spark, tmp_path, motions, regime_count
):
    rows = [
        position(str(n), None, mean_motion=motion)
        for n, motion in enumerate(motions)
        for _ in range(3 + 4 * n)
    ]
    rows += [position("", 7000.0), position("X", 7000.0, inclination=math.nan)]
    actual = collect_rows(
        models.orbit_regime_clustering(
            spark, write_tables(tmp_path, satellite_positions=rows)
        )
    )
    assert len(actual) == len(motions)
    assert len({row["regime"] for row in actual}) == regime_count
    assert len({(row["mean_motion"], row["regime"]) for row in actual}) == regime_count
