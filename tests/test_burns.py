"""Validate recommended burns by integrating the equations of motion with and without them."""

from __future__ import annotations

import numpy as np
import pytest

from orbitscreen.operators import burns as burn_search
from orbitscreen.operators.burns import DIRECTIONS
from tests.builders import make_tle_lines, record

GM = 398600.8
STEP_SECONDS = 20
BASE_ELEMENTS = {
    "epoch": "25305.00000000",
    "drag": " 00000+0",
    "eccentricity": 10,
    "perigee": 0,
    "anomaly": 0,
}

PAIRS = {
    "docked": ({"node": 10}, {"node": 10}),
    "trailing": ({"node": 50}, {"node": 50, "anomaly": 0.05}),
    "drifting apart": ({"node": 90}, {"node": 90, "anomaly": 0.01, "motion": 15.06}),
    "geostationary": (
        {"inclination": 0.1, "motion": 1.0027},
        {"inclination": 0.11, "motion": 1.0027},
    ),
    "crossing": (
        {"node": 200, "inclination": 2},
        {"node": 20, "inclination": 3, "anomaly": 180},
    ),
    "re-entering": ({"node": 300, "drag": " 90000-1", "motion": 16.4},) * 2,
}
RECORDS = {
    name: [
        record(make_tle_lines(f"{n}{suffix}", **BASE_ELEMENTS | overrides))
        for suffix, overrides in zip("AB", pair)
    ]
    for n, (name, pair) in enumerate(PAIRS.items())
}


def get_delta_v(burn: dict) -> np.ndarray:
    return np.array([burn[f"{axis}_ms"] for axis in DIRECTIONS]) / 1000


def compute_local_axes(positions: np.ndarray, velocities: np.ndarray) -> np.ndarray:
    normals = np.cross(positions, velocities)
    axes = np.stack([positions, np.cross(normals, positions), normals], axis=1)
    return axes / np.linalg.norm(axes, axis=-1, keepdims=True)


def test_pruned_search_matches_exhaustive_search_with_fewer_evaluations(monkeypatch):
    rng = np.random.default_rng(1)
    mean_motion = np.full(6, 0.0011)
    seconds = np.tile(np.arange(6 * 3600.0, 72 * 3600 + 1, 300), (len(mean_motion), 1))
    amplitude, phase = rng.uniform(0, 8, (2, 3, len(mean_motion), 1))
    separations = amplitude * np.sin(mean_motion[:, None] * seconds + phase)
    separations[1] += rng.uniform(-5e-4, 5e-4, (len(mean_motion), 1)) * seconds
    velocity_directions = np.zeros_like(separations)
    velocity_directions[1:, ::2, ::19] = np.sqrt(0.5)
    original_interval = burn_search._interval
    interval_counts = []

    def spy_on_interval(*args):
        low, high = original_interval(*args)
        interval_counts.append(low.size)
        return low, high

    def search_exhaustively(
        samples, pair_indices, burn_times, directions, magnitudes, active_constraints
    ):
        all_samples = samples.at(pair_indices, None, None, slice(None))
        low, high = burn_search._compute_infeasible_intervals(
            all_samples, burn_times[..., None, None], directions[..., None]
        )
        while (
            (next_magnitudes := (high * (low <= magnitudes[..., None])).max(axis=-1))
            > magnitudes
        ).any():
            np.maximum(magnitudes, next_magnitudes, out=magnitudes)
        return np.divmod(
            magnitudes.reshape(len(magnitudes), -1).argmin(axis=1), magnitudes.shape[2]
        )

    def find_min_magnitudes():
        return np.linalg.norm(
            burn_search._search(
                seconds, mean_motion, separations, velocity_directions, 0, 30
            )[:, 1:],
            axis=1,
        )

    monkeypatch.setattr(burn_search, "_interval", spy_on_interval)
    pruned_magnitudes = find_min_magnitudes()
    pruned_evaluations = sum(interval_counts)
    monkeypatch.setattr(burn_search, "_cheapest", search_exhaustively)
    assert np.isfinite(pruned_magnitudes).all() and pruned_magnitudes == pytest.approx(
        find_min_magnitudes(), rel=1e-5
    )
    assert pruned_evaluations < sum(interval_counts) / 10
