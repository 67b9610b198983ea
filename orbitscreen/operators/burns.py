"""Find the minimum delta-v single burn that keeps a critical pair at a safe distance.

The orbit model gives the motion without a burn. The Clohessy-Wiltshire equations, valid for near-circular orbits,
give the displacement caused by a small burn of the target. Displacement is linear in the burn, so for a given time
and direction each sampled instant defines one infeasible interval of burn magnitudes. Times and directions are found
by coarse-to-fine search. A few active constraints prune nearly all candidates, so only the candidate with the
smallest lower bound is checked against every instant.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, arrow_udf, col, expr

from orbitscreen.functions.evaluation import evaluate_once
from orbitscreen.functions.geometry import angular_rate
from orbitscreen.functions.orbit import as_matrix, close_passes, model_input, paths_of
from orbitscreen.functions.scales import CAUTION_KM
from orbitscreen.functions.utc import HOUR_SECONDS, MINUTE_SECONDS, midnight
from orbitscreen.functions.vectors import length
from orbitscreen.operators.avoidance import BURN_LEAD_HOURS, HORIZON_HOURS
from orbitscreen.operators.screening import PAIR_KEYS

# Axes of the target's local orbital frame, mapped to their positive and negative direction labels.
DIRECTIONS = {
    "radial": ("radial-out", "radial-in"),
    "along": ("prograde", "retrograde"),
    "normal": ("normal", "anti-normal"),
}

# Separation is sampled every CHECK_SECONDS and at every pass within WATCH_KM, since a burn could make those unsafe.
CHECK_SECONDS = 300
WATCH_KM = 1000

# Above this relative speed a burn can't delay a pass, only displace it laterally.
CROSSING_SPEED_KMS = 0.5

# Coarse grid size (times and directions), number of starting points to refine, and number of refinement steps.
_TIMES = 32
_DIRECTIONS = 64
_STARTS = 4
_STEPS = 12
# Pairs per vectorized batch, and number of active constraints carried over between refinement steps.
_PAIRS_PER_SEARCH, _REMEMBERED = 32, 4


class _Instants(NamedTuple):
    """Sampled instants for a batch of pairs, shaped ``(pairs, instants)``. Vectors have a leading component axis.

    ``slack`` is the squared ``gap`` minus the squared safe distance.
    """

    phase: np.ndarray
    gap: np.ndarray
    course: np.ndarray
    slack: np.ndarray

    def at(self, *index) -> "_Instants":
        return _Instants(*(field[..., *index] for field in self))


def compute_min_delta_v_burns(
    pairs: DataFrame,
    safe_km: float = CAUTION_KM,
    lead_minutes: float = 0,
    safe_from_hours: float = BURN_LEAD_HOURS,
) -> DataFrame:
    """Compute the burn time, direction and delta-v (m/s) for each pair from ``forecast.critical_orbit_pairs``.

    The target may burn in any direction, starting ``lead_minutes`` after midnight. The pair is critical at midnight
    and needs time to separate, so ``safe_km`` is only enforced in the guarded window, from ``safe_from_hours`` to
    the end of the forecast.

    ``miss_km`` and ``closest_second`` describe the closest approach over the whole forecast without a burn, flagged
    ``too_early`` if it precedes the guarded window. ``guarded_miss_km`` is the minimum distance within that window.
    The burn has a component along each of the target's axes, and ``direction`` labels the largest. A pair that stays
    safe without a burn, or re-enters first, gets the direction ``none``.
    """
    earliest_burn = lead_minutes * MINUTE_SECONDS
    window_start = round(safe_from_hours * HOUR_SECONDS)
    if not 0 <= earliest_burn < window_start <= HORIZON_HOURS * HOUR_SECONDS:
        raise ValueError(
            "The lead time must end before the guarded hours begin, and those within the forecast"
        )
    horizon = HORIZON_HOURS * HOUR_SECONDS
    passes = close_passes(
        "target.elements", "threat.elements", midnight("run_date"), horizon, WATCH_KM
    )
    pairs = pairs.withColumn("passes", evaluate_once(passes))
    solution = evaluate_once(
        _min_delta_v_burn(earliest_burn, window_start, safe_km)
    ).alias("found")
    burns = pairs.select(
        *PAIR_KEYS, array_min("passes").alias("closest"), solution
    ).select(*PAIR_KEYS, "closest", "found.*")

    component_cols = [f"{axis}_ms" for axis in DIRECTIONS]
    signed_components = (
        f"({sign}{axis}_ms + 0, '{name}')"
        for axis, names in DIRECTIONS.items()
        for name, sign in zip(names, "+-")
    )
    burns = burns.selectExpr(
        "*",
        *(
            f"1000 * coalesce(burn[{i}], 0) AS {name}"
            for i, name in enumerate(component_cols, 1)
        ),
    )
    return burns.selectExpr(
        *PAIR_KEYS,
        "closest.miss_km",
        "closest.second AS closest_second",
        f"closest.second < {window_start} AS too_early",
        "guarded_miss_km",
        f"burn[0] / {MINUTE_SECONDS} AS burn_minute",
        f"if(burn IS NULL, 'none', greatest({', '.join(signed_components)}).col2) AS direction",
        *component_cols,
        f"{length(component_cols)} AS delta_v_ms",
    )


def _min_delta_v_burn(earliest_burn: float, first: int, safe_km: float) -> Column:
    """Return a struct column with each pair's ``guarded_miss_km`` and ``burn``.

    ``burn`` holds the burn time in seconds and the delta-v in km/s along each axis, or null if no burn is needed.
    Each pair has about a thousand instants, so they are generated inside the UDF rather than exploded into rows.
    """

    @arrow_udf("STRUCT<guarded_miss_km: DOUBLE, burn: ARRAY<DOUBLE>>")
    def search_burns(
        targets: pa.Array, threats: pa.Array, rates: pa.Array, passes: pa.Array
    ) -> pa.Array:
        pairs = np.stack([as_matrix(targets), as_matrix(threats)])
        rate = rates.to_numpy(zero_copy_only=False)
        miss_km = np.full(len(rate), np.nan)
        burns = np.full((len(rate), 4), np.nan)
        for start in range(0, len(rate), _PAIRS_PER_SEARCH):
            batch = slice(start, start + _PAIRS_PER_SEARCH)
            seconds, offsets, courses = _compute_relative_motion(
                pairs[:, batch], passes[batch], first
            )
            miss_km[batch] = np.fmin.reduce(np.linalg.norm(offsets, axis=0), axis=1)
            burns[batch] = _search(
                seconds, rate[batch], offsets, courses, earliest_burn, safe_km
            )
        burn_array = pa.array(
            [None if np.isnan(burn[0]) else burn for burn in burns],
            pa.list_(pa.float64()),
        )
        return pa.StructArray.from_arrays(
            [pa.array(miss_km, from_pandas=True), burn_array],
            ["guarded_miss_km", "burn"],
        )

    orbits = (
        model_input(f"{role}.elements", midnight("run_date"))
        for role in ("target", "threat")
    )
    pass_seconds = expr(
        f"filter(passes, pass -> pass.second >= {first} AND pass.miss_km < {WATCH_KM}).second"
    )
    return search_burns(
        *orbits, angular_rate(col("target.elements.mean_motion")), pass_seconds
    )


def _search(
    seconds: np.ndarray,
    rate: np.ndarray,
    offsets: np.ndarray,
    courses: np.ndarray,
    earliest_burn: float,
    safe_km: float,
) -> np.ndarray:
    """Search a grid of times and random directions, then refine the best candidates with shrinking perturbations.

    Times are expressed as phases: the target's orbital angle since midnight. Pairs that are already safe get NaN.
    """
    burns = np.full((len(rate), 4), np.nan)
    # For fast crossings, measure separation perpendicular to the relative velocity.
    offsets = offsets - (offsets * courses).sum(axis=0) * courses
    slack = (offsets * offsets).sum(axis=0) - safe_km**2
    if not (unsafe := (slack < 0).any(axis=1)).any():
        return burns
    rate = rate[unsafe, None]
    pair_idx = np.arange(unsafe.sum())
    fields = (
        np.ascontiguousarray(field[..., unsafe, :], np.float32)
        for field in (offsets, courses, slack)
    )
    instants = _Instants(rate * seconds[unsafe], *fields)
    earliest = rate * earliest_burn
    latest = (
        np.where(instants.slack < 0, instants.phase, np.inf).min(axis=1)[:, None] - rate
    )

    rng = np.random.default_rng(0)
    # Sample early times most densely, since early burns have the longest to take effect.
    times = earliest + (latest - earliest) * np.linspace(0, 1, _TIMES) ** 2
    directions = _normalize(
        rng.standard_normal((_TIMES, _DIRECTIONS, 3)).transpose(2, 0, 1)
    )
    directions[..., :6] = np.hstack([np.eye(3), -np.eye(3)])[:, None]
    time_idx, dir_idx, active_constraints = _starts(instants, times, directions)
    search_pairs = pair_idx.repeat(_STARTS)
    time = times[search_pairs, time_idx]
    direction = directions[:, time_idx, dir_idx]
    spacing = np.gradient(times, axis=1)[search_pairs, time_idx]

    search_idx = np.arange(len(search_pairs))
    for scale in 0.7 ** np.arange(_STEPS):
        times = np.clip(
            time[:, None] + scale * (spacing[:, None] + 0.5) * [0, -1, 1],
            earliest[search_pairs],
            latest[search_pairs],
        )
        perturbations = (
            0.35
            * scale
            * np.ascontiguousarray(
                rng.standard_normal((_STARTS, 3, 16, 3)).transpose(3, 0, 1, 2)
            )
        )
        perturbations[..., 0] = 0
        directions = _normalize(
            direction[..., None, None]
            + np.tile(perturbations, (1, len(pair_idx), 1, 1))
        )
        candidate_dirs = directions.astype(np.float32)
        magnitudes = np.zeros(directions.shape[1:], np.float32)
        for instant_idx in active_constraints.T:
            magnitudes = _raise_infeasible_magnitudes(
                magnitudes,
                instants.at(search_pairs, instant_idx, None),
                times,
                candidate_dirs,
            )
        time_idx, dir_idx = _cheapest(
            instants,
            search_pairs,
            times,
            candidate_dirs,
            magnitudes,
            active_constraints,
        )
        time = times[search_idx, time_idx]
        direction = directions[:, search_idx, time_idx, dir_idx]
        magnitude = magnitudes.min(axis=(1, 2))
    best_idx = pair_idx * _STARTS + magnitude.reshape(-1, _STARTS).argmin(axis=1)
    burns[unsafe] = np.hstack(
        [time[best_idx, None] / rate, (direction * magnitude).T[best_idx] * rate]
    )
    return burns


def _starts(
    instants: _Instants, times: np.ndarray, directions: np.ndarray
) -> list[np.ndarray]:
    """Return the grid indices and active constraints of each pair's best starting points, ordered by pair."""
    pair_idx, starts = np.arange(len(times)), []
    candidate_dirs = np.broadcast_to(
        directions[:, None].astype(np.float32), (3, len(pair_idx), _TIMES, _DIRECTIONS)
    )
    # Refine prograde and retrograde burns separately, since local search can't get from one to the other.
    for is_prograde in (True, False):
        magnitudes = np.tile(
            np.where((directions[1] > 0) == is_prograde, 0, np.inf).astype(np.float32),
            (len(pair_idx), 1, 1),
        )
        active_constraints = np.zeros((len(pair_idx), _REMEMBERED), int)
        for _ in range(_STARTS // 2):
            time_idx, dir_idx = _cheapest(
                instants,
                pair_idx,
                times,
                candidate_dirs,
                magnitudes,
                active_constraints,
            )
            starts.append((time_idx, dir_idx, active_constraints.copy()))
            magnitudes[pair_idx, time_idx] = np.inf
    return [np.concatenate(np.stack(values, axis=1)) for values in zip(*starts)]


def _cheapest(
    instants: _Instants,
    search_pairs: np.ndarray,
    times: np.ndarray,
    candidate_dirs: np.ndarray,
    magnitudes: np.ndarray,
    active_constraints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the time and direction indices of the smallest feasible burn for each search.

    ``magnitudes`` holds lower bounds. The smallest is checked against every instant of the search's pair. Any
    violated constraint is applied to all candidates and recorded in ``active_constraints``, until the minimum is
    feasible. Both arrays are updated in place.
    """
    flat_magnitudes = magnitudes.reshape(len(magnitudes), -1)
    pending = np.arange(len(magnitudes))
    while len(pending):
        best_idx = flat_magnitudes[pending].argmin(axis=1)
        time_idx, dir_idx = np.divmod(best_idx, magnitudes.shape[2])
        burn = (
            times[pending, time_idx, None],
            candidate_dirs[:, pending, time_idx, dir_idx, None],
        )
        low, high = _compute_infeasible_intervals(
            instants.at(search_pairs[pending], slice(None)), *burn
        )
        search_idx = pending
        candidate_idx = best_idx
        increased = True
        while True:
            magnitude = flat_magnitudes[search_idx, candidate_idx]
            violated = (low <= magnitude[:, None]) & (magnitude[:, None] < high)
            if not (needs_update := increased & violated.any(axis=1)).any():
                break
            search_idx = search_idx[needs_update]
            candidate_idx = candidate_idx[needs_update]
            low = low[needs_update]
            high = high[needs_update]
            worst_idx = np.where(violated[needs_update], high, 0).argmax(axis=1)
            instant = instants.at(search_pairs[search_idx], worst_idx, None)
            magnitudes[search_idx] = _raise_infeasible_magnitudes(
                magnitudes[search_idx],
                instant,
                times[search_idx],
                candidate_dirs[:, search_idx],
            )
            active_constraints[search_idx] = np.column_stack(
                [active_constraints[search_idx, 1:], worst_idx]
            )
            high[np.arange(len(worst_idx)), worst_idx], increased = (
                0,
                flat_magnitudes[search_idx, candidate_idx] > magnitude[needs_update],
            )
        pending = pending[flat_magnitudes[pending].argmin(axis=1) != best_idx]
    return np.divmod(flat_magnitudes.argmin(axis=1), magnitudes.shape[2])


def _raise_infeasible_magnitudes(
    magnitudes: np.ndarray,
    instant: _Instants,
    times: np.ndarray,
    directions: np.ndarray,
) -> np.ndarray:
    """Raise each candidate magnitude that is infeasible at ``instant`` to the upper bound of its interval."""
    sine, coupling, drift = _clohessy_wiltshire_terms(instant.phase - times)
    zero = np.zeros_like(sine)
    # Displacement along the three axes for a unit burn along each axis.
    displacements = np.array(
        [[sine, -coupling, zero], [coupling, drift, zero], [zero, zero, sine]]
    )
    displacements -= (displacements * instant.course).sum(
        axis=1, keepdims=True
    ) * instant.course
    coefficients = np.concatenate(
        [displacements, (displacements * instant.gap).sum(axis=1, keepdims=True)],
        axis=1,
    )
    products = (
        np.ascontiguousarray(coefficients.transpose(2, 3, 1, 0))
        @ np.moveaxis(directions, 0, 2).copy()
    )
    *displacement, displacement_dot_gap = np.moveaxis(products, 2, 0).copy()
    low, high = _interval(displacement, displacement_dot_gap, instant.slack[..., None])
    return np.fmax(magnitudes, high * (low <= magnitudes))


def _compute_infeasible_intervals(
    instants: _Instants, time: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the infeasible magnitude interval at each instant, given one burn time and direction per search."""
    (sine, coupling, drift), (radial, along, normal) = (
        _clohessy_wiltshire_terms(instants.phase - time),
        direction,
    )
    displacement = (
        sine * radial + coupling * along,
        drift * along - coupling * radial,
        sine * normal,
    )
    if instants.course.any():
        projection = _dot(displacement, instants.course)
        displacement = [
            component - projection * course
            for component, course in zip(displacement, instants.course)
        ]
    return _interval(displacement, _dot(displacement, instants.gap), instants.slack)


def _clohessy_wiltshire_terms(
    turn: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the three Clohessy-Wiltshire terms for ``turn``, the orbital angle swept since the burn."""
    angle = np.maximum(turn.astype(np.float32), 0)
    sine = np.sin(angle)
    return sine, 4 * np.sin(angle / 2) ** 2, 4 * sine - 3 * angle


def _interval(
    displacement, displacement_dot_gap: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``|gap - magnitude * displacement| = safe_km`` for both roots, as delta-v divided by angular rate."""
    squared_norm = _dot(displacement, displacement) + 1e-12
    sqrt_discriminant = np.sqrt(
        np.maximum(
            displacement_dot_gap * displacement_dot_gap - squared_norm * slack, 0
        )
    )
    return (displacement_dot_gap - sqrt_discriminant) / squared_norm, (
        displacement_dot_gap + sqrt_discriminant
    ) / squared_norm


def _dot(first, second) -> np.ndarray:
    return first[0] * second[0] + first[1] * second[1] + first[2] * second[2]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(_dot(vectors, vectors))


def _compute_relative_motion(
    pairs: np.ndarray, passes: pa.Array, first: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's sample times in seconds, with the threat's offset and course in the target's frame.

    The offset is NaN where propagation fails and in the padding after a pair's last pass. The course is the unit
    relative velocity for a fast crossing, and zero at all other instants.
    """
    grid_seconds = np.arange(first, HORIZON_HOURS * HOUR_SECONDS + 1, CHECK_SECONDS)
    pass_counts = passes.value_lengths().to_numpy()
    pass_seconds = passes.flatten().to_numpy()
    rows, columns = np.nonzero(np.arange(pass_counts.max()) < pass_counts[:, None])
    columns += len(grid_seconds)
    seconds = np.zeros((len(pass_counts), len(grid_seconds) + pass_counts.max()))
    offsets = np.full((3, *seconds.shape), np.nan)
    courses = np.zeros((3, *seconds.shape))
    seconds[:, : len(grid_seconds)], seconds[rows, columns] = grid_seconds, pass_seconds
    offsets[..., : len(grid_seconds)], _ = _compute_relative_states(pairs, grid_seconds)

    pass_orbits = pairs[:, rows]
    pass_orbits[..., -1] += pass_seconds / MINUTE_SECONDS
    offsets[:, rows, columns], velocities = (
        state[..., 0] for state in _compute_relative_states(pass_orbits, np.zeros(1), 1)
    )
    is_fast = np.linalg.norm(velocities, axis=0) > CROSSING_SPEED_KMS
    courses[:, rows[is_fast], columns[is_fast]] = _normalize(velocities[:, is_fast])
    return seconds, offsets, courses


def _compute_relative_states(
    pairs: np.ndarray, seconds: np.ndarray, step: int = CHECK_SECONDS
) -> list[np.ndarray]:
    """Return the threat's offset at each sample time and its change over the next ``step``, in the target's frame."""
    orbits, orbit_idx = np.unique(np.concatenate(pairs), axis=0, return_inverse=True)
    trajectories = np.ascontiguousarray(
        paths_of(orbits, [*seconds, seconds[-1] + step]).transpose(2, 0, 1)
    )
    target, threat = (
        trajectories.take(rows, axis=1) for rows in orbit_idx.reshape(2, -1)
    )
    position = target[..., :-1]
    offsets = threat - target
    with np.errstate(invalid="ignore"):
        radial = _normalize(position)
        normal = _normalize(np.cross(position, target[..., 1:], axis=0))
    axes = radial, np.cross(normal, radial, axis=0), normal
    return [
        np.array([_dot(vectors, axis) for axis in axes])
        for vectors in (offsets[..., :-1], np.diff(offsets))
    ]
