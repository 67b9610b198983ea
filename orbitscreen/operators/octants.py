"""Single-shuffle distance join for inputs with many snapshots, such as an ephemeris.

``proximity.find_close_pairs`` scans its input several times and shuffles each point about three times, which lets it
parallelise even a single dense snapshot. With many snapshots, partitioning each by octant is sufficient. Points near
a boundary are replicated across it, and each pair is assigned to the octant containing its per-axis minimum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, sequence

from orbitscreen.functions.geometry import XYZ, has_position

# Target number of candidate pairs that a task compares per batch, regardless of cell density.
PAIRS_PER_BATCH = 1 << 18

# A cell ID packs three 21-bit indices. Out-of-range points are clamped to the outermost cells.
_STRIDES = np.array([1 << 42, 1 << 21, 1])
_MAX_INDEX = 2**20 - 2
_FORWARD_COLUMN_OFFSETS = (
    np.array([(0, 0, 0), (0, 1, 0), (1, -1, 0), (1, 0, 0), (1, 1, 0)]) @ _STRIDES
)


def find_close_number_pairs(
    points: DataFrame, radius_km: float, scope: Sequence[str]
) -> DataFrame:
    """Find all unordered pairs of rows with the same ``scope`` and different satellite numbers, closer than ``radius_km``.

    Returns the ``scope`` columns, ``target_number`` (the lower number), ``threat_number`` and ``distance_km``.
    Rows without finite coordinates are ignored. ``points`` is scanned once.
    """
    if not radius_km > 0:
        raise ValueError(f"The radius must be positive, not {radius_km}")
    points = (
        points.filter(has_position())
        .dropna(subset=list(scope))
        .select(*scope, "satellite_number", *XYZ)
    )
    negative_mask, boundary_mask = (
        " + ".join(
            f"if({axis} < {limit}D, {1 << bit}, 0)" for bit, axis in enumerate(XYZ)
        )
        for limit in (0, radius_km)
    )
    replicated = points.selectExpr(
        "*", f"{negative_mask} AS below", f"{boundary_mask} AS bordering"
    )
    replicated = replicated.withColumn(
        "octant", explode_outer(sequence("below", "bordering"))
    )
    replicated = replicated.filter("(octant & bordering | below) = octant").drop(
        "below", "bordering"
    )

    def join_octant(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(list(batches))
        coords = np.stack([batch[axis].to_numpy() for axis in XYZ])
        octants = np.array([1, 2, 4]) @ (coords < 0)
        for left, right in _iter_adjacent_cell_pairs(coords, 1.001 * radius_km):
            distances_km = np.sqrt(
                sum((axis[left] - axis[right]) ** 2 for axis in coords)
            )
            matches = np.flatnonzero(
                (distances_km < radius_km)
                & (octants[left] | octants[right] == key[-1].as_py())
            )
            numbers = (
                batch["satellite_number"].take(side[matches]) for side in (left, right)
            )
            columns = [
                *(pa.repeat(value, len(matches)) for value in key[:-1]),
                *numbers,
                distances_km[matches],
            ]
            yield pa.record_batch(columns, [*scope, "one", "other", "distance_km"])

    schema = f"{points.select(*scope).schema.toDDL()}, one STRING, other STRING, distance_km DOUBLE"
    pairs = (
        replicated.groupBy(*scope, "octant")
        .applyInArrow(join_octant, schema)
        .filter("one != other")
    )
    number_exprs = (
        "least(one, other) AS target_number",
        "greatest(one, other) AS threat_number",
    )
    return pairs.selectExpr(*scope, *number_exprs, "distance_km")


def _iter_adjacent_cell_pairs(
    coords: np.ndarray, cell_width: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for points in the same or adjacent cells, emitting each pair once."""
    cells = _STRIDES @ np.clip(
        np.floor(coords / cell_width), -_MAX_INDEX, _MAX_INDEX
    ).astype(np.int64)
    order = cells.argsort()
    cells = cells[order]
    # Three consecutive cells along the z axis form one contiguous run of the sorted points.
    centre_cells = (_FORWARD_COLUMN_OFFSETS[:, None] + cells).ravel()
    starts = cells.searchsorted(centre_cells - 1)
    starts[: len(cells)] = np.arange(len(cells)) + 1
    lengths = cells.searchsorted(centre_cells + 1, "right") - starts
    runs = np.flatnonzero(lengths)
    starts, lengths = starts[runs], lengths[runs]
    offsets = lengths.cumsum() - lengths
    for lo, hi in pairwise(
        [*np.flatnonzero(np.diff(offsets // PAIRS_PER_BATCH, prepend=-1)), len(runs)]
    ):
        run_ids = np.arange(lo, hi).repeat(lengths[lo:hi])
        yield order[runs[run_ids] % len(cells)], order[
            starts[run_ids] + np.arange(len(run_ids)) + offsets[lo] - offsets[run_ids]
        ]
