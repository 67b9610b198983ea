"""Z-order (Morton) encoding, which maps 3D points to integers while mostly preserving spatial locality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftleft

from orbitscreen.functions.geometry import XYZ

# The grid has 2^20 cells per axis. Out-of-range points are clamped to the boundary cells.
CELL_KM = 0.5
_CELL_OFFSET = 2**19

# Shifts and masks that spread an index's bits to every third position.
_BIT_SPREAD_STEPS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def z_order(cell_km: float = CELL_KM) -> Column:
    """Compute a row's Z-order value by interleaving the bits of its three cell indices."""
    cells = [
        expr(
            f"greatest(least(floor({axis} / {cell_km}D), {_CELL_OFFSET - 1}), -{_CELL_OFFSET}) + {_CELL_OFFSET}"
        )
        for axis in XYZ
    ]
    for shift, mask in _BIT_SPREAD_STEPS:
        cells = [
            index.bitwiseOR(shiftleft(index, shift)).bitwiseAND(mask) for index in cells
        ]
    return cells[0] + 2 * cells[1] + 4 * cells[2]


def indices(coordinates: np.ndarray) -> np.ndarray:
    """Convert coordinates to the same cell indices as ``z_order``. Runs on executors."""
    return (
        np.floor(
            np.clip(coordinates, -_CELL_OFFSET * CELL_KM, (_CELL_OFFSET - 1) * CELL_KM)
            / CELL_KM
        ).astype(np.int64)
        + _CELL_OFFSET
    )


def interleave_bits(cells: np.ndarray) -> np.ndarray:
    """Compute Z-order values from an array of cell indices with one row per axis. Runs on executors."""
    for shift, mask in _BIT_SPREAD_STEPS:
        cells = (cells | cells << shift) & mask
    return cells[0] | cells[1] << 1 | cells[2] << 2
