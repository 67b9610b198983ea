"""Shingle sets and SetSketch registers (Ertl, "SetSketch", VLDB 2021) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from orbitscreen.llm.batches import (
    splitmix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_weight,
)
from orbitscreen.llm.words import WHITESPACE_LOWERCASE_RULE, hash_strings, split_words

# The paper's two-byte configuration. With a base this close to 1, registers of unrelated sets rarely collide.
BASE = 1.001
RATE = 20
REGISTER_TYPE = "<u2"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_POINTS_AT_ONCE = 1 << 16


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and each text's distinct shingles as sorted 64-bit fingerprints.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, WHITESPACE_LOWERCASE_RULE)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    hashes = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.offsets[1:], shingle_size),
        0,
    )
    window_hashes = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO + hashes[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = splitmix64(
        window_hashes[
            concat_ranges(
                words.offsets[:-1] + shingle_size * np.arange(len(texts)), counts
            )
        ]
    )

    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


def compute_registers(
    offsets: np.ndarray, elements: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute ``n_registers`` registers per set: its minimum exponential draws, quantized to powers of ``BASE``.

    The sketch of a union is the element-wise maximum of the sketches. The sketch of the empty set is all zeros.
    """
    min_draws = np.empty((len(offsets) - 1, n_registers))
    for start, end in split_by_weight(
        np.diff(offsets) + 4 * n_registers, _POINTS_AT_ONCE
    ):
        chunk_offsets = offsets[start : end + 1]
        min_draws[start:end] = _min_exponential_draws(
            chunk_offsets, elements[chunk_offsets[0] : chunk_offsets[-1]], n_registers
        )
    levels = np.floor(1 - np.log(min_draws / (RATE * n_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def _min_exponential_draws(
    offsets: np.ndarray, elements: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return the minimum exponential draw for each set and register.

    Each element seeds a Poisson process whose points are assigned to random registers, so the first point in each
    register is an independent exponential draw. An element stops early once it exceeds all of its set's minima, so a
    set costs about its size plus ``n_registers * log(n_registers)`` points rather than their product.
    """
    min_draws = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
        random_bits = splitmix64(elements + steps[:, None] * _GOLDEN_RATIO)
        points = -np.log(((random_bits >> 20).view(np.int64) + 0.5) / 2**44)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_ids = (random_bits & 0xFFFFF).view(np.int64) * n_registers >> 20
        np.minimum.at(
            min_draws.reshape(-1),
            (set_ids * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < min_draws.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn = n_drawn + len(steps)
    return min_draws


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard estimate and log-likelihood ratio against ``threshold``.

    Given both set sizes, the similarity determines the probability that a register compares greater, less or equal.
    Using all three counts is more informative than using equal registers alone. The formulas are the paper's for a
    base near 1. The ratio is 0 for estimates at or above the threshold.
    """
    n_registers = left.shape[1]
    n_greater = np.count_nonzero(left > right, axis=1)
    n_less = np.count_nonzero(left < right, axis=1)
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u
    left_term = u * u * (n_registers - n_greater)
    right_term = v * v * (n_registers - n_less)
    root = np.sqrt(
        (left_term - right_term) ** 2 + 4 * n_greater * n_less * (u * v) ** 2
    )
    estimate = (left_term + right_term - root) / (2 * n_registers * u * v)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        outcomes = (
            (n_greater, u - v * similarity),
            (n_less, v - u * similarity),
            (n_registers - n_greater - n_less, similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    return estimate, log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
