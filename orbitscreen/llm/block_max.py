"""Exact top-k search by inner product in a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

import numpy as np

from orbitscreen.llm.batches import concat_ranges

BLOCK_SIZE = 128

# Round inner products so that equal scores tie regardless of floating-point summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over sparse vectors with positive weights, built from one entry per (vector ID, term) pair.

    Consecutive vectors are grouped into blocks, and the index stores each term's maximum weight per block. This gives
    an upper bound on a block's scores, so a search scans blocks by descending bound and prunes those that cannot
    reach the top k.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        self._block_size = BLOCK_SIZE
        block_ids = vector_ids // self._block_size
        shape = term_count, int(block_ids.max(initial=-1)) + 1
        order = np.lexsort((vector_ids, terms))
        self._in_block = (vector_ids % self._block_size)[order]
        self._weights = weights[order]
        self._maxima = np.zeros(shape)
        self._lengths = np.zeros(shape, np.int32)
        np.maximum.at(self._maxima, (terms, block_ids), weights)
        np.add.at(self._lengths, (terms, block_ids), 1)
        self._starts = (
            np.cumsum(self._lengths, dtype=np.int32).reshape(shape) - self._lengths
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and inner products of up to ``k`` top vectors that share a query term. Lower IDs win ties."""
        upper_bounds = weights @ self._maxima[terms]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for block_id in np.argsort(-upper_bounds):
            if upper_bounds[block_id] == 0 or (
                len(top_ids) == k
                and upper_bounds[block_id] + 10.0**-_DECIMALS < top_scores[-1]
            ):
                break
            lengths = self._lengths[terms, block_id]
            postings = concat_ranges(self._starts[terms, block_id], lengths)
            scores = np.bincount(
                self._in_block[postings],
                self._weights[postings] * np.repeat(weights, lengths),
            )
            matched_offsets = np.flatnonzero(scores)
            top_ids = np.concatenate(
                [top_ids, matched_offsets + block_id * self._block_size]
            )
            top_scores = np.concatenate(
                [top_scores, scores[matched_offsets].round(_DECIMALS)]
            )
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
        return top_ids, top_scores
