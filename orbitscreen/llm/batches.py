"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at a time. Its working arrays take some twenty times as much.
CHUNK_BYTES = 2 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive spans that cover all elements. Without its last element, a span weighs less than the limit."""
    shares = counts_to_offsets(weights)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(shares, prepend=-1)).tolist(), len(weights)]
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``. No row is ever split.

    Workers live on from task to task, so the memory that the work on a chunk has freed is given back each time.
    """
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of strings that aren't null, one after the other, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def bytes_to_array(
    data: bytes | np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The strings or binary values between the byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of lists that aren't null. A null value becomes NaN."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return counts_to_offsets(pc.list_value_length(lists).to_numpy()), values


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which scatters unsigned 64-bit numbers one to one."""
    numbers = (numbers ^ (numbers >> 30)) * 0xBF58476D1CE4E5B9
    numbers = (numbers ^ (numbers >> 27)) * 0x94D049BB133111EB
    return numbers ^ (numbers >> 31)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
