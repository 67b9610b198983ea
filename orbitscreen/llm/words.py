"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from orbitscreen.llm.batches import bytes_to_array, counts_to_offsets, to_utf8_buffer

_SPACE = 0x20
_BYTES = [bytes([value]) for value in range(256)]

# Each rule is a byte translation table. Text is translated, then split on spaces.
WHITESPACE_RULE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWERCASE_RULE = WHITESPACE_RULE.lower()
ALPHANUMERIC_LOWERCASE_RULE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
).lower()


class Words(NamedTuple):
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, rule: bytes) -> Words:
    data, text_offsets = to_utf8_buffer(texts)
    data = data.translate(rule)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    words = bytes_to_array(
        data.translate(None, b" "), counts_to_offsets(inclusive_ends - starts + 1)
    ).dictionary_encode()
    return Words(
        np.searchsorted(starts, text_offsets),
        words.indices.to_numpy(),
        words.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
