"""Encode full texts to token ids that exactly match the tokenizer library's output, without adding special tokens."""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from orbitscreen.llm.batches import (
    to_list_array,
    bytes_to_array,
    from_list_array,
    counts_to_offsets,
    split_by_weight,
    to_utf8_buffer,
)

# Limit on distinct words in each worker's token id cache, at about 40 bytes per entry.
MAX_CACHED_WORDS = 1_500_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LINE_CHARS = 2_000
# Pre-tokenizer pattern for BPE vocabularies with end-of-word markers. Matches never contain whitespace.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode text with a ``tokenizers`` file (.json) or a SentencePiece model (.model), without truncation or padding.

    Broadcast the encoder so that executors need no local copy of the file and each worker reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self._file = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        self._by_word = self._is_json and _supports_word_splitting(
            json.loads(self._file)
        )
        self._memo_words = pa.array([], pa.string())
        self._memo_ids = pa.array([], _TOKEN_IDS_TYPE)

    @property
    def version(self) -> str:
        """Hash of everything that determines the token ids: the vocabulary file and the library version."""
        library = tokenizers if self._is_json else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self._file
        ).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids.

        If tokenization never crosses word boundaries, each distinct word is encoded only once.
        """
        if not self._by_word:
            return from_list_array(self._encode_each(texts))
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        words = bytes_to_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._recall(words.dictionary)
        pa.default_memory_pool().release_unused()
        offsets, ids = from_list_array(ids_by_word.take(words.indices))
        return offsets[np.searchsorted(word_offsets, text_offsets)], ids

    @cached_property
    def _tokenizer(self):
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._file)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        The cache keeps the first words seen and never evicts, since frequent words tend to appear early.
        """
        positions = pc.index_in(self._memo_words, words)
        is_miss = np.ones(len(words), bool)
        is_miss[hits := positions.drop_null().to_numpy()] = False
        misses = np.flatnonzero(is_miss)
        # The first and last words of a text may lack the whitespace that separates words when they are concatenated.
        can_batch = pc.match_substring_regex(
            words.take(misses), r"(?s)^[ \n].*[\pL\pN\pP\pS]$"
        ).to_numpy(zero_copy_only=False)
        batched_words = words.take(misses[can_batch])
        unbatched_words = words.take(misses[~can_batch])
        new_ids = [
            self._encode_in_lines(batched_words),
            self._encode_each(unbatched_words),
        ]
        ids = pa.concat_arrays([self._memo_ids.filter(positions.is_valid()), *new_ids])
        if len(self._memo_words) < MAX_CACHED_WORDS:
            self._memo_words = pa.concat_arrays(
                [self._memo_words, batched_words, unbatched_words]
            )
            self._memo_ids = pa.concat_arrays([self._memo_ids, *new_ids])
        return ids.take(
            np.argsort(np.concatenate([hits, misses[can_batch], misses[~can_batch]]))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if not self._is_json:
            return pa.array(
                self._tokenizer.encode(texts.to_pylist(), num_threads=1),
                _TOKEN_IDS_TYPE,
            )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, which halves the cost, then split the ids by character offset."""
        lengths = pc.utf8_length(words).to_numpy()
        words = words.to_numpy(zero_copy_only=False)
        word_offsets = counts_to_offsets(lengths)
        ids, token_starts = [], [np.empty(0, np.int64)]
        for start, end in split_by_weight(lengths, _LINE_CHARS):
            encoding = self._tokenizer.encode(
                "".join(words[start:end]), add_special_tokens=False
            )
            ids += encoding.ids
            token_starts.append(
                word_offsets[start]
                + np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
            )
        return to_list_array(
            np.searchsorted(np.concatenate(token_starts), word_offsets),
            pa.array(ids, pa.int32()),
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or line feed known not to follow whitespace.

    Also splits before a comma or period that follows a lowercase ASCII letter, so that trailing punctuation does not
    cause extra cache misses.
    """
    spaces = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    lead_bytes = data[spaces - 3]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (
        (data[spaces - 1] > 0x20)
        & (data[spaces - 2] != 0xC2)
        & ((lead_bytes < 0xE1) | (lead_bytes > 0xE3))
    )
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether encoding word by word is known to produce the same ids as encoding the full text."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    collapse_space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step["type"] in ("NFC", "Lowercase") or step == collapse_space
            for step in normalizers
        )
        and all(
            step == word_split or step["type"] == "ByteLevel" for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and any(
            step == word_split or step.get("use_regex") for step in pre_tokenizers[:1]
        )
        and not any(
            re.search(r"[\s,.]", token["content"]) for token in config["added_tokens"]
        )
        and not any(token["rstrip"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
