"""Detect benchmark contamination in training documents using a word-level suffix array per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from orbitscreen.llm.batches import (
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_weight,
    iter_text_chunks,
)
from orbitscreen.llm.corpus import select_texts, filter_by_text
from orbitscreen.llm.words import ALPHANUMERIC_LOWERCASE_RULE, Words, split_words
from orbitscreen.runtime import materialize

WINDOW_WORDS = 10
# Bytes of training text per suffix array, and bytes of benchmark text per broadcast block.
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_LOCATIONS_AT_ONCE = 1 << 20
_MATCHES = "ARRAY<STRUCT<doc_start: BIGINT, length: BIGINT, item_id: STRING, item_start: BIGINT>>"
# Word codes start at 1. Both sentinels separate texts; _NO_WORD also marks words missing from the shard's vocabulary.
_END_OF_DOCUMENT, _NO_WORD = 0, -1


def find_verbatim_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``matches`` against a benchmark of ``item_id`` and ``text``.

    A match is a maximal sequence of identical words that is at least ``window`` words long or covers an entire
    shorter item. It holds ``doc_start`` and ``item_start`` (zero-based word offsets), ``length`` and ``item_id``.
    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased.

    Documents are searched without a shuffle. Each task builds a suffix array for one shard at a time and looks up
    every benchmark suffix in it. A large benchmark is split into blocks and requires one pass per block.

    Null and empty texts never match. Benchmark items are deduplicated; each document row yields one output row.
    """
    blocks = _split_benchmark(benchmark, window)
    if len(blocks) == 1:
        return _search(select_texts(docs), blocks[0], window)

    texts = materialize(
        select_texts(docs).withColumn("row", monotonically_increasing_id())
    )
    block_results = [materialize(_search(texts, block, window)) for block in blocks]
    grouped = reduce(DataFrame.union, block_results).groupBy("row", "doc_id", "n_words")
    return grouped.agg(flatten(collect_list("matches")).alias("matches")).drop("row")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the output of ``find_verbatim_matches`` with sorted matches and contamination metrics.

    Adds ``n_hit`` (the number of words covered by matches), ``item_ids`` and ``longest_match``. Items with a null id
    count towards coverage but are omitted from ``item_ids``.
    """
    coverage_expr = """aggregate(
        matches,
        named_struct('words', 0L, 'reach', 0L),
        (so_far, run) -> named_struct(
            'words', so_far.words + greatest(run.doc_start + run.length - greatest(run.doc_start, so_far.reach), 0L),
            'reach', greatest(so_far.reach, run.doc_start + run.length)),
        total -> total.words)"""
    doc_matches = find_verbatim_matches(docs, benchmark, window).withColumn(
        "matches", sort_array("matches")
    )
    return doc_matches.selectExpr(
        "*",
        f"{coverage_expr} AS n_hit",
        "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
        "coalesce(array_max(matches.length), 0L) AS longest_match",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows with a match as defined by ``find_verbatim_matches``, checking each row's text independently."""

    def drop_block_matches(df: DataFrame, block: DataFrame) -> DataFrame:
        items_broadcast = _broadcast_items(block)

        def is_clean(texts: pa.Array) -> np.ndarray:
            matched_docs, *_ = _find_maximal_matches(
                split_words(texts, ALPHANUMERIC_LOWERCASE_RULE),
                Words(*items_broadcast.value[1:]),
                window,
            )
            return np.bincount(matched_docs, minlength=len(texts)) == 0

        return filter_by_text(df, is_clean, SHARD_BYTES)

    *leading_blocks, last_block = _split_benchmark(benchmark, window)
    for block in leading_blocks:
        docs = materialize(drop_block_matches(docs, block))
    return drop_block_matches(docs, last_block)


def _split_benchmark(benchmark: DataFrame, window: int) -> list[DataFrame]:
    """Deduplicate benchmark items and hash-partition them into blocks of about ``BENCHMARK_BLOCK_BYTES``."""
    if window < 1:
        raise ValueError("A window must have at least one word")
    items = (
        benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    block_count = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
    return [items.filter(block_id == i) for i in range(block_count)]


def _broadcast_items(block: DataFrame) -> Broadcast:
    """Broadcast a tuple of the block's item ids followed by the fields of its ``Words``."""
    items = block.toArrow()
    words = split_words(
        pa.array(items["text"].to_pylist(), pa.string()), ALPHANUMERIC_LOWERCASE_RULE
    )
    return block.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), *words)
    )


def _search(texts: DataFrame, block: DataFrame, window: int) -> DataFrame:
    items_broadcast = _broadcast_items(block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *word_fields = items_broadcast.value
        for shard in iter_text_chunks(batches, SHARD_BYTES):
            words = split_words(shard["text"], ALPHANUMERIC_LOWERCASE_RULE)
            doc_idx, doc_start, length, item_idx, item_start = _find_maximal_matches(
                words, Words(*word_fields), window
            )
            fields = doc_start, length, item_ids.take(item_idx), item_start
            match_structs = pa.StructArray.from_arrays(
                fields, ["doc_start", "length", "item_id", "item_start"]
            )
            matches = to_list_array(
                np.searchsorted(doc_idx, np.arange(len(shard) + 1)), match_structs
            )
            result = shard.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.offsets))
            )
            yield result.append_column("matches", matches)

    return texts.mapInArrow(
        search_shards,
        f"{texts.drop('text').schema.toDDL()}, n_words BIGINT, matches {_MATCHES}",
    )


def _find_maximal_matches(
    docs: Words, items: Words, window: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, document start, length, item index and item start of each match, in document order."""
    text, doc_starts = _concat_with_separator(
        docs.codes + 1, docs.offsets, _END_OF_DOCUMENT
    )
    shard_codes = (
        pc.add(pc.index_in(items.vocabulary, docs.vocabulary), 1)
        .fill_null(_NO_WORD)
        .to_numpy()
    )
    query, item_starts = _concat_with_separator(
        shard_codes[items.codes], items.offsets, _NO_WORD
    )
    item_by_pos = offsets_to_segment_ids(item_starts)
    min_lengths = np.clip(np.diff(items.offsets), 1, window)[item_by_pos]

    suffix_array = _build_suffix_array(text, window)
    low, high = _find_suffix_ranges(text, suffix_array, query, min_lengths)
    counts = high - low
    match_starts = [np.empty((2, 0), np.int64)]
    for start, end in split_by_weight(counts, _LOCATIONS_AT_ONCE):
        text_pos = suffix_array[concat_ranges(low[start:end], counts[start:end])]
        query_pos = np.repeat(np.arange(start, end), counts[start:end])
        # Both arrays end with a separator, so index -1 wraps around to a separator before the first word.
        match_starts.append(
            np.stack([text_pos, query_pos])[
                :, text[text_pos - 1] != query[query_pos - 1]
            ]
        )
    match_starts = np.concatenate(match_starts, axis=1)
    text_pos, query_pos = match_starts[:, np.argsort(match_starts[0])]

    lengths = min_lengths[query_pos]
    active = np.arange(len(query_pos))
    while len(active):
        active = active[
            text[text_pos[active] + lengths[active]]
            == query[query_pos[active] + lengths[active]]
        ]
        lengths[active] += 1
    doc_idx = np.searchsorted(doc_starts, text_pos, "right") - 1
    item_idx = item_by_pos[query_pos]
    return (
        doc_idx,
        text_pos - doc_starts[doc_idx],
        lengths,
        item_idx,
        query_pos - item_starts[item_idx],
    )


def _concat_with_separator(
    codes: np.ndarray, offsets: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text and return the updated codes and offsets."""
    return np.insert(codes, offsets[1:], separator), offsets + np.arange(len(offsets))


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` words.

    Uses prefix doubling; each iteration sorts only the suffixes that are still tied.
    """
    size = len(text)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.append(text, 0).astype(np.int64)
    prefix_length = 1
    while len(tied) and prefix_length < max(depth, 2):
        starts = suffix_array[tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = starts[sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = (
            np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffix_array


def _find_suffix_ranges(
    text: np.ndarray, suffix_array: np.ndarray, query: np.ndarray, needed: np.ndarray
) -> np.ndarray:
    """For each query suffix, return the suffix array range that matches its first ``needed`` words.

    All ranges are narrowed together, using two vectorized binary searches per word.
    """
    bounds = np.zeros((2, len(query)), np.int64)
    active = np.flatnonzero(query != _NO_WORD)
    bounds[1, active] = len(text)
    depth = 0
    while len(active):
        targets = query[active + depth] + np.array([[0], [1]])
        low, high = np.repeat(bounds[:, None, active], 2, axis=1)
        while (is_searching := low < high).any():
            middle = (low + high) // 2
            is_below = is_searching & (
                text.take(suffix_array.take(middle, mode="clip") + depth, mode="clip")
                < targets
            )
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        bounds[:, active] = low
        depth += 1
        active = active[(low[0] < low[1]) & (needed[active] > depth)]
    return bounds
