from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitscreen.llm import decontamination
from orbitscreen.llm.words import ALPHANUMERIC_LOWERCASE_RULE, split_words
from tests.llm.corpora import (
    alphanumeric_words,
    documents,
    sort_rows,
    random_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)

TEXTS = st.lists(
    st.lists(st.sampled_from("aab c"), max_size=14).map(" ".join), max_size=5
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS.filter(len), TEXTS, st.integers(1, 6))
def test_suffix_array_finds_all_maximal_matches(docs, items, ngram_size):
    expected = []
    for doc_index, doc_tokens in enumerate(map(str.split, docs)):
        for item_index, item_tokens in enumerate(map(str.split, items)):
            for doc_start, item_start in np.ndindex(len(doc_tokens), len(item_tokens)):
                token_matches = [
                    left == right
                    for left, right in zip(
                        doc_tokens[doc_start:], item_tokens[item_start:]
                    )
                ]
                length = [*token_matches, False].index(False)
                extends_left = (
                    doc_start
                    and item_start
                    and doc_tokens[doc_start - 1] == item_tokens[item_start - 1]
                )
                if length >= min(ngram_size, len(item_tokens)) and not extends_left:
                    expected.append(
                        (doc_index, doc_start, length, item_index, item_start)
                    )
    doc_words, item_words = (
        split_words(pa.array(texts, pa.string()), ALPHANUMERIC_LOWERCASE_RULE)
        for texts in (docs, items)
    )
    assert sorted(
        zip(*decontamination._find_maximal_matches(doc_words, item_words, ngram_size))
    ) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force_ngram_search(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    long_item = random_words(1, 30)
    short_item = random_words(2, 12)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(short_item)),
        (9, " ".join(short_item)),
        (3, "Only three WORDS"),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (None, "nameless item"),
        (6, "la " * 12),
        (7, " ".join(random_words(99, 60_000)[-15:])),
    ]
    rows = with_edge_case_rows(
        [
            " ".join(random_words(3, 20) + long_item[5:22] + short_item),
            ",\n".join(long_item).upper(),
            " ".join(long_item[:9] + ["break"] + long_item[9:18]),
            " ".join(long_item[:10] * 2),
            "only three; only three words, a nameless item",
            "la " * 500,
            " ".join(long_item[:5]),
            " ".join(long_item[5:10]),
        ]
    )
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    expected = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        hit_offsets = set()
        item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_offsets = hit_offsets | set(range(start, start + size))
                    item_ids = item_ids | matched_ids
        expected.append(
            (doc_id, len(words), len(hit_offsets), sorted(map(str, item_ids - {None})))
        )

    result_df = decontamination.measure_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_rows(expected)
    filtered_df = decontamination.drop_contaminated(
        documents(spark, rows), benchmark(spark, items)
    )
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == sort_rows(
        row[:1] for row in expected if not row[2]
    )


def test_drops_contaminated_documents_and_preserves_columns(spark):
    docs_df = documents(spark, [(1, "the secret answer"), (2, "the answer"), (3, None)])
    filtered_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(1, "secret answer")])
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.filter("doc_id > 1")
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert decontamination.measure_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert collect_sorted_tuples(
        decontamination.measure_contamination(
            documents(spark, [(1, "a")]), benchmark(spark, [])
        )
    ) == [(1, 1, [], 0, [], 0)]
