from __future__ import annotations

import pytest

from orbitscreen.llm import sieve
from orbitscreen.llm.encoding import tokenizer_path
from orbitscreen.llm.token_counts import count_tokens
from tests.llm.corpora import documents, collect_sorted_tuples


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    input_df = spark.range(-20_000, 20_000).selectExpr(
        "id", "'clash' AS page", "'clash' AS bits"
    )
    candidates_df, unmatched_df = sieve.BitmapFilter(
        spark.range(-20_000, 20_000, 10)
    ).split(input_df, input_df["id"])
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(-20_000, 20_000, 10))
        and len(candidate_ids) < 4_000 + 36_000 / 50
    )
    assert (
        unmatched_df.columns == input_df.columns
        and unmatched_df.count() == 40_000 - len(candidate_ids)
    )


@pytest.mark.parametrize("max_bits", [40, 1 << 20])
def test_results_are_exact_even_with_saturated_bitmap_filter(
    spark, monkeypatch, tmp_path, max_bits
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    docs_df = documents(
        spark, [*((doc_id, " a" * (doc_id % 80)) for doc_id in range(100)), (None, "")]
    )
    joined_df = sieve.bitmap_filtered_join(
        docs_df, spark.range(30).toDF("doc_id"), "doc_id"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        docs_df.filter("doc_id < 30")
    )

    for batch_df in (docs_df.filter("doc_id BETWEEN 10 AND 30"), docs_df):
        counts_df = count_tokens(
            batch_df, tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
        )
    assert collect_sorted_tuples(
        counts_df.select("doc_id", "n_tokens")
    ) == collect_sorted_tuples(docs_df.selectExpr("doc_id", "length(text) DIV 2"))
    assert spark.read.parquet(str(tmp_path)).count() == 80
