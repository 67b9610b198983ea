from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orbitscreen.llm import block_max, quality, queries, toxicity
from orbitscreen.llm.corpus import read_table
from tests.llm.corpora import (
    documents,
    random_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grzzt", "vlurk", "snorx", "pwok"]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def sentences(seed: int) -> list[str]:
    words = random_words(seed, 120, 2_500)
    return [f"{word}." if i % 10 == 9 else word for i, word in enumerate(words)]


def test_block_max_search_is_exact_and_breaks_ties_by_row_index(monkeypatch):
    monkeypatch.setattr(block_max, "BLOCK_SIZE", 8)
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 4
    index = block_max.BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 30)
    for query in matrix[:100]:
        scores = matrix @ query
        expected = [i for i in np.argsort(-scores, kind="stable")[:7] if scores[i] > 0]
        top_indices, top_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (
            top_indices.tolist() == expected
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_toxicity_detects_sparse_toxic_terms_and_ignores_cooccurring_benign_words(
    spark,
):
    choices = random.Random(1).choices
    texts = [
        " ".join(random_words(seed, 150) + choices(TOXIC_WORDS, k=3 * (seed % 4 == 1)))
        for seed in range(300)
    ]
    benign_words = [f"bystander{i}" for i in range(60)]
    texts += [
        " ".join([*benign_words, *TOXIC_WORDS[:2], str(seed)]) for seed in range(40)
    ]
    label_rows = [
        (doc_id, int(doc_id % 4 == 1 or doc_id >= 300)) for doc_id in range(60, 340)
    ]
    texts += [
        " ".join(random_words(7, 30_000) + TOXIC_WORDS[2:]),
        " ".join(random_words(8, 100) + benign_words[:1]),
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows)
    model = toxicity.fit_toxicity(
        docs_df,
        labels(
            spark, [*label_rows, *label_rows, (0, None), (2, 7), (None, 1), (10**6, 1)]
        ),
    )

    scored_rows = toxicity.score_toxicity(docs_df, model).collect()
    toxic_ids = {*range(1, 300, 4), *range(300, 341)}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == toxic_ids
    assert all(
        row.evidence[0].doc_id in toxic_ids - set(range(60))
        for row in scored_rows
        if row.doc_id in toxic_ids
    )
    assert collect_sorted_tuples(toxicity.drop_toxic(docs_df, model)) == [
        row for row in collect_sorted_tuples(docs_df) if row[0] not in toxic_ids
    ]


@pytest.mark.parametrize("words, copies", [(4_000, 15), (60, 100)])
def test_toxic_near_duplicates_do_not_mask_rare_terms_or_cause_false_positives(
    spark, words, copies
):
    # Synthetic texts in which each benign word occurs in more toxic examples than the rare toxic term does.
    common_term, rare_term = TOXIC_WORDS[:2]
    groups = [[f"{group}x{i}" for i in range(words)] for group in range(3)]
    toxic_docs = [
        [*group, common_term, str(copy_index)]
        for group in groups
        for copy_index in range(copies)
    ]
    toxic_docs += [
        [*random_words(seed, 30, 100), term]
        for seed, term in enumerate([common_term] * 20 + [rare_term] * 6)
    ]
    clean_docs = [random_words(seed, 30, 100) for seed in range(100, 200)]
    labels_df = labels(spark, enumerate([1] * len(toxic_docs) + [0] * len(clean_docs)))
    model = toxicity.fit_toxicity(
        documents(spark, enumerate(map(" ".join, toxic_docs + clean_docs))), labels_df
    )

    suffixes = [[rare_term], [*groups[0], common_term], groups[0][:1], groups[0], []]
    held_out_df = documents(
        spark,
        enumerate(" ".join(random_words(200, 30, 100) + suffix) for suffix in suffixes),
    )
    assert {
        row.doc_id
        for row in toxicity.score_toxicity(held_out_df, model).collect()
        if row.score >= 0.5
    } == {0, 1}
    assert collect_sorted_tuples(
        toxicity.drop_toxic(held_out_df, model).select("doc_id")
    ) == [(2,), (3,), (4,)]
    assert set(model.vocabulary.to_pylist()) == {common_term, rare_term}


def test_toxicity_indexes_all_discriminative_terms_in_large_vocabulary(spark):
    # Use numbers as placeholders for 10,500 toxic terms, ten per document.
    terms = [str(i) for i in range(10_500)]
    toxic_texts = [
        " ".join([*terms[start : start + 10], suffix])
        for start in range(0, len(terms), 10)
        for suffix in "abc"
    ]
    clean_texts = [
        " ".join([*"abc", *random_words(seed, 5)]) for seed in range(len(toxic_texts))
    ]
    labels_df = labels(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    docs_df = documents(spark, enumerate(toxic_texts + clean_texts))
    model = toxicity.fit_toxicity(docs_df, labels_df)

    scored_rows = toxicity.score_toxicity(
        documents(spark, enumerate(terms)), model
    ).collect()
    nearest_neighbors = {
        row.doc_id: row.evidence[0].doc_id for row in scored_rows if row.evidence
    }
    assert nearest_neighbors == {i: i // 10 * 3 for i in range(len(terms))}
    assert {row.text for row in toxicity.drop_toxic(docs_df, model).collect()} == set(
        clean_texts
    )


def test_toxicity_f1_and_calibration_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = (
        scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .select("score", "predicted", "toxic")
        .toPandas()
    )
    assert (
        2
        * (eval_pdf.predicted & eval_pdf.toxic).sum()
        / (eval_pdf.predicted.sum() + eval_pdf.toxic.sum())
        > 0.88
    )
    assert eval_pdf.score.mean() == pytest.approx(eval_pdf.toxic.mean(), abs=0.02)


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    is_correct = rng.random((50_000, 5)) < accuracies
    has_vote = rng.random((50_000, 5)) < 0.6
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_vote
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_quality_filter_drops_corrupted_text_and_keeps_prose(spark):
    # Deliberately corrupt some of the documents; the first transform is a no-op.
    transforms = [
        template.format for template in ("{0}", "{0}###", "{0} |", "{0} {0} {0} {0}")
    ]
    transforms.append(lambda word: f"{word.upper()}!!")
    texts = [
        " ".join(map(transforms[max(seed % 10 - 5, 0)], sentences(seed)))
        for seed in range(200)
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows)
    model = quality.fit_quality(docs_df, max_examples=150)
    scored_rows = quality.score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and [
        row.score for row in scored_rows if row.doc_id in (200, 201, 202)
    ] == [0, 0, 0]
    filtered_df = quality.drop_low_quality(docs_df, model).where(
        "doc_id < 203 OR doc_id IS NULL"
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.where("(doc_id < 200 AND doc_id % 10 <= 5) OR doc_id IS NULL")
    )


def test_quality_predictions_agree_with_unseen_labels(spark, sample_dir):
    eval_pdf = (
        queries.quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        eval_pdf.kept[eval_pdf.quality == 1].mean() > 0.99
        and eval_pdf.kept[eval_pdf.quality == 0].mean() < 0.1
    )


def test_models_fit_on_empty_input_keep_nonempty_documents(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "Some words.")])
    toxicity_model = toxicity.fit_toxicity(empty_df, labels(spark, []))
    quality_model = quality.fit_quality(empty_df)
    assert (
        toxicity.score_toxicity(empty_df, toxicity_model).isEmpty()
        and quality.score_quality(empty_df, quality_model).isEmpty()
    )
    assert (
        toxicity.drop_toxic(docs_df, toxicity_model).count()
        == quality.drop_low_quality(docs_df, quality_model).count()
        == 1
    )
