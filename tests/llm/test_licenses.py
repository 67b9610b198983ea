from __future__ import annotations

import random

import pytest

from orbitscreen.llm import licenses
from orbitscreen.llm.licenses import BASE_PHRASES, TEMPLATES, Template
from tests.llm.corpora import (
    alphanumeric_words,
    documents,
    sort_rows,
    random_words,
    collect_sorted_tuples,
    with_edge_case_rows,
)


def find_phrase_offsets(phrase: list[str], words: list[str]) -> list[int]:
    return [
        start
        for start, word in enumerate(words)
        if word == phrase[0] and words[start:][: len(phrase)] == phrase
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_block_filtering_matches_brute_force_search(spark, threshold):
    templates = [
        Template(
            str(seed), " ".join(random_words(seed, 2 + seed % 9, 25)), seed % 9 == 0
        )
        for seed in range(20)
    ]
    rows = [
        (seed, " ".join(random_words(seed + 100, 3 * seed, 30))) for seed in range(30)
    ]
    stride, expected = 4, []
    for doc_id, text in rows:
        words = text.split()
        for start in range(0, len(words), stride):
            block = words[start : start + stride + 9]
            for template_id, template in enumerate(templates):
                containment = len(set(block) & set(template.words)) / len(
                    set(template.words)
                )
                offsets = [
                    start + offset
                    for offset in find_phrase_offsets(template.words, block)
                    if offset < stride
                ]
                if offsets if template.is_phrase else containment >= threshold:
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            template.label,
                            containment,
                            offsets * template.is_phrase,
                        )
                    )
    assert len(expected) > 50
    assert collect_sorted_tuples(
        licenses.find_matching_blocks(
            documents(spark, rows), templates, threshold, stride
        )
    ) == sort_rows(expected)


def test_counts_each_phrase_occurrence_once(spark):
    choice = random.Random(1).choice
    fragments = [
        "GNU general\nPublic-LICENSE",
        "cc",
        "by",
        "CC_BY",
        "mit",
        "license",
        "Apache",
        "mitá",
        "x",
        "licenses",
    ]
    rows = with_edge_case_rows(
        " ".join(choice(fragments) for _ in range(40 * size + 9)) for size in range(12)
    )
    expected = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matches = [
            (offset, phrase.label)
            for phrase in BASE_PHRASES
            for offset in find_phrase_offsets(phrase.words, words)
        ]
        offsets = [offset for offset, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(offsets, default=None),
                max(offsets, default=None),
                labels,
            )
        )
    assert collect_sorted_tuples(
        licenses.scan_licenses(documents(spark, rows)).drop("labels", "score")
    ) == sort_rows(expected)


def test_labels_reworded_notice_without_python_udfs_or_cross_joins(spark):
    notice = next(
        template.text for template in TEMPLATES if template.label == "bsd"
    ).replace("binary", "compiled")
    rows = enumerate(
        [
            f"{' '.join(random_words(1, 90))} {notice}",
            "CC BY-NC 4.0",
            "by the cc of a license, mit",
            None,
        ],
        1,
    )
    result_df = licenses.scan_licenses(documents(spark, rows)).select(
        "doc_id", "base_labels", "labels", "score"
    )
    expected_matches = [(1, "", "bsd", 18 / 19), (2, "cc-by", "cc-by,cc-by-nc", 1)]
    assert collect_sorted_tuples(result_df) == [
        *expected_matches,
        (3, "", "", 0),
        (4, "", "", 0),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "MapInArrow", "NestedLoop", "Cartesian")
    )


def test_case_folding_does_not_map_non_ascii_characters_to_ascii(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["KIT", "\N{KELVIN SIGN}IT", "K\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T"]
        ),
    )
    assert [
        row.doc_id
        for row in licenses.find_matching_blocks(
            docs_df, [Template("kit", "kit")]
        ).collect()
    ] == [0]


def test_handles_empty_input_and_rejects_templates_without_words(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="needs a word"):
        licenses.find_matching_blocks(documents(spark, []), [Template("none", "...")])
