"""Extract the main text of web pages using maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words have positive scores and tags have negative scores. The weights are learned from labelled pages: the more often
a feature occurs in the main content, the higher it scores. A single scan then finds the highest-scoring span of a page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit

from orbitscreen.llm.batches import iter_text_chunks
from orbitscreen.llm.corpus import bounded_sample
from orbitscreen.llm.markup import LANDMARKS, Token, tokenize
from orbitscreen.runtime import repartition_small_scan

MAX_EXAMPLES = 2_000
MAX_FEATURES = 5_000

# A token's region: inside or outside the page's article landmark, or unmarked if the page has none.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Prior probabilities that a (tag, word) in each region belongs to the main content.
_PRIORS = {INSIDE: (0.95, 0.99), OUTSIDE: (0.01, 0.001), UNMARKED: (0.5, 0.7)}

# A token's (is_text, name, region).
Feature = tuple[bool, str, str]


@dataclass(frozen=True)
class ContentModel:
    """Token scoring model based on each feature's in-content and total counts in labelled pages."""

    counts: dict[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, feature: Feature) -> float:
        is_text, _, region = feature
        content_count, total_count = self.counts.get(feature, (0, 0))
        probability = (content_count + 2 * _PRIORS[region][is_text]) / (total_count + 2)
        return -math.log1p(-probability) if is_text else math.log(probability)


def fit_content_model(
    pages: DataFrame, label_col: str | None = None, max_examples: int = MAX_EXAMPLES
) -> ContentModel:
    """Fit the weights on rows of ``page_id`` and ``html``, sampling at most ``max_examples`` page ids.

    ``label_col`` names the column holding each page's main text. Unlabelled pages fall back to their ``article`` or
    ``main`` element. Pages with neither a label nor such an element, or whose label text isn't found, are skipped.
    """
    sampled_ids = bounded_sample(pages.select("page_id"), "page_id", max_examples)
    label = col(label_col) if label_col else lit(None).cast("string")
    rows = pages.select(
        "page_id", coalesce("html", lit("")).alias("text"), label.alias("label")
    )
    sample = repartition_small_scan(
        rows.join(broadcast(sampled_ids), "page_id", "left_semi")
    )
    partial_counts = sample.mapInArrow(
        _count_features,
        "is_text BOOLEAN, name STRING, place STRING, inside BOOLEAN, n BIGINT",
    )
    feature_counts = partial_counts.groupBy("is_text", "name", "place").agg(
        expr("sum(if(inside, n, 0)) AS in_content"), expr("sum(n) AS seen")
    )
    top_features = feature_counts.orderBy(
        desc("seen"), "is_text", "name", "place"
    ).limit(MAX_FEATURES)
    return ContentModel(
        {tuple(row[:3]): tuple(row[3:]) for row in top_features.collect()}
    )


def extract_text(pages: DataFrame, model: ContentModel = ContentModel()) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Menus, ads, comments and other boilerplate are removed, even inside the article. Character references are decoded,
    and whitespace and block boundaries collapse to a single space. Ties between spans resolve to the first. Null pages
    and pages without words yield an empty string. Duplicate rows are preserved.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = [
                extract_main_text(page, model) for page in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    rows = repartition_small_scan(
        pages.select("page_id", "url", coalesce("html", lit("")).alias("text"))
    )
    return rows.mapInArrow(
        extract_batches, f"{rows.drop('text').schema.toDDL()}, text STRING"
    )


def extract_main_text(page: str, model: ContentModel) -> str:
    tokens = tokenize(page)
    start, end = find_max_subarray(
        [count * model.weight(feature) for feature, count in _extract_features(tokens)]
    )
    return " ".join("".join(token.text for token in tokens[start:end]).split())


def find_max_subarray(scores: list[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, or an empty range if no score is positive."""
    best_sum = 0.0
    best_bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, position
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_bounds = (start, position + 1)
    return best_bounds


def _extract_features(tokens: list[Token]) -> list[tuple[Feature, int]]:
    """Return a (feature, count) pair per token. Tags count once and text counts once per word."""
    text_landmarks = {
        token.landmark for token in tokens if token.is_text and not token.text.isspace()
    }
    main_landmark = next(
        (landmark for landmark in LANDMARKS if landmark in text_landmarks), None
    )

    def get_region(token: Token) -> str:
        return (
            UNMARKED
            if main_landmark is None
            else INSIDE if token.landmark == main_landmark else OUTSIDE
        )

    return [
        ((t.is_text, t.name, get_region(t)), len(t.text.split()) if t.is_text else 1)
        for t in tokens
    ]


def _labelled_range(
    tokens: list[Token], features: list[tuple[Feature, int]], label: str | None
) -> range:
    """Return the range of token indices from the first to the last word of the main content."""
    if label is None:
        content_mask = (
            is_text and region == INSIDE and word_count > 0
            for (is_text, _, region), word_count in features
        )
        content_indices = [i for i, is_content in enumerate(content_mask) if is_content]
    else:
        stripped_texts = ["".join(token.text.split()) for token in tokens]
        stripped_label = "".join(label.split())
        start = "".join(stripped_texts).find(stripped_label)
        char_to_token = [i for i, text in enumerate(stripped_texts) for _ in text]
        content_indices = (
            char_to_token[start : start + len(stripped_label)] if start >= 0 else []
        )
    return (
        range(content_indices[0], content_indices[-1] + 1)
        if content_indices
        else range(0)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for chunk in iter_text_chunks(batches):
        for page, label in zip(chunk["text"].to_pylist(), chunk["label"].to_pylist()):
            features = _extract_features(tokens := tokenize(page))
            if content_range := _labelled_range(tokens, features, label):
                for i, ((is_text, name, region), count) in enumerate(features):
                    # Also count each feature as UNMARKED so that the model generalizes to pages without a landmark.
                    for feature_region in {region, UNMARKED}:
                        counts[
                            is_text, name, feature_region, i in content_range
                        ] += count
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["is_text", "name", "place", "inside", "n"])
