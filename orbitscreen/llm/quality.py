"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on each document or abstain. Expectation-maximisation estimates their
accuracies from their agreement. The resulting posteriors are used as soft labels to train a linear model on hashed
features, which also scores documents where the heuristics abstain or disagree.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitscreen.llm.batches import (
    to_list_array,
    bytes_to_array,
    from_list_array,
    splitmix64,
    offsets_to_segment_ids,
    sigmoid,
    iter_text_chunks,
    to_utf8_buffer,
)
from orbitscreen.llm.corpus import (
    bounded_sample,
    broadcast,
    select_texts,
    filter_by_text,
)
from orbitscreen.llm.words import WHITESPACE_RULE, hash_strings, split_words

MAX_EXAMPLES = 5_000
FEATURE_BITS = 16
THRESHOLD = 0.5

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Word shapes map uppercase to "A", lowercase and non-ASCII bytes to "a", and digits to "0". Punctuation is unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_PLAIN_WORD_PATTERN = r"""["'(]?(A|A?a([-'][Aa]{1,2})*|0)["')]?[.,;:?!]?"""


class TextProfile:
    """Words and word shapes for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts, WHITESPACE_RULE)
        self.n_words = np.diff(words.offsets)
        self.owner = offsets_to_segment_ids(words.offsets)
        data, byte_offsets = to_utf8_buffer(words.vocabulary)
        full_shapes = bytes_to_array(
            data.translate(_WORD_SHAPE_TABLE), byte_offsets
        ).dictionary_encode()
        shapes = pc.replace_substring_regex(
            full_shapes.dictionary, "(a)a+|(0)0+|(AA)A+", r"\1\2\3"
        ).dictionary_encode()
        self.shapes = shapes.dictionary
        self.shape_codes = shapes.indices.to_numpy()[full_shapes.indices.to_numpy()][
            words.codes
        ]
        self.follows = np.diff(self.owner, prepend=-1) == 0
        self.repeats = self.follows & (words.codes == np.roll(words.codes, 1))

    def share(self, word_values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text."""
        return np.bincount(self.owner, word_values, len(self.n_words)) / np.maximum(
            self.n_words, 1
        )

    def shaped(self, pattern: str) -> np.ndarray:
        """Return the fraction of words whose shape matches ``pattern`` and that don't repeat the previous word."""
        is_match = np.array(
            [bool(re.fullmatch(pattern, shape)) for shape in self.shapes.to_pylist()],
            bool,
        )
        return self.share(is_match[self.shape_codes] & ~self.repeats)

    def variety(self) -> np.ndarray:
        """Return the ratio of distinct bigrams to words for each text."""
        codes = self.words.codes.astype(np.uint64)
        vocab_size = len(self.words.vocabulary)
        bigrams = (
            splitmix64(
                codes * (vocab_size + 1)
                + np.where(self.follows, np.roll(codes, 1), vocab_size)
            )
            >> 32
        )
        keys = np.sort(self.owner.astype(np.uint64) << 32 | bigrams)
        return self.share(np.append(True, keys[1:] != keys[:-1])[: len(keys)])

    def short_words(self) -> np.ndarray:
        """Return the fraction of lowercase words of up to three characters.

        This approximates the fraction of function words in most languages.
        """
        vocabulary = self.words.vocabulary
        is_short = pc.and_(
            pc.less_equal(pc.utf8_length(vocabulary), 3), pc.utf8_is_lower(vocabulary)
        )
        return self.share(np.array(is_short, bool)[self.words.codes] & ~self.repeats)

    def features(self) -> np.ndarray:
        """Return three hashed features per word: the word, its shape, and its shape bigram with the previous word."""
        shapes = hash_strings(self.shapes)[self.shape_codes]
        shapes[self.repeats] = 1
        prev_shapes = np.where(self.follows, np.roll(shapes, 1), 0)
        hashes = (
            hash_strings(self.words.vocabulary)[self.words.codes],
            splitmix64(shapes),
            splitmix64(3 * shapes + prev_shapes),
        )
        return np.stack(
            [(values >> 64 - FEATURE_BITS).astype(np.int32) for values in hashes]
        )


def _vote(
    good: np.ndarray | bool = False, junk: np.ndarray | bool = False
) -> np.ndarray:
    return np.select([junk, good], [JUNK, GOOD], ABSTAIN)


def _label_plain_words(profile: TextProfile) -> np.ndarray:
    plain_ratio = profile.shaped(_PLAIN_WORD_PATTERN)
    return _vote(good=plain_ratio >= 0.8, junk=plain_ratio < 0.6)


def _label_symbols(profile: TextProfile) -> np.ndarray:
    symbol_ratio = profile.shaped(r"[^Aa0]+|.*[^Aa0.,'\")]{2}.*")
    return _vote(junk=symbol_ratio > 0.2)


def _label_uppercase(profile: TextProfile) -> np.ndarray:
    return _vote(junk=profile.shaped(".*AA.*") > 0.4)


def _label_repetition(profile: TextProfile) -> np.ndarray:
    return _vote(junk=profile.share(profile.repeats) > 0.35)


def _label_lexical_diversity(profile: TextProfile) -> np.ndarray:
    return _vote(junk=profile.variety() < 0.3)


def _label_function_words(profile: TextProfile) -> np.ndarray:
    short_ratio = profile.short_words()
    return _vote(
        good=short_ratio >= 0.15, junk=(short_ratio < 0.06) & (profile.n_words >= 30)
    )


def _label_sentences(profile: TextProfile) -> np.ndarray:
    end_ratio = profile.shaped(r"A?a[.?!]")
    mid_ratio = profile.shaped("A?a,?")
    return _vote(
        good=(end_ratio >= 0.02) & (end_ratio + mid_ratio >= 0.7),
        junk=(end_ratio < 0.01) & (profile.n_words >= 100),
    )


Labeller = Callable[[TextProfile], np.ndarray]

LABELLERS: Mapping[str, Labeller] = {
    "plain_words": _label_plain_words,
    "symbols": _label_symbols,
    "shouting": _label_uppercase,
    "stutter": _label_repetition,
    "variety": _label_lexical_diversity,
    "function_words": _label_function_words,
    "sentences": _label_sentences,
}
# The label model collects one row per distinct vote pattern, so at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12


@dataclass(frozen=True)
class LabelModel:
    """Label model that assumes independent labeller errors, with one accuracy per labeller on non-abstain votes."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns and their counts using expectation-maximisation.

        A prior of ten pseudo-votes, eight of them correct, biases each labeller towards better-than-chance accuracy.
        """
        model = cls(0.5, np.full(votes.shape[1], 0.8))
        for _ in range(500):
            p_good = model.posterior(votes)
            expected_correct = (counts * p_good) @ (votes == GOOD) + (
                counts * (1 - p_good)
            ) @ (votes == JUNK)
            accuracies = (expected_correct + 8) / (counts @ (votes != ABSTAIN) + 10)
            max_delta = np.abs(accuracies - model.accuracies).max()
            model = cls((counts @ p_good + 1) / (counts.sum() + 2), accuracies)
            if max_delta < 1e-9:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given its votes."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, profile: TextProfile) -> np.ndarray:
        logits = _logit(self.label_model.good_share) + profile.share(
            self.weights[profile.features()].sum(axis=0)
        )
        return np.where(profile.n_words > 0, sigmoid(logits), 0)


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Estimate labeller accuracies on all documents, then train the classifier on at most ``max_examples`` of them.

    Duplicate rows all count towards the accuracies, but training examples are deduplicated by id. Empty input yields
    a neutral model.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give between 1 and {MAX_LABELLERS} labellers")

    def apply_labellers(profile: TextProfile) -> np.ndarray:
        return np.column_stack(
            [labeller(profile) for labeller in labellers.values()]
        ).astype(np.int8)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            votes = apply_labellers(TextProfile(chunk["text"]))
            yield pa.record_batch(
                {
                    "votes": to_list_array(
                        np.arange(len(chunk) + 1) * len(labellers), votes.ravel()
                    )
                }
            )

    texts = select_texts(docs)
    pattern_counts = sorted(
        texts.mapInArrow(label_partition, "votes ARRAY<TINYINT>")
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.array([row["votes"] for row in pattern_counts]).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(
        votes, np.array([row["count"] for row in pattern_counts])
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            profile = TextProfile(chunk["text"])
            keys, counts = np.unique(
                profile.owner << FEATURE_BITS | profile.features(), return_counts=True
            )
            row_ids = keys >> FEATURE_BITS
            offsets = np.searchsorted(row_ids, np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "good": label_model.posterior(apply_labellers(profile)),
                    "features": to_list_array(
                        offsets, (keys - (row_ids << FEATURE_BITS)).astype(np.int32)
                    ),
                    "shares": to_list_array(
                        offsets, (counts / profile.n_words[row_ids]).astype(np.float32)
                    ),
                }
            )

    sampled_ids = bounded_sample(docs.select("doc_id"), "doc_id", max_examples)
    sample = (
        texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    examples = sample.mapInArrow(
        build_examples,
        "doc_id BIGINT, good DOUBLE, features ARRAY<INT>, shares ARRAY<FLOAT>",
    )
    return QualityModel(
        label_model,
        _fit_logistic_regression(
            examples.toArrow().sort_by("doc_id"), _logit(label_model.good_share)
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and its probability of being good as ``score``. Texts with no words score 0."""
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": broadcast_model.value.scores(TextProfile(chunk["text"])),
                }
            )

    return select_texts(docs).mapInArrow(score_partition, "doc_id BIGINT, score DOUBLE")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``. Each row is scored on its own text."""
    broadcast_model = broadcast(docs.sparkSession, model)
    return filter_by_text(
        docs,
        lambda texts: broadcast_model.value.scores(TextProfile(texts)) >= threshold,
    )


def _fit_logistic_regression(examples: pa.Table, bias: float) -> np.ndarray:
    """Fit logistic regression to soft labels using gradient descent with Nesterov momentum and light weight decay.

    Very rare features would barely be updated, so they are skipped and keep a weight of 0.
    """
    offsets, features = from_list_array(examples["features"])
    values = from_list_array(examples["shares"])[1]
    labels = examples["good"].to_numpy()
    n_features = 1 << FEATURE_BITS
    n_examples = max(len(labels), 1)
    is_frequent = (np.bincount(features, values, n_features) >= 1e-4 * n_examples)[
        features
    ]
    row_ids = offsets_to_segment_ids(offsets)[is_frequent]
    features = features[is_frequent].astype(np.intp)
    values = values[is_frequent]

    weights = np.zeros(n_features)
    lookahead = np.zeros(n_features)
    for step in range(150):
        errors = (
            sigmoid(
                bias + np.bincount(row_ids, lookahead[features] * values, len(labels))
            )
            - labels
        )
        gradient = (
            np.bincount(features, errors[row_ids] * values, n_features) / n_examples
            + 1e-4 * lookahead
        )
        weights, prev_weights = lookahead - 2 * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
