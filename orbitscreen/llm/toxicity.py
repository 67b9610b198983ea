"""k-NN toxicity classifier: exact TF-IDF cosine similarity, distance-weighted voting and a calibrated score.

An insult is a few words in a long text, so cosine similarity over all words would mostly compare topics. The vectors
are therefore restricted to terms that are predictive of the label. A term is a word or a word's stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode

from orbitscreen.llm.batches import (
    to_list_array,
    from_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    sigmoid,
    iter_text_chunks,
)
from orbitscreen.llm.block_max import BlockMaxIndex
from orbitscreen.llm.corpus import (
    bounded_sample,
    broadcast,
    select_texts,
    filter_by_text,
)
from orbitscreen.llm.words import ALPHANUMERIC_LOWERCASE_RULE, split_words
from orbitscreen.runtime import materialize

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
STEM_CHARS = 5
THRESHOLD = 0.5

_FOLDS = 5
# A candidate term must occur in at least two toxic examples and predict the label with at least this precision.
_MIN_PRECISION = 0.5
# A selected term must have at least this probability of making a text toxic on its own.
_MIN_STRENGTH = 0.05
_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
    )
)


class TermCounts(NamedTuple):
    """CSR document-term matrix: text ``i`` has ``terms[offsets[i]:offsets[i + 1]]``, with frequencies in ``counts``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def only(self, text_mask: np.ndarray, term_mask: np.ndarray) -> TermCounts:
        """Filter the texts and terms by boolean masks, preserving term IDs."""
        text_indices = offsets_to_segment_ids(self.offsets)
        keep_mask = text_mask[text_indices] & term_mask[self.terms]
        lengths = np.bincount(text_indices[keep_mask], minlength=len(text_mask))[
            text_mask
        ]
        return TermCounts(
            counts_to_offsets(lengths), self.terms[keep_mask], self.counts[keep_mask]
        )

    def renumbered(self, term_mask: np.ndarray) -> TermCounts:
        """Filter the terms by a boolean mask and reindex them consecutively from zero."""
        filtered = self.only(np.ones(len(self.offsets) - 1, bool), term_mask)
        return filtered._replace(terms=np.cumsum(term_mask)[filtered.terms] - 1)


class ExampleIndex:
    """Nearest-neighbour index of labelled texts as unit vectors. Identical vectors are merged into one example.

    Only terms with a nonzero ``idf`` are used.
    """

    def __init__(
        self,
        ids: np.ndarray,
        toxic: np.ndarray,
        counts: TermCounts,
        idf: np.ndarray,
        neighbours: int,
    ):
        self.idf, self.neighbours = idf, neighbours
        texts_by_vector: dict[tuple, list[int]] = {}
        for text_idx, terms, weights, _ in self.vectors(counts):
            # Sorting by this key puts examples with the same top term in the same blocks, tightening block-max bounds.
            texts_by_vector.setdefault(
                (terms[weights.argmax()], tuple(terms), tuple(weights)), []
            ).append(text_idx)
        keys = sorted(texts_by_vector)
        self.ids = np.array([ids[texts_by_vector[key]].min() for key in keys], np.int64)
        self.sizes = np.array([len(texts_by_vector[key]) for key in keys])
        self.toxic_shares = np.array(
            [toxic[texts_by_vector[key]].mean() for key in keys]
        )
        self.index = BlockMaxIndex(
            np.array(
                [example_idx for example_idx, key in enumerate(keys) for _ in key[1]],
                np.int64,
            ),
            np.array([term for key in keys for term in key[1]], np.int64),
            np.array([weight for key in keys for weight in key[2]]),
            len(idf),
        )

    def vectors(
        self, counts: TermCounts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """Yield (text index, terms, normalized TF-IDF weights, total occurrences) for each text with a selected term."""
        offsets, terms, term_freqs = counts.only(
            np.ones(len(counts.offsets) - 1, bool), self.idf > 0
        )
        weights = (1 + np.log(term_freqs)) * self.idf[terms]
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            if end > start:
                vector = weights[start:end]
                yield text_idx, terms[start:end], vector / np.linalg.norm(
                    vector
                ), term_freqs[start:end].sum()

    def votes(self, counts: TermCounts) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's calibration features from the k-NN vote, and its neighbours as evidence."""
        features = np.zeros((len(counts.offsets) - 1, 5))
        features[:, 0] = 1
        evidence = [[] for _ in features]
        for text_idx, terms, weights, occurrences in self.vectors(counts):
            nearest, cosines = self.index.nearest(terms, weights, self.neighbours)
            vote_weights = np.sqrt(self.sizes[nearest]) * cosines / (1.05 - cosines)
            vote = vote_weights @ self.toxic_shares[nearest] / vote_weights.sum()
            features[text_idx, 1:] = (
                vote,
                1 - vote,
                vote * cosines[0],
                vote * min(np.log(occurrences), 2),
            )
            evidence[text_idx] = list(
                zip(
                    self.ids[nearest].tolist(),
                    cosines.tolist(),
                    self.toxic_shares[nearest].tolist(),
                )
            )
        return features, evidence


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    examples: ExampleIndex
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the calibrated toxicity score and evidence for each text."""
        features, evidence = self.examples.votes(count_terms(texts, self.vocabulary)[0])
        return sigmoid(features @ self.calibration), evidence


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit the model on a sample of at most ``max_examples`` documents whose ``toxic`` label is 0 or 1.

    IDF is computed over all documents. Votes are calibrated by logistic regression on out-of-fold examples, held
    out from both the index and feature selection. Null and other labels are ignored. Texts labelled more than once
    are deduplicated and count as toxic if any label is toxic. Without labels, every score is low.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
    )
    grouped_by_text = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("text")
    sample = materialize(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    candidates = _find_candidate_terms(sample)

    table = _with_term_counts(sample, candidates).toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    counts = TermCounts(
        *from_list_array(table["terms"]), from_list_array(table["counts"])[1]
    )
    folds = [np.arange(len(ids)) % _FOLDS == fold_idx for fold_idx in range(_FOLDS)]
    selected = _select_predictive_terms(
        counts, toxic, np.ones(len(ids), bool), len(candidates)
    )
    selected_by_fold = np.array(
        [
            _select_predictive_terms(counts, toxic, ~held_out, len(candidates))
            for held_out in folds
        ]
    )

    vocab_mask = selected | selected_by_fold.any(axis=0)
    vocabulary, counts = candidates.filter(vocab_mask), counts.renumbered(vocab_mask)
    idf = _compute_idf(texts, vocabulary)
    features, targets = [], []
    for held_out, term_mask in zip(folds, selected_by_fold[:, vocab_mask]):
        train_index = ExampleIndex(
            ids[~held_out],
            toxic[~held_out],
            counts.only(~held_out, term_mask),
            idf * term_mask,
            neighbours,
        )
        features.append(train_index.votes(counts.only(held_out, term_mask))[0])
        targets.append(toxic[held_out])
    calibration = _fit_logistic_regression(
        np.concatenate(features), np.concatenate(targets)
    )
    return ToxicityModel(
        vocabulary,
        ExampleIndex(ids, toxic, counts, idf * selected[vocab_mask], neighbours),
        calibration,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability as ``score``, and nearest examples as ``evidence``.

    A text with none of the model's terms, such as an empty one, gets no evidence and the calibrated baseline score.
    Ties between neighbours are broken deterministically. Duplicate rows are each scored.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            scores, evidence = broadcast_model.value.judge(chunk["text"])
            evidence = pa.array(evidence, _EVIDENCE_TYPE)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": scores, "evidence": evidence}
            )

    evidence_type = "ARRAY<STRUCT<doc_id: BIGINT, cosine: DOUBLE, toxic_share: DOUBLE>>"
    return select_texts(docs).mapInArrow(
        score_batches, f"doc_id BIGINT, score DOUBLE, evidence {evidence_type}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each row is scored on its own text."""
    broadcast_model = broadcast(docs.sparkSession, model)
    return filter_by_text(
        docs, lambda texts: broadcast_model.value.judge(texts)[0] < threshold
    )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[TermCounts, pa.Array]:
    """Return per-text term counts and the vocabulary, which defaults to all terms found. Stems end with a hyphen."""
    words = split_words(texts, ALPHANUMERIC_LOWERCASE_RULE)
    stems = pc.utf8_replace_slice(words.vocabulary, STEM_CHARS, 2**31 - 1, "-")
    stems = pc.if_else(
        pc.greater(pc.utf8_length(words.vocabulary), STEM_CHARS), stems, None
    )
    if vocabulary is None:
        vocabulary = pa.concat_arrays([words.vocabulary, stems.drop_null().unique()])
    text_indices = offsets_to_segment_ids(words.offsets)
    stride = max(len(vocabulary), 1)
    keys = []
    for forms in (words.vocabulary, stems):
        terms = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()[words.codes]
        keys.append(text_indices[terms >= 0] * stride + terms[terms >= 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        TermCounts(
            np.searchsorted(keys, np.arange(len(texts) + 1) * stride),
            keys % stride,
            counts,
        ),
        vocabulary,
    )


def _find_candidate_terms(sample: DataFrame) -> pa.Array:
    """Return the terms associated with toxic examples, strongest association first."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            counts, vocabulary = count_terms(chunk["text"])
            is_toxic = (
                chunk["toxic"].to_numpy()[offsets_to_segment_ids(counts.offsets)] == 1
            )
            doc_freqs = np.bincount(counts.terms, minlength=len(vocabulary))
            toxic = np.bincount(counts.terms[is_toxic], minlength=len(vocabulary))
            yield pa.record_batch(
                {"term": vocabulary, "holders": doc_freqs, "toxic": toxic}
            )

    term_stats = sample.mapInArrow(
        count_doc_freqs, "term STRING, holders BIGINT, toxic BIGINT"
    ).groupBy("term")
    term_stats = term_stats.agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    candidates = term_stats.filter(
        f"toxic >= 2 AND toxic >= {_MIN_PRECISION} * holders"
    )
    table = candidates.selectExpr("term", "toxic * toxic / holders AS lean").toArrow()
    return table.sort_by([("lean", "descending"), ("term", "ascending")])[
        "term"
    ].combine_chunks()


def _with_term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace the ``text`` column with ``terms`` and ``counts`` array columns."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            (offsets, terms, counts), _ = count_terms(chunk["text"], vocabulary)
            with_terms = chunk.drop_columns("text").append_column(
                "terms", to_list_array(offsets, terms)
            )
            yield with_terms.append_column("counts", to_list_array(offsets, counts))

    return texts.mapInArrow(
        vectorize_batches,
        f"{texts.drop('text').schema.toDDL()}, terms ARRAY<BIGINT>, counts ARRAY<BIGINT>",
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF. A sentinel term appended to every text gives the document count in the same pass."""
    doc_terms = _with_term_counts(texts, vocabulary).select(
        explode(array_append("terms", len(vocabulary))).alias("term")
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, count in doc_terms.groupBy("term").count().collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _select_predictive_terms(
    counts: TermCounts, toxic: np.ndarray, train_mask: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a mask of predictive terms, found by fitting a noisy-OR model to the texts in ``train_mask``.

    Responsibility for a toxic label is split among the text's terms. This excludes the ordinary words of a heavily
    duplicated text, which correlate with the label only because they co-occur with real insults.
    """
    counts = counts.only(train_mask, np.ones(vocab_size, bool))
    toxic = toxic[train_mask]
    text_indices = offsets_to_segment_ids(counts.offsets)
    doc_freqs = np.bincount(counts.terms, minlength=vocab_size)
    terms = counts.terms[toxic[text_indices] == 1]
    text_indices = text_indices[toxic[text_indices] == 1]
    toxic_freqs = np.bincount(terms, minlength=vocab_size)
    strength = np.where(
        (toxic_freqs >= 2) & (toxic_freqs >= _MIN_PRECISION * doc_freqs),
        toxic_freqs / (doc_freqs + 1),
        0,
    )
    # Split responsibility up front: an EM step shrinks a term found in n duplicates by only one part in n + 1.
    normalizer = np.maximum(np.bincount(text_indices, strength[terms]), 1)
    strength = (
        strength
        * np.bincount(terms, (1 / normalizer)[text_indices], vocab_size)
        / (doc_freqs + 1)
    )
    for _ in range(200):
        nontoxic_probs = 0.999 * np.exp(
            np.bincount(text_indices, np.log1p(-strength)[terms])
        )
        strength = (
            strength
            * np.bincount(terms, (1 / (1 - nontoxic_probs))[text_indices], vocab_size)
            / (doc_freqs + 1)
        )
    return strength >= _MIN_STRENGTH


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by damped Newton steps, with a weak L2 prior that toxicity is rare unless the neighbours are toxic."""
    prior = np.array([-3.0, 4.0, 0.0, 0.0, 0.0])
    l2_penalty = 0.3
    weights = prior.copy()
    for _ in range(60):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * (weights - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights
