"""A weakly supervised quality classifier, trained without ground-truth labels.

Labelling functions vote on every document, and their accuracies are estimated from the counts of
all vote patterns. The resulting posteriors are the soft labels of a logistic regression on hashed
features, which include the individual words and symbols that the labelling functions do not use.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    from_lists,
    list_parent_indices,
    mix64,
    generate_seeds,
    to_lists,
)
from tillhouse.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    release_memory,
    filter_by_text,
)
from tillhouse.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabelModel,
    TextProfile,
    fit_label_model,
    profile,
    sigmoid,
)
from tillhouse.llm.lexicon import ENGLISH_LEXICON, Lexicon
from tillhouse.llm.texts import chunk_batches

FEATURE_DIMENSIONS = 512
MAX_TRAINING_DOCUMENTS = 10_000
QUALITY_THRESHOLD = 0.5

# Thresholds at which a labelling function's statistic activates an indicator feature.
_LEVELS = np.array([0.0, 0.5, 1.0, 1.5, 2.0])
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
_TRAINING_BATCH_SIZE = 1000
_TOLERANCE = 1e-3


class QualityModel(NamedTuple):
    """The fitted label model and the weights of the linear scorer trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    documents: DataFrame, sample_size: int = MAX_TRAINING_DOCUMENTS
) -> QualityModel:
    """Fit the label model on all documents, and train the scorer on a bounded sample.

    The sample is the ``sample_size`` documents with the lowest id hashes.
    """
    texts = select_id_and_text(documents)
    # Safe to collect: there is at most one row per vote pattern, regardless of corpus size.
    pattern_counts = (
        map_batches(texts, _compute_votes, "votes array<byte>")
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.array([row[0] for row in sorted(pattern_counts)]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = fit_label_model(
        votes, np.array([row[1] for row in sorted(pattern_counts)], float)
    )
    weights = _fit_scorer(texts, label_model, sample_size)
    release_memory()
    return QualityModel(label_model, weights)


def classify_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = QUALITY_THRESHOLD,
    lexicon: Lexicon = ENGLISH_LEXICON,
) -> DataFrame:
    """Return ``doc_id``, label model ``posterior``, ``score``, ``abusive`` and ``keep`` per row.

    If no ``model`` is given, one is fitted to these documents. A document is kept if its score is
    at least ``threshold`` and ``lexicon`` does not flag it as abusive; pass ``EMPTY_LEXICON`` to
    use only the score.

    A text without words, including null or empty text, scores 0. Long texts are not truncated.
    Duplicate rows and null ids are passed through, other columns are ignored, and empty input
    returns no rows.
    """
    classifier = _make_classifier(
        model or fit_quality_model(documents), threshold, lexicon
    )

    def classify_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **classifier(chunk["text"])}
            )

    schema = (
        "doc_id long, posterior double, score double, abusive boolean, keep boolean"
    )
    return map_batches(select_id_and_text(documents), classify_batches, schema)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = QUALITY_THRESHOLD,
    lexicon: Lexicon = ENGLISH_LEXICON,
) -> DataFrame:
    """Return the documents that pass :func:`classify_quality`, one row per id, with all columns."""
    documents = deduplicate_by_id(documents)
    classifier = _make_classifier(
        model or fit_quality_model(documents), threshold, lexicon
    )
    return filter_by_text(documents, lambda texts: classifier(texts)["keep"])


def extract_hashed_features(text_profile: TextProfile) -> np.ndarray:
    """Build a feature row per text: word and symbol frequencies, threshold indicators and bias."""
    num_texts = len(text_profile.leanings)
    word_rows = list_parent_indices(text_profile.words.offsets)
    rows = np.concatenate([word_rows, text_profile.symbol_rows])
    hashes = np.concatenate(
        [text_profile.words.hashes, mix64(text_profile.symbols.astype(np.uint64))]
    )
    flat_indices = rows * FEATURE_DIMENSIONS + (hashes % FEATURE_DIMENSIONS).view(
        np.int64
    )
    counts = np.bincount(
        flat_indices, minlength=num_texts * FEATURE_DIMENSIONS
    ).reshape(num_texts, FEATURE_DIMENSIONS)
    features = np.ones((num_texts, FEATURE_DIMENSIONS + 1), np.float32)
    features[:, :-1] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    indicators = (text_profile.leanings[:, :, None] >= _LEVELS).reshape(num_texts, -1)
    rows, levels = np.nonzero(indicators)
    np.add.at(
        features,
        (rows, (generate_seeds(indicators.shape[1]) % FEATURE_DIMENSIONS)[levels]),
        1,
    )
    return features


def _make_classifier(
    model: QualityModel, threshold: float, lexicon: Lexicon
) -> Callable[[pa.Array], dict[str, np.ndarray]]:
    """Return a function that maps an array of texts to their classification columns."""
    is_abusive = lexicon.matcher()

    def classify_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        text_profile = profile(texts)
        words = text_profile.words
        score = sigmoid(extract_hashed_features(text_profile) @ model.weights) * (
            np.diff(words.offsets) > 0
        )
        abusive = is_abusive(words)
        return {
            "posterior": model.labels.posterior(text_profile.votes),
            "score": score,
            "abusive": abusive,
            "keep": (score >= threshold) & ~abusive,
        }

    return classify_texts


def _compute_votes(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        yield pa.record_batch(
            {"votes": _matrix_to_list_array(profile(chunk["text"]).votes)}
        )


def _build_training_examples(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        text_profile = profile(chunk["text"])
        columns = map(
            _matrix_to_list_array,
            (text_profile.votes, extract_hashed_features(text_profile)),
        )
        yield pa.record_batch(list(columns), names=["votes", "features"])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _fit_scorer(
    texts: DataFrame, label_model: LabelModel, sample_size: int
) -> np.ndarray:
    """Fit a ridge-penalised logistic regression to the sample's posteriors by Newton's method."""
    id_hash = F.xxhash64("doc_id")
    lowest_hashes = texts.select(id_hash.alias("lot")).orderBy("lot").limit(sample_size)
    sampled_texts = texts.filter(
        id_hash <= F.lit(lowest_hashes.agg(F.max("lot")).first()[0])
    )
    examples = map_batches(
        sampled_texts,
        _build_training_examples,
        "votes array<byte>, features array<float>",
    )
    training_batches = (
        examples.limit(sample_size).toArrow().to_batches(_TRAINING_BATCH_SIZE)
    )

    weights = np.zeros(FEATURE_DIMENSIONS + 1)
    for _ in range(_NEWTON_STEPS):
        gradient = _RIDGE_PENALTY * weights
        hessian = _RIDGE_PENALTY * np.eye(len(weights))
        for batch in filter(len, training_batches):
            votes, features = (
                from_lists(column)[0].reshape(len(batch), -1)
                for column in batch.columns
            )
            predicted = sigmoid(features @ weights)
            gradient += (predicted - label_model.posterior(votes)) @ features
            scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
