"""A toxicity classifier trained by weak supervision.

Labeling functions (word lists and patterns) vote on every document. A generative label model
estimates each function's reliability and assigns soft labels. A sparse logistic regression is
trained on those labels; it also uses word features, so it can generalize beyond the functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from rowtide.llm.arrays import sigmoid
from rowtide.llm.indicators import FEATURES, SparseBinaryFeatures, hash_to_features
from rowtide.llm.label_model import (
    UNKNOWN,
    LabelModel,
    fit_label_model,
    predict_soft_labels,
)
from rowtide.llm.rows import bounded_sample, with_labels
from rowtide.llm.text import Strings, TextBuffer
from rowtide.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    TokenizedTexts,
    LabelingFunction,
    apply_labeling_functions,
    mine_labeling_functions,
)
from rowtide.llm.workers import Columns, with_text_columns

MAX_TRAINING_ROWS = 20_000
# Limits the number of distinct vote patterns, whose counts are collected to the driver.
MAX_LABELING_FUNCTIONS = 24

_WORD_FEATURES = range(MAX_LABELING_FUNCTIONS, FEATURES)
_MAX_SELECTED_WORDS = 500
_COORDINATE_DESCENT_PASSES = 60
# L1 and L2 regularization strengths.
_LASSO, _RIDGE = 1.0, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model of toxicity log odds: ``bias`` plus the vote and word feature ``weights``."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on labeling function votes for all documents, plus any known ``label`` (1 = toxic).

    Labels are used to mine more labeling functions and to anchor the label model. The classifier
    is fitted on at most ``max_rows`` documents. With no training signal, all scores are near 0.
    """
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id long, label int")
    train_docs = with_labels(docs, labels, "left")
    labeling_functions = [
        *labeling_functions,
        *mine_labeling_functions(train_docs.where(isnotnull("label")), max_rows),
    ]
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, mined ones included"
        )
    train_docs = train_docs.fillna({"label": UNKNOWN})
    bit_masks = 1 << np.arange(len(labeling_functions))

    def compute_vote_patterns(texts: Strings) -> Columns:
        return {
            "pattern": apply_labeling_functions(
                TokenizedTexts.of(texts), labeling_functions
            )
            @ bit_masks
        }

    def featurize(texts: Strings) -> Columns:
        tokenized = TokenizedTexts.of(texts)
        votes = apply_labeling_functions(tokenized, labeling_functions)
        return {
            "pattern": votes @ bit_masks,
            "features": _extract_features(tokenized, votes).to_arrow(),
        }

    pattern_counts = (
        with_text_columns(train_docs, compute_vote_patterns, "pattern long")
        .groupBy("pattern", "label")
        .count()
    )
    counts_table = pattern_counts.toArrow().sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in counts_table.columns
    )
    observations = patterns[:, None] & bit_masks > 0, counts, known_labels
    label_model = fit_label_model(*observations)
    soft_labels = predict_soft_labels(label_model, *observations)

    feature_schema = "pattern long, features array<int>"
    sample = with_text_columns(
        bounded_sample(train_docs, max_rows), featurize, feature_schema
    )
    table = sample.drop("text").toArrow().sort_by("doc_id")
    label = table["label"].to_numpy()
    pattern = table["pattern"].to_numpy()
    targets = np.where(
        label == UNKNOWN, soft_labels[np.searchsorted(patterns, pattern)], label
    )
    weights, bias = _fit_logistic_regression(
        SparseBinaryFeatures.from_arrow(table["features"]), targets, label_model.prior
    )
    return ToxicityModel(labeling_functions, label_model, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. Empty texts use only the bias term."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: Strings) -> Columns:
        tokenized = TokenizedTexts.of(texts)
        local_model = broadcast_model.value
        features = _extract_features(
            tokenized,
            apply_labeling_functions(tokenized, local_model.voters),
            local_model.weights,
        )
        return {"score": sigmoid(features.dot(local_model.weights) + local_model.bias)}

    return with_text_columns(docs, score_batch, "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below the threshold, preserving the input columns."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") < threshold).select("row.*")


def _extract_features(
    tokenized: TokenizedTexts, votes: np.ndarray, weights: np.ndarray | None = None
) -> SparseBinaryFeatures:
    """Build vote and hashed word features, skipping zero-weight words if ``weights`` is given."""
    word_features = hash_to_features(
        TextBuffer.of(tokenized.distinct).words().hashes(), _WORD_FEATURES
    )
    row_indices = tokenized.rows
    word_indices = tokenized.numbers
    if weights is not None:
        nonzero = np.flatnonzero((weights[word_features] != 0).take(word_indices))
        row_indices = row_indices[nonzero]
        word_indices = word_indices[nonzero]
    return SparseBinaryFeatures.of(
        len(votes), [np.nonzero(votes), (row_indices, word_features[word_indices])]
    )


def _fit_logistic_regression(
    features: SparseBinaryFeatures, targets: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels by coordinate descent.

    Uses only the votes and the words most associated with high targets. Weights are constrained
    to be non-negative, so benign words cannot offset toxic ones.
    """
    association = features.feature_sums(targets - prior) / np.sqrt(
        features.feature_sums(np.ones(len(features))) + 1
    )
    top_words = (
        MAX_LABELING_FUNCTIONS
        + np.argsort(-association[MAX_LABELING_FUNCTIONS:], kind="stable")[
            :_MAX_SELECTED_WORDS
        ]
    )
    selected_features = np.concatenate(
        [np.arange(MAX_LABELING_FUNCTIONS), np.sort(top_words)]
    )
    rows_by_feature = features.holders(selected_features)

    weights = np.zeros(FEATURES)
    prior_logit = np.log(prior / (1 - prior))
    bias_offset = 0.0
    margins = np.full(len(features), prior_logit)

    def update_coordinate(
        weight: float, row_indices: np.ndarray | slice, l1_penalty: float = 0
    ) -> float:
        predicted = sigmoid(margins[row_indices])
        gradient = (
            (predicted - targets[row_indices]).sum() + _RIDGE * weight + l1_penalty
        )
        step = np.clip(
            -gradient / ((predicted * (1 - predicted)).sum() + _RIDGE), -1, 1
        )
        step = max(step, -weight) if l1_penalty else step
        margins[row_indices] += step
        return weight + step

    for _ in range(_COORDINATE_DESCENT_PASSES):
        bias_offset = update_coordinate(bias_offset, slice(None))
        for feature, row_indices in zip(selected_features, rows_by_feature):
            weights[feature] = update_coordinate(weights[feature], row_indices, _LASSO)
    return weights, prior_logit + bias_offset
