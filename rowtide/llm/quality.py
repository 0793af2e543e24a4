"""A text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators for word n-grams and word-shape n-grams. Shapes capture layout,
symbols and repeated words in any language. Each feature is scaled by its log-count ratio between
good and bad texts. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al.,
2008), and its margins are calibrated on out-of-fold predictions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rowtide.llm.arrays import mix64, sigmoid
from rowtide.llm.indicators import (
    FEATURES,
    SparseBinaryFeatures,
    hash_to_features,
    ngrams,
)
from rowtide.llm.rows import bounded_sample, with_labels
from rowtide.llm.text import Strings, TextBuffer
from rowtide.llm.workers import Columns, with_text_columns

MAX_TRAINING_ROWS = 10_000

_SHAPE_FEATURES = range(FEATURES // 8)
_WORD_FEATURES = range(FEATURES // 8, FEATURES)
_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.1


def _char_class(character: str) -> str:
    if character.islower() or not character.isascii():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_BYTE_CLASSES = np.array(
    [ord(_char_class(chr(byte))) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model of a text's log odds of being good: ``bias`` plus its feature ``weights``."""

    weights: np.ndarray
    bias: float


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 0.1,
) -> QualityModel:
    """Fit on at most ``max_rows`` documents whose ``label`` is 1 (good) or 0 (bad).

    If the sample is empty or has only one class, the model predicts the smoothed positive rate
    for every text.
    """

    def featurize(texts: Strings) -> Columns:
        return {"features": text_features(texts).to_arrow()}

    sample = bounded_sample(with_labels(docs, labels), max_rows)
    table = (
        with_text_columns(sample, featurize, "features array<int>")
        .drop("text")
        .toArrow()
    )
    id_order = np.argsort(table["doc_id"].to_numpy())
    is_positive = table["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        odds = (is_positive.sum() + 1) / ((~is_positive).sum() + 1)
        return QualityModel(np.zeros(FEATURES), np.log(odds))
    features = SparseBinaryFeatures.from_arrow(table["features"])

    held_out_margins = np.zeros(len(features))
    stratified = id_order[np.argsort(is_positive[id_order], kind="stable")]
    for fold in range(_FOLDS):
        weights, bias = _fit(
            features, is_positive, np.delete(stratified, np.s_[fold::_FOLDS]), cost
        )
        for row in stratified[fold::_FOLDS]:
            held_out_margins[row] = weights[features.row(row)].sum() + bias
    slope, intercept = _fit_platt_scaling(
        held_out_margins[id_order], is_positive[id_order]
    )
    weights, bias = _fit(features, is_positive, id_order, cost)
    return QualityModel(slope * weights, slope * bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Empty texts are scored using only the bias."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Strings) -> Columns:
        logits = (
            text_features(texts).dot(broadcast_model.value.weights)
            + broadcast_model.value.bias
        )
        return {"score": sigmoid(logits)}

    return with_text_columns(docs, score, "score double")


def text_features(texts: Strings) -> SparseBinaryFeatures:
    """Extract hashed word n-grams (up to bigrams) and word-shape n-grams (up to trigrams).

    A word's shape encodes the character classes of its first and last bytes, and whether it
    repeats the previous word.
    """
    raw = TextBuffer.of(texts)
    words = raw.lower().words()
    hashes = words.hashes()
    repeats = np.zeros(len(hashes) + 1, np.uint64)
    repeats[1:-1] = hashes[1:] == hashes[:-1]
    repeats[words.bounds] = 0
    first, last = (
        _BYTE_CLASSES[raw.data[words.starts + pos]] for pos in (0, words.sizes - 1)
    )
    shapes = mix64(first << np.uint64(9) | last << np.uint64(1) | repeats[:-1])
    entries = [
        (rows, hash_to_features(ngram_hashes, id_range))
        for tokens, max_n, id_range in (
            (hashes, 2, _WORD_FEATURES),
            (shapes, 3, _SHAPE_FEATURES),
        )
        for rows, ngram_hashes in ngrams(tokens, words.bounds, max_n)
    ]
    return SparseBinaryFeatures.of(len(texts), entries)


def log_count_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return each feature's log ratio of relative frequency in the positive vs. negative class.

    ``smoothing`` is added to the class with the smaller total and scaled proportionally for the
    other, so an unseen feature has a log ratio of zero regardless of class imbalance.
    """
    pos_total = max(pos_counts.sum(), 1)
    neg_total = max(neg_counts.sum(), 1)
    prior = smoothing / min(pos_total, neg_total)
    return np.log((pos_counts / pos_total + prior) / (neg_counts / neg_total + prior))


def dual_coordinate_descent(
    features: SparseBinaryFeatures,
    signs: np.ndarray,
    train_idx: np.ndarray,
    scales: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimize half the squared weight norm plus ``cost`` times the hinge loss on ``train_idx``.

    An active feature's value is its scale. The scales are folded into the returned weights, so
    they apply directly to binary indicators. The bias is the weight of a constant feature.
    """
    squared_scales = scales**2
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(features))
    hessian_diag = np.ones(len(features))
    hessian_diag[train_idx] += [
        squared_scales[features.row(row)].sum() for row in train_idx
    ]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(train_idx):
            feature_ids = features.row(row)
            gradient = signs[row] * (weights.take(feature_ids).sum() + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[feature_ids] += step * signs[row] * squared_scales[feature_ids]
                bias += step * signs[row]
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit(
    features: SparseBinaryFeatures,
    is_positive: np.ndarray,
    train_idx: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    is_train = np.isin(np.arange(len(features)), train_idx)
    counts = features.feature_sums(is_train & is_positive), features.feature_sums(
        is_train & ~is_positive
    )
    signs = np.where(is_positive, 1.0, -1.0)
    return dual_coordinate_descent(
        features, signs, train_idx, log_count_ratios(*counts), cost
    )


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, regularized towards 1 and 0."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Using this upper bound on the Hessian guarantees that steps never overshoot.
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    params = prior
    for _ in range(1000):
        gradient = inputs.T @ (sigmoid(inputs @ params) - targets) + params - prior
        params = params - np.linalg.solve(hessian_bound, gradient)
    return params
