"""A generative model that turns votes from correlated labeling functions (LFs) into soft labels.

A document's latent label generates the votes. Given the label, each LF depends on one other: its
parent in the Chow-Liu tree of the strongest correlations. An LF that duplicates another therefore
adds no evidence. Expectation maximization estimates the tree, the accuracies and the class prior
from the counts of each vote pattern, with or without known labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import sigmoid

UNKNOWN = -1

_MAX_STEPS = 200
_TOLERANCE = 1e-6
# Weight of the model's posterior for a vote pattern, as a pseudo-count of known labels.
_PRIOR_STRENGTH = 1


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. ``firing[label, lf, parent_vote]`` is the probability that an LF fires.

    ``prior`` is the prior probability of label 1. The LF at the root of the tree is its own parent.
    ``accuracies`` holds each LF's rate of agreement with the label, and ``correlations`` holds the
    pairwise conditional mutual information given the label, in nats.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        fire_prob = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_lik_0, log_lik_1 = np.log(np.where(votes, fire_prob, 1 - fire_prob)).sum(
            axis=2
        )
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.prior / (1 - self.prior)))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by EM on distinct vote rows, their counts and their labels (or ``UNKNOWN``)."""
    is_known = labels != UNKNOWN
    # Break the class symmetry by initializing so that more positive votes favor label 1.
    probs = np.where(is_known, labels, 1 - 0.5 ** votes.sum(axis=1))
    for _ in range(_MAX_STEPS):
        model = _estimate_parameters(votes, np.stack([1 - probs, probs]) * counts)
        prev_probs = probs
        probs = np.where(is_known, labels, model.posterior(votes))
        if np.allclose(prev_probs, probs, rtol=0, atol=_TOLERANCE):
            break
    return model


def predict_soft_labels(
    model: LabelModel, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each row's posterior, adjusted by the known labels of rows with the same votes.

    A tree cannot capture every dependency, so known labels quickly outweigh a conflicting model.
    """
    _, pattern = np.unique(votes, axis=0, return_inverse=True)
    num_known, num_positive = (
        np.bincount(pattern, counts * mask) for mask in (labels != UNKNOWN, labels == 1)
    )
    return (num_positive[pattern] + _PRIOR_STRENGTH * model.posterior(votes)) / (
        num_known[pattern] + _PRIOR_STRENGTH
    )


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: estimate the model from the document counts per label and row of votes."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lf_ids))
        .astype(float)
    )
    # Indexed by [label, LF i, vote of i, LF j, vote of j].
    joint = (one_hot.T * weights[:, None] @ one_hot).reshape(
        2, len(lf_ids), 2, len(lf_ids), 2
    )
    marginals = (weights @ one_hot).reshape(2, len(lf_ids), 2)
    class_sizes = weights.sum(axis=1)

    independent = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / np.maximum(class_sizes, 1e-9)
    )
    mutual_info_terms = joint * np.log(
        np.maximum(joint, 1e-12) / np.maximum(independent, 1e-12)
    )
    total = max(class_sizes.sum(), 1)
    correlations = mutual_info_terms.sum(axis=(0, 2, 4)) / total
    parents = _maximum_spanning_tree(correlations)

    # Smooth conditional rates towards the LF's per-class rate, and that towards its overall rate.
    overall_rate = (marginals[:, :, 1].sum(axis=0) + 0.5) / (total + 1)
    class_rate = (marginals[:, :, 1] + overall_rate) / (class_sizes[:, None] + 1)
    parent_joint = joint[:, parents, :, lf_ids, :].swapaxes(0, 1)
    parent_joint = parent_joint * (parents != lf_ids)[:, None, None]
    firing = (parent_joint[..., 1] + class_rate[..., None]) / (
        parent_joint.sum(axis=3) + 1
    )
    accuracies = (marginals[0, :, 0] + marginals[1, :, 1]) / total
    prior = (class_sizes[1] + 0.1) / (class_sizes.sum() + 1)
    return LabelModel(
        prior, parents, firing.clip(1e-12, 1 - 1e-12), accuracies, correlations
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), int)
    unvisited = np.arange(len(edge_weights)) > 0
    while unvisited.any():
        cut_weights = np.where(np.outer(~unvisited, unvisited), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], unvisited[child] = parent, False
    return parents
