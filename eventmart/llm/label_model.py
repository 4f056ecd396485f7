"""A generative label model of correlated binary voters given a latent binary label (after Ratner et al., 2016).

Each voter (labelling function) depends on the label and on at most one other voter. The dependencies form the tree
that maximises conditional mutual information (Chow and Liu, 1968), so redundant voters are not double-counted.
Expectation-maximisation needs only the count of each vote pattern, regardless of the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_UNLABELED_WEIGHT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[label, i, j, a, b]`` is ``P(vote_i = a, vote_j = b | label)``."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        soft_labels: np.ndarray,
        iterations: int = 20,
    ):
        """Fit to vote patterns weighted by ``counts``. Where ``labels`` is NaN, initialise from ``soft_labels``.

        The first half of the iterations treats voters as independent, so their agreement is attributed to the label
        before the remainder is attributed to correlation. If both classes have labelled rows, unlabelled rows are
        down-weighted (Nigam et al., 2000); otherwise they could dominate and pull the label to an unrelated clustering.
        """
        unlabelled = np.isnan(labels)
        if (labels == 0).any() and (labels == 1).any() and unlabelled.any():
            weight = min(
                1,
                _UNLABELED_WEIGHT
                * counts[~unlabelled].sum()
                / counts[unlabelled].sum(),
            )
            counts = counts * np.where(unlabelled, weight, 1)
        for iteration in range(iterations):
            positive_probs = np.where(unlabelled, soft_labels, labels)
            weights = np.stack([1 - positive_probs, positive_probs]) * counts
            prior = (weights[1].sum() + _PSEUDO_COUNT) / (
                counts.sum() + 2 * _PSEUDO_COUNT
            )
            joint = _pair_probabilities(votes, weights)
            independent = iteration < iterations // 2
            model = cls(
                prior,
                joint,
                (
                    np.full(votes.shape[1], -1)
                    if independent
                    else _maximum_spanning_tree(joint, prior)
                ),
            )
            soft_labels = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(int)
        marginals = _marginal_probabilities(self.joint)
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            likelihood = marginals[:, voter, votes[:, voter]]
            if parent >= 0:
                pair_probs = self.joint[
                    :, voter, parent, votes[:, voter], votes[:, parent]
                ]
                likelihood = pair_probs / marginals[:, parent, votes[:, parent]]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)

    def accuracies(self) -> np.ndarray:
        """Return the probability that each voter's vote equals the label."""
        marginals = _marginal_probabilities(self.joint)
        return (1 - self.prior) * marginals[0, :, 0] + self.prior * marginals[1, :, 1]

    def correlations(self) -> np.ndarray:
        """Return the pairwise voter correlations after conditioning on the label."""
        positive_rates = _marginal_probabilities(self.joint)[..., 1]
        covariance = (
            self.joint[..., 1, 1]
            - positive_rates[:, :, None] * positive_rates[:, None, :]
        )
        pooled = (1 - self.prior) * covariance[0] + self.prior * covariance[1]
        return pooled / np.sqrt(np.outer(pooled.diagonal(), pooled.diagonal()))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _marginal_probabilities(joint: np.ndarray) -> np.ndarray:
    """Return ``P(vote | label)``, indexed by label, voter and vote."""
    return joint[:, :, 0].sum(axis=-1)


def _pair_probabilities(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the joint vote probabilities of each voter pair given the label.

    Both classes are smoothed towards the overall rates, so a voter that never fires contributes no evidence.
    """
    one_hot = np.stack([~votes, votes], axis=-1).astype(float)
    base_rates = (np.tensordot(weights.sum(axis=0), one_hot, 1) + _PSEUDO_COUNT) / (
        weights.sum() + 2 * _PSEUDO_COUNT
    )
    pair_counts = np.stack(
        [
            np.tensordot(one_hot * weight[:, None, None], one_hot, (0, 0))
            for weight in weights
        ]
    )
    pair_counts = pair_counts + 2 * _PSEUDO_COUNT * np.multiply.outer(
        base_rates, base_rates
    )
    return (pair_counts / pair_counts.sum(axis=(2, 4), keepdims=True)).transpose(
        0, 1, 3, 2, 4
    )


def _maximum_spanning_tree(joint: np.ndarray, prior: float) -> np.ndarray:
    marginals = _marginal_probabilities(joint)
    independent = marginals[:, :, None, :, None] * marginals[:, None, :, None, :]
    mutual_info = np.tensordot(
        [1 - prior, prior], (joint * np.log(joint / independent)).sum(axis=(3, 4)), 1
    )
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, voter = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[voter], in_tree[voter] = parent, True
    return parents
