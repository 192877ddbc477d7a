"""A generative label model for noisy labeling functions, fitted to pairwise co-occurrence counts.

Each labeling function (LF) fires with a probability that depends on the document's latent label.
Treating LFs that use the same evidence as independent would double-count it, so each LF may also
depend on one parent LF. Expectation-maximisation (EM) learns both the probabilities and the
dependency structure: the maximum spanning forest of the correlations conditional on the label.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# The label is inferred from agreement between LFs, so at first only near-duplicate LFs are modelled
# as dependent. Once the label estimates have stabilised, weaker correlations are included too.
_CORRELATION_THRESHOLDS = (0.8, 0.3)
_EM_ITERATIONS = 30

# Pseudo-count that shrinks each conditional probability towards the LF's marginal firing rate.
_SMOOTHING = 2.0

# Maps a vote matrix to each row's probability of a positive label.
Posterior = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``chances[label, lf, parent_fired]`` is the conditional probability that an LF fires. An
    independent LF is its own parent and has the same probability for both parent states.
    ``accuracies`` holds each LF's precision: the probability of a positive label when it fires.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(cls, count_fn: Callable[[Posterior], np.ndarray]) -> LabelModel:
        """Fit the model with EM.

        ``count_fn`` takes a posterior and returns ``count_cooccurrences`` summed over all documents.
        """
        posterior = _initial_posterior
        for min_correlation in np.repeat(_CORRELATION_THRESHOLDS, _EM_ITERATIONS):
            model = cls._likeliest(count_fn(posterior), min_correlation)
            posterior = model.posterior
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of votes."""
        fire_probs = self.chances[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        log_lik_neg, log_lik_pos = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(2)
        log_odds = log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @classmethod
    def _likeliest(cls, counts: np.ndarray, min_correlation: float) -> LabelModel:
        n_both = counts[:, :-1, :-1]
        n_first = counts[:, :-1, -1:]
        n_second = counts[:, -1:, :-1]
        n_neither = counts[:, -1:, -1:] - n_first - n_second + n_both
        # Contingency tables of document counts, indexed by [label, lf_i, lf_j, i_fired, j_fired].
        joint = np.stack(
            [n_neither, n_second - n_both, n_first - n_both, n_both], 3
        ).clip(0)
        joint = joint.reshape(*n_both.shape, 2, 2)
        correlations = _conditional_correlations(joint)
        parents = _maximum_spanning_forest(np.abs(correlations), min_correlation)
        lf_idx = np.arange(len(parents))
        parent_joint = joint[:, lf_idx, parents]
        parent_joint[:, parents == lf_idx] = parent_joint[:, parents == lf_idx].sum(
            3, keepdims=True
        )
        fire_counts = parent_joint[:, :, 1]
        totals = parent_joint.sum(2)
        marginal_rates = (fire_counts.sum(0) + 0.5) / (totals.sum(0) + 1)
        n_fired = counts[:, :-1, -1]
        n_docs = counts[:, -1, -1]
        return cls(
            prior=(n_docs[1] + 0.5) / (n_docs.sum() + 2),
            parents=parents,
            chances=(fire_counts + _SMOOTHING * marginal_rates) / (totals + _SMOOTHING),
            accuracies=(n_fired[1] + 0.5) / (n_fired.sum(0) + 1),
            correlations=correlations,
        )


def count_cooccurrences(
    votes: np.ndarray, weights: np.ndarray, positive_probs: np.ndarray
) -> np.ndarray:
    """Return the weighted co-occurrence counts of every pair of LFs, per label.

    An always-firing LF is appended to provide the marginals. The counts are sufficient statistics
    for fitting and can be summed across batches.
    """
    fired = np.column_stack([votes, np.ones(len(votes))])
    return np.stack(
        [
            fired.T * (weights * prob) @ fired
            for prob in (1 - positive_probs, positive_probs)
        ]
    )


def _initial_posterior(votes: np.ndarray) -> np.ndarray:
    return 1 - 0.5 ** votes.sum(1)


def _conditional_correlations(joint: np.ndarray) -> np.ndarray:
    """Return the pairwise LF correlations, conditional on the label."""
    determinant = (
        joint[..., 1, 1] * joint[..., 0, 0] - joint[..., 1, 0] * joint[..., 0, 1]
    )
    covariance = (determinant / (joint.sum((3, 4)) + 1e-9)).sum(0)
    std_dev = np.sqrt(covariance.diagonal() + 1e-9)
    return covariance / np.outer(std_dev, std_dev)


def _maximum_spanning_forest(edge_weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, ignoring edges below ``min_weight``."""
    parents = np.arange(len(edge_weights))
    visited = parents == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = (
            parent if frontier.max() >= min_weight else child
        ), True
    return parents
