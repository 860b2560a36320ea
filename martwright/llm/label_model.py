"""A generative model that combines noisy labeling functions (LFs) into probabilistic labels.

As in data programming (Ratner et al., 2016), the true label is latent and LF accuracies are
estimated from their agreement. Each LF also depends on the one it is most correlated with given
the label, along a Chow-Liu tree, so redundant LFs are not double-counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudocount, in documents, used to smooth every estimated probability.
SMOOTHING = 0.05

# Fitting has converged when no posterior changes by more than the tolerance.
TOLERANCE, MOST_ITERATIONS = 1e-6, 1000


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[y, p, v]`` is the probability that LF ``v`` fires given label ``y`` and parent state
    ``p``. ``accuracies`` holds the probability that each LF is correct when it fires, and
    ``correlations`` the pairwise LF correlations given the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a matrix indicating which LFs fired."""
        rate = self.rates[
            :, _parent_fired(fired, self.parents), np.arange(len(self.parents))
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(fired, rate, 1 - rate)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    fired: np.ndarray, weights: np.ndarray, votes: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation maximisation, with ``weights`` as each row's document count.

    An LF that fires votes 1 or 0, as given in ``votes``, and otherwise abstains. ``labels`` fixes
    the label of the rows where it is not NaN. Posteriors are initialized from the majority vote,
    and the tree is rebuilt in every iteration.
    """
    indicators = fired.astype(float)
    is_unlabeled = np.isnan(labels)
    posterior = np.where(
        is_unlabeled,
        (indicators @ votes + 0.01) / (indicators.sum(axis=1) + 0.1),
        labels,
    )
    for _ in range(MOST_ITERATIONS):
        model = _run_m_step(
            indicators, np.stack([1 - posterior, posterior]) * weights, votes
        )
        previous = posterior
        posterior = np.where(is_unlabeled, model.posterior(fired), labels)
        if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
            break
    return model


def _run_m_step(
    indicators: np.ndarray, label_counts: np.ndarray, votes: np.ndarray
) -> LabelModel:
    """Return the maximum likelihood model, given the expected document counts per label and row."""
    lf_indices = np.arange(len(votes))
    states = np.stack([1 - indicators, indicators])
    # Axes: label, state of LF i, state of LF j, LF i, LF j.
    joint = (
        np.einsum("yr,ari,brj->yabij", label_counts, states, states, optimize=True)
        + SMOOTHING
    )
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    expected = marginal_i * marginal_j / joint.sum(axis=(1, 2), keepdims=True)
    mutual_information = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
    parents = _build_max_spanning_tree(mutual_information)

    conditional_rates = (joint / marginal_i)[:, :, 1, parents, lf_indices]
    fire_counts = label_counts @ indicators + SMOOTHING
    marginal_rates = fire_counts / (
        label_counts.sum(axis=1, keepdims=True) + 2 * SMOOTHING
    )
    covariance = (joint - expected)[:, 1, 1].sum(axis=0)
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return LabelModel(
        prior=(label_counts[1].sum() + SMOOTHING)
        / (label_counts.sum() + 2 * SMOOTHING),
        parents=parents,
        rates=np.where(parents >= 0, conditional_rates, marginal_rates[:, None, :]),
        accuracies=fire_counts[votes, lf_indices] / fire_counts.sum(axis=0),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, or -1 for the root."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (fired[:, parents] & (parents >= 0)).astype(int)
