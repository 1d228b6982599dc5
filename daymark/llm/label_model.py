"""A generative label model that combines noisy labeling function votes into class probabilities.

Given the latent class, each labeling function (LF) fires or abstains with its own probability. That
probability also depends on a parent LF in the tree that explains most of their correlation (Chow
and Liu, 1968), so redundant LFs are not double-counted. Expectation-maximisation (EM) fits the tree
and firing rates to the vote pattern counts. Labeled rows anchor the two classes.
"""

from dataclasses import dataclass

import numpy as np

# Prior firing rates of an LF on negative and positive rows, and their pseudo-counts.
_PRIOR_RATES = np.array([0.001, 0.2])
_PRIOR_ROWS = np.array([50.0, 2.0])

# Sample weight of a labeled row, which stops unlabeled rows from making the classes drift.
_KNOWN_WEIGHT = 20
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """``rates[class, LF, parent state]`` is the firing probability. LF 0 is the tree's root."""

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        fire_probs = self.rates[
            :, np.arange(votes.shape[1]), _parent_states(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2)
        log_odds = np.log(self.positive_share / (1 - self.positive_share))
        return np.exp(
            -np.logaddexp(0, log_likelihood[0] - log_likelihood[1] - log_odds)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of boolean ``votes`` that occur ``counts`` times.

    ``labels`` holds each row's class, or NaN if unlabeled. The model's ``accuracies`` give each
    LF's precision, and its ``correlations`` are measured between LFs within the positive class.
    """
    is_labeled = ~np.isnan(labels)
    counts = np.where(is_labeled, _KNOWN_WEIGHT, 1) * counts
    # Initially each vote multiplies the positive odds by ten. EM would get stuck on hard labels.
    probs = np.where(is_labeled, labels, 1 / (1 + 10 * 0.1 ** votes.sum(axis=1)))
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(votes, np.stack([1 - probs, probs]) * counts)
        prev_probs = probs
        probs = np.where(is_labeled, labels, model.posterior(votes))
        if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
            break
    return model


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the most likely model parameters from each row's weights for the two classes."""
    states = np.stack([~votes, votes], axis=2).astype(float)
    joint_counts = np.einsum(
        "cr,ria,rjb->cijab", weights, states, states, optimize=True
    )
    parents = _build_max_spanning_tree(_conditional_mutual_information(joint_counts))

    n_rows = weights.sum(axis=1)
    n_fired = weights @ votes
    marginals = (n_fired + (_PRIOR_RATES * _PRIOR_ROWS)[:, None]) / (
        n_rows + _PRIOR_ROWS
    )[:, None]
    # Smooth towards the LF's marginal rate, which dominates when a parent state is rare.
    by_parent = joint_counts[:, parents, np.arange(len(parents))]
    n_prior = _PRIOR_ROWS[:, None, None]
    rates = (by_parent[..., 1] + n_prior * marginals[..., None]) / (
        by_parent.sum(axis=3) + n_prior
    )
    rates[:, 0] = marginals[:, :1]

    joint_rates = joint_counts[1, :, :, 1, 1] / (n_rows[1] + 1)
    covariance = joint_rates - np.outer(joint_rates.diagonal(), joint_rates.diagonal())
    std = np.sqrt(covariance.diagonal()) + 1e-12
    return LabelModel(
        positive_share=(n_rows[1] + 0.01) / (n_rows.sum() + 1),
        parents=parents,
        rates=rates,
        accuracies=(n_fired[1] + 0.5) / (n_fired.sum(axis=0) + 1),
        correlations=covariance / np.outer(std, std),
    )


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each LF pair given the class, up to a common factor."""
    joint = joint + 1e-9
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    expected = marginal_i * marginal_j / joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 3, 4))


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    is_unvisited = np.arange(len(weights)) > 0
    while is_unvisited.any():
        cut_weights = np.where(np.outer(~is_unvisited, is_unvisited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], is_unvisited[child] = parent, False
    return parents


def _parent_states(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents].astype(int)
