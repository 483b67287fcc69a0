"""A generative label model that combines the votes of noisy labelling functions into a probabilistic label.

Each labelling function either fires or abstains. Given the latent label, it depends on at most one other function,
following a tree of the strongest correlations (after Chow and Liu, 1968), so redundant functions are not counted
twice. Expectation maximisation (EM) estimates the tree, firing rates and class prior from vote pattern counts, as
in data programming (Ratner et al., 2016). Ground-truth labels help but are optional.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.training import sigmoid

# Minimum correlation for a dependency edge, in the first and last iteration. Adding every edge, or adding edges
# too early, would let the dependencies explain the agreement between functions without the label.
CORRELATION_THRESHOLDS = (0.9, 0.3)

# Prior pseudo-counts, indexed by label, parent vote and own vote. They assume that functions fire on label 1.
_PRIOR_COUNTS = np.array([[[1, 0.001], [0.1, 0.1]], [[0.5, 0.5], [0.1, 0.1]]])


@dataclass(frozen=True)
class LabelModel:
    """The prior of label 1 (`share`), each function's parent (-1 if none), and firing rates by label and parent vote.

    `accuracies` holds the precision of each labelling function, and `correlations` their pairwise correlations
    conditional on the label.
    """

    share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of boolean votes."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        rates = self.rates[np.arange(len(self.parents)), :, parent_votes]
        log_likelihood = np.log(np.where(votes[..., None], rates, 1 - rates)).sum(
            axis=1
        )
        return sigmoid(
            np.log(self.share / (1 - self.share))
            + log_likelihood[:, 1]
            - log_likelihood[:, 0]
        )


def _maximum_spanning_forest(edge_weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm), dropping edges below `min_weight`."""
    parents = np.full(len(edge_weights), -1)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights.max() >= min_weight else -1
        ), True
    return parents


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, min_correlation: float
) -> LabelModel:
    """Run the M-step: estimate the model from the vote patterns and their weights under labels 0 and 1."""
    function_ids = np.arange(votes.shape[1])
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(function_ids))
        .astype(float)
    )
    pair_counts = np.array(
        [one_hot.T @ (one_hot * weight[:, None]) for weight in weights]
    )
    # Joint counts, indexed by function i, function j, label, vote of i and vote of j.
    joint = (
        pair_counts.reshape(2, len(function_ids), 2, len(function_ids), 2).transpose(
            1, 3, 0, 2, 4
        )
        + 1e-9
    )
    independent = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    covariance = (joint - independent)[..., 1, 1].sum(axis=2)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-6))
    correlations = covariance / np.outer(std, std)
    parents = _maximum_spanning_forest(correlations, min_correlation)

    marginal = joint[function_ids, function_ids].sum(axis=2)
    given_parent = np.where(
        (parents < 0)[:, None, None, None],
        marginal[:, :, None],
        joint[parents, function_ids],
    )
    counts = given_parent + _PRIOR_COUNTS
    return LabelModel(
        share=(weights[1].sum() + 1) / (weights.sum() + 10),
        parents=parents,
        rates=counts[..., 1] / counts.sum(axis=3),
        accuracies=marginal[:, 1, 1] / marginal[:, :, 1].sum(axis=1),
        correlations=correlations,
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, iterations: int = 30
) -> LabelModel:
    """Fit the model with EM to boolean `votes` patterns, their `counts` and their `labels` (0, 1 or NaN if unknown).

    If any rows are labelled, the total weight of unlabelled rows is capped at that of the labelled rows. Otherwise
    they would dominate, and the model could learn any strong vote pattern instead of the label (Nigam et al., 2000).
    """
    is_labelled = ~np.isnan(labels)
    unlabelled_weight = (
        min(1, counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1)) or 1
    )
    weights = np.where(is_labelled, 1, unlabelled_weight) * counts
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    for min_correlation in np.linspace(*CORRELATION_THRESHOLDS, iterations):
        posterior = np.where(is_labelled, labels, posterior)
        model = _estimate_parameters(
            votes, np.array([1 - posterior, posterior]) * weights, min_correlation
        )
        posterior = model.posterior(votes)
    return model
