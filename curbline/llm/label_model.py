"""Generative label model that combines noisy labelling functions (LFs) into probabilities of a latent binary label.

An LF either fires or abstains. Its firing probability depends on the label and on one other LF, its parent. The
parents form a Chow-Liu tree of the strongest conditional dependencies (Chow and Liu, 1968), so correlated LFs are not
double-counted. The model is fitted by expectation maximisation on a table of vote patterns and their counts.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    prior: float
    parents: np.ndarray  # Parent index of each LF, or -1 for the root.
    firing: np.ndarray  # Firing probability, indexed by label, LF and parent's vote.
    accuracies: np.ndarray  # P(label = 1 | LF fires) for each LF.
    correlations: np.ndarray  # Pairwise LF correlations, conditional on the label.

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        firing_probs = self.firing[:, np.arange(votes.shape[1]), parent_votes]
        log_lik_0, log_lik_1 = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return np.exp(
            -np.logaddexp(
                0, log_lik_0 - log_lik_1 + np.log((1 - self.prior) / self.prior)
            )
        )


def fit_label_model(
    votes: np.ndarray,
    unlabelled: np.ndarray,
    labelled: np.ndarray | None = None,
    iterations: int = 30,
) -> LabelModel:
    """Fit the model to the distinct patterns in ``votes``, given the count of ``unlabelled`` items for each pattern.

    ``labelled`` holds two more columns of counts, for items known to have label 0 and 1. These anchor the meaning of
    the label, so the total weight of the unlabelled items is capped at that of the labelled ones.
    """
    label_counts = np.zeros((len(votes), 2)) if labelled is None else labelled
    unlabelled_weight = (
        min(1.0, label_counts.sum() / max(unlabelled.sum(), 1))
        if label_counts.any()
        else 1.0
    )
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    for iteration in range(iterations):
        weights = label_counts + unlabelled_weight * unlabelled[
            :, None
        ] * np.column_stack([1 - posterior, posterior])
        # Model dependencies only in the second half, so that agreement between LFs is first attributed to the label.
        model = _estimate_parameters(
            votes, weights, dependent=iteration >= iterations // 2
        )
        posterior = model.posterior(votes)
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, dependent: bool
) -> LabelModel:
    lf_ids = np.arange(votes.shape[1])
    one_hot_votes = np.stack([~votes, votes]).astype(float)
    # counts[label, LF j, LF k, vote of j, vote of k]
    counts = np.einsum(
        "ny,anj,bnk->yjkab", weights, one_hot_votes, one_hot_votes, optimize=True
    )
    class_totals = weights.sum(axis=0)
    fire_counts = counts[:, lf_ids, lf_ids, 1, 1]
    priors = (class_totals + _SMOOTHING) / (class_totals.sum() + 2 * _SMOOTHING)
    # Pseudocounts are proportional to the prior, so an LF that never fires is uninformative.
    fire_rates = (fire_counts + _SMOOTHING * priors[:, None]) / (
        class_totals + 2 * _SMOOTHING * priors
    )[:, None]

    marginals = np.stack([1 - fire_rates, fire_rates], axis=-1)
    independent = marginals[:, :, None, :, None] * marginals[:, None, :, None, :]
    joint = (counts + independent) / (class_totals + 1)[:, None, None, None, None]
    mutual_info = np.einsum("y,yjkab->jk", priors, joint * np.log(joint / independent))
    covariance = np.einsum("y,yjk->jk", priors, (joint - independent)[..., 1, 1])
    std = np.sqrt(priors @ (fire_rates * (1 - fire_rates)))

    parents = (
        _maximum_spanning_tree(mutual_info) if dependent else np.full(len(lf_ids), -1)
    )
    parent_counts = counts[:, lf_ids, parents] * (parents >= 0)[:, None, None]
    firing_probs = (parent_counts[:, :, 1] + fire_rates[:, :, None]) / (
        parent_counts.sum(axis=2) + 1
    )
    accuracies = priors[1] * fire_rates[1] / (priors @ fire_rates)
    return LabelModel(
        priors[1], parents, firing_probs, accuracies, covariance / np.outer(std, std)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
