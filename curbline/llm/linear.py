"""Sparse multinomial logistic regression for the text classifiers, fitted on a bounded sample and run on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from curbline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Compute row sums of ``entry_values``, which has one value per stored entry."""
        totals = np.zeros(len(self))
        is_nonempty = np.diff(self.bounds) > 0
        totals[is_nonempty] = np.add.reduceat(
            entry_values, self.bounds[:-1][is_nonempty]
        )
        return totals

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logits of each row, given one row of weights per class."""
        return np.column_stack(
            [
                self.sums(class_coefs.take(self.columns) * self.values)
                for class_coefs in weights
            ]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_ftrl(
    rows: SparseRows,
    targets: np.ndarray,
    num_features: int,
    l1: float,
    l2: float,
    rate: float,
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (classes by ``num_features``) and intercepts with elastic-net FTRL-Proximal (McMahan et al., 2013).

    ``targets`` holds each row's class probabilities. Learning rates are per coordinate, and a weight stays exactly
    zero until the magnitude of its accumulated gradient exceeds ``l1``.
    """
    num_classes = targets.shape[1]
    linear_acc, sq_grad_acc = np.zeros(
        (2, num_classes, num_features + 1)
    )  # The last column is the intercept.

    def solve_weights(columns: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = (
            np.clip(linear_acc[:, columns], -l1, l1) - linear_acc[:, columns]
        )
        return soft_thresholded / ((1 + np.sqrt(sq_grad_acc[:, columns])) / rate + l2)

    for batch_indices in _mini_batches(len(rows), epochs):
        batch = rows.take(batch_indices)
        active, local_columns = np.unique(
            np.append(batch.columns, num_features), return_inverse=True
        )
        batch, weights = SparseRows(
            batch.bounds, local_columns[:-1], batch.values
        ), solve_weights(active)
        errors = softmax(batch.times(weights) + weights[:, -1]) - targets[batch_indices]
        entry_grads = errors[offsets_to_parent_indices(batch.bounds)].T * batch.values
        gradient = np.array(
            [
                np.bincount(batch.columns, class_grad, len(active))
                for class_grad in entry_grads
            ],
            float,
        )
        gradient[:, -1] = errors.sum(axis=0)
        old_sq_sum = sq_grad_acc[:, active]
        sq_grad_acc[:, active] = new_sq_sum = old_sq_sum + gradient**2
        linear_acc[:, active] += (
            gradient - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / rate * weights
        )
    weights = solve_weights(slice(None))
    return weights[:, :-1], weights[:, -1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on holdout rows, or 1 if there are none.

    As in Platt scaling, targets are smoothed with one pseudo-error, so perfect predictions still give a finite optimum.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.01, 100, 185), key=log_loss))


def _mini_batches(
    num_rows: int, epochs: int, batch_size: int = 16
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(num_rows)
        yield from (
            order[start : start + batch_size]
            for start in range(0, num_rows, batch_size)
        )
