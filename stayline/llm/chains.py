"""Fit a logistic regression classifier chain on a bounded, sparse training set."""

from dataclasses import dataclass
from typing import Self

import numpy as np

L2_PENALTY = 0.1
PRIOR_LOG_ODDS = -4.0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> Self:
        """Build a sparse matrix from a dense array."""
        return cls(*np.nonzero(dense), dense[dense != 0], dense.shape)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the row-weighted sum of each column, with entries raised to `power`."""
        return np.bincount(
            self.column, self.value**power * weights[self.row], self.shape[1]
        )

    def beside(self, other: Self) -> Self:
        """Return the horizontal concatenation of this matrix and `other`."""
        shifted = other.row, other.column + self.shape[1], other.value
        entries = map(np.append, (self.row, self.column, self.value), shifted)
        return type(self)(*entries, (self.shape[0], self.shape[1] + other.shape[1]))


def fit_classifier_chain(
    features: SparseMatrix,
    targets: np.ndarray,
    folds: np.ndarray,
    sample_weights: np.ndarray | int = 1,
) -> tuple[np.ndarray, ...]:
    """Fit the chain and return its intercepts, feature weights and chain weights, with one column per label.

    Each classifier uses the out-of-fold probabilities of the preceding ones as extra features, weighted by the chain
    weights. A label with no positive examples is skipped: its intercept is NaN, and later classifiers do not use it.
    """
    (n_rows, n_features), n_labels = features.shape, targets.shape[1]
    design = SparseMatrix.of(np.ones((n_rows, 1))).beside(features)
    weights = np.zeros((1 + n_features + n_labels, n_labels))
    weights[0] = np.nan
    for label_idx, target in enumerate(targets.T):
        oof_probs = np.zeros(n_rows)
        if target.any():
            weights[: design.shape[1], label_idx] = full_fit = _fit_logistic_regression(
                design, target, sample_weights
            )
            for held_out in (
                folds == fold for fold in np.unique(folds) if label_idx < n_labels - 1
            ):
                fold_fit = _fit_logistic_regression(
                    design, target, sample_weights * ~held_out, start=full_fit
                )
                oof_probs[held_out] = sigmoid(design.times(fold_fit))[held_out]
        design = design.beside(SparseMatrix.of(oof_probs[:, None]))
    return weights[0], weights[1 : 1 + n_features], weights[1 + n_features :]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    design: SparseMatrix,
    target: np.ndarray,
    sample_weights: np.ndarray | int,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using damped Newton steps.

    The first column is the intercept, whose prior assumes that positive examples are rare.
    """
    prior = np.zeros(design.shape[1])
    prior[0] = PRIOR_LOG_ODDS
    weights = prior if start is None else start

    def compute_loss(trial_weights: np.ndarray) -> float:
        log_odds = design.times(trial_weights)
        penalty = L2_PENALTY / 2 * np.sum((trial_weights - prior) ** 2)
        return (
            np.sum(sample_weights * (np.logaddexp(0, log_odds) - target * log_odds))
            + penalty
        )

    for _ in range(100):
        probs = sigmoid(design.times(weights))
        gradient = design.column_sums(
            sample_weights * (probs - target)
        ) + L2_PENALTY * (weights - prior)
        step = _newton_step(design, sample_weights * probs * (1 - probs), gradient)
        current_loss = compute_loss(weights)
        if np.abs(step).max() < 1e-4:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _newton_step(
    design: SparseMatrix, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with preconditioned conjugate gradients, without materialising the Hessian."""
    hessian_diag = design.column_sums(curvature, power=2) + L2_PENALTY
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / hessian_diag
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 1e-4 * initial_sq_norm:
        hessian_product = (
            design.column_sums(curvature * design.times(direction))
            + L2_PENALTY * direction
        )
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        sq_norm, prev_sq_norm = residual @ (residual / hessian_diag), sq_norm
        direction = residual / hessian_diag + sq_norm / prev_sq_norm * direction
    return step
