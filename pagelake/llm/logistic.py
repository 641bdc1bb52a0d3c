"""Sparse logistic regression and classifier chains for multi-label classification."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# A feature is selected if it is at least `MIN_LIFT` times as frequent in positives as in negatives
# and its p-value is below exp(-`_MIN_SURPRISAL`). A lower surprisal is accepted when enough
# features reach it to keep the false discovery rate within `_FALSE_DISCOVERY_THRESHOLD`.
MIN_LIFT = 4.0
_MIN_SURPRISAL = 10.0
_FALSE_DISCOVERY_THRESHOLD = 0.05

_L1, _L2 = 0.05, 0.005
# Fitting stops when a step's relative decrease in loss falls below this value.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseDataset:
    """Binary features in COO format (`rows[i]`, `columns[i]`), with per-row sample `weights`.

    `n_candidates` is the number of candidate features before any preselection.
    """

    rows: np.ndarray
    columns: np.ndarray
    n_columns: int
    weights: np.ndarray
    n_candidates: int = 0

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        """For each feature, sum `row_values` over the rows that contain it."""
        return np.bincount(self.columns, row_values[self.rows], self.n_columns)

    def row_totals(self, feature_values: np.ndarray) -> np.ndarray:
        """For each row, sum `feature_values` over its features."""
        return np.bincount(self.rows, feature_values[self.columns], len(self.weights))

    def only(self, mask: np.ndarray) -> SparseDataset:
        """Return the same rows with only the features selected by `mask`, reindexed from 0."""
        entry_mask = mask[self.columns]
        index_map = np.cumsum(mask) - 1
        return SparseDataset(
            self.rows[entry_mask],
            index_map[self.columns[entry_mask]],
            mask.sum(),
            self.weights,
        )


@dataclass(frozen=True)
class ChainClassifier:
    """A logistic model over the features and the probabilities from previous classifiers."""

    feature_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(
        self, rows: np.ndarray, columns: np.ndarray, prev_probs: np.ndarray
    ) -> np.ndarray:
        """Predict a probability for each row. `prev_probs` has a column per previous classifier."""
        feature_logits = np.bincount(
            rows, self.feature_weights[columns], len(prev_probs)
        )
        return _sigmoid(feature_logits + prev_probs @ self.earlier_weights + self.bias)


def fit_chain(
    dataset: SparseDataset, labels: np.ndarray, folds: np.ndarray
) -> list[ChainClassifier]:
    """Fit one classifier per column of `labels`, in order.

    Each classifier is trained on out-of-fold predictions from the previous ones. In-sample
    predictions would leak the labels, causing later classifiers to give them too much weight.
    """
    chain, prev_probs = [], np.zeros((len(labels), 0))
    for y in labels.T:
        chain.append(fit_classifier(dataset, prev_probs, y, dataset.weights))
        if len(chain) < labels.shape[1]:
            prev_probs = np.column_stack(
                [prev_probs, predict_out_of_fold(dataset, prev_probs, y, folds)]
            )
    return chain


def predict_out_of_fold(
    dataset: SparseDataset, prev_probs: np.ndarray, y: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability using a classifier fitted on the other folds."""
    oof_probs = np.zeros(len(y))
    for fold in np.unique(folds):
        classifier = fit_classifier(
            dataset, prev_probs, y, dataset.weights * (folds != fold)
        )
        probs = classifier.predict(dataset.rows, dataset.columns, prev_probs)
        oof_probs[folds == fold] = probs[folds == fold]
    return oof_probs


def predict_chain(
    chain: list[ChainClassifier], rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    """Predict probabilities for `n_rows` rows, with one column per classifier."""
    probs = np.zeros((n_rows, 0))
    for classifier in chain:
        probs = np.column_stack([probs, classifier.predict(rows, columns, probs)])
    return probs


def fit_classifier(
    dataset: SparseDataset, prev_probs: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> ChainClassifier:
    """Fit a logistic regression with an elastic-net penalty on all significant features.

    Feature weights are constrained to be non-negative, so benign text cannot cancel out positive
    features. Projected Newton steps are taken until the loss converges.
    """
    selected = select_features(dataset, y, weights > 0)
    sparse = dataset.only(selected)
    dense = np.column_stack([prev_probs, np.ones(len(y))])
    n_sparse = sparse.n_columns
    is_sparse = np.arange(n_sparse + dense.shape[1]) < n_sparse

    def compute_logits(coef: np.ndarray) -> np.ndarray:
        return sparse.row_totals(coef[:n_sparse]) + dense @ coef[n_sparse:]

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        return np.append(sparse.totals(row_values), row_values @ dense)

    def compute_loss(coef: np.ndarray) -> float:
        log_loss = weights @ np.logaddexp(0, compute_logits(coef) * (1 - 2 * y))
        return log_loss + _L1 * coef[:n_sparse].sum() + _L2 / 2 * coef @ coef

    coef, prev_loss = np.zeros(len(is_sparse)), np.inf
    coef[-1] = np.log((weights @ y + 0.01) / (weights @ (1 - y) + 1))
    while weights.any() and (loss := compute_loss(coef)) < prev_loss * (
        1 - _CONVERGENCE_TOLERANCE
    ):
        probs = _sigmoid(compute_logits(coef))
        prev_loss = loss
        neg_grad = transpose_dot(weights * (y - probs)) - _L1 * is_sparse - _L2 * coef
        is_free, curvature = ~is_sparse | (coef > 0) | (
            neg_grad > 0
        ), weights * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda vec: is_free * transpose_dot(curvature * compute_logits(vec))
            + _L2 * vec,
            is_free * neg_grad,
            transpose_dot(curvature) + _L2,
        )
        candidates = (coef + step / 2**halvings for halvings in range(40))
        projected = (
            np.where(is_sparse, np.maximum(trial, 0), trial) for trial in candidates
        )
        coef = next((trial for trial in projected if compute_loss(trial) < loss), coef)

    feature_weights = np.zeros(dataset.n_columns)
    feature_weights[selected] = coef[:n_sparse]
    return ChainClassifier(feature_weights, coef[n_sparse:-1], float(coef[-1]))


def select_features(
    dataset: SparseDataset, y: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the features that predict a positive label on the rows in `row_mask`.

    Each round excludes the rows covered by the selected features, whose many positives would hide
    rarer features. Selection repeats until no further feature is significant.
    """
    selected = np.zeros(dataset.n_columns, bool)
    while (significant := _is_significant(dataset, y, row_mask)).any():
        selected |= significant
        row_mask = row_mask & (dataset.row_totals(significant) == 0)
    return selected


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by Jacobi-preconditioned conjugate gradient."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    initial_sq_norm = sq_norm = residual @ direction
    while sq_norm > 1e-6 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _is_significant(
    dataset: SparseDataset, y: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Test each feature's positive rate on the rows in `row_mask`, using the Chernoff bound."""
    positives = dataset.totals(y * row_mask)
    negatives = dataset.totals((1 - y) * row_mask)
    prior = ((y * row_mask).sum() + 0.5) / (row_mask.sum() + 1)
    pos_rate = np.clip(positives / np.maximum(positives + negatives, 1), 1e-9, 1 - 1e-9)
    surprisal = positives * np.log(pos_rate / prior) + negatives * np.log(
        (1 - pos_rate) / (1 - prior)
    )
    surprisal *= positives * (1 - prior) >= MIN_LIFT * negatives * prior
    # Control the false discovery rate with the Benjamini-Hochberg step-up procedure.
    ranked = np.sort(surprisal)[::-1]
    n_tests = max(dataset.n_candidates, dataset.n_columns)
    passes_fdr = ranked >= np.log(
        n_tests / _FALSE_DISCOVERY_THRESHOLD / np.arange(1, len(ranked) + 1)
    )
    return surprisal >= ranked[passes_fdr].min(initial=_MIN_SURPRISAL)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
