"""A linear SVM on binary features scaled by class log-count ratios (NBSVM), trained on a bounded sample."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

CALIBRATION_FOLDS = 3
MAX_EPOCHS = 50
TOLERANCE = 0.1
_SMOOTHING = 1.0


@dataclass(frozen=True)
class Classifier:
    """A linear classifier with per-feature log-count ratios and weights, and Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, feature_indices: np.ndarray) -> float:
        """Return the decision function value. Positive values indicate class 1."""
        return (
            float(
                self.weights.take(feature_indices)
                @ normalize_features(feature_indices, self.ratios)
            )
            + self.bias
        )

    def probability(self, feature_indices: np.ndarray) -> float:
        """Return the probability of class 1."""
        return 0.5 + 0.5 * math.tanh(
            (self.slope * self.margin(feature_indices) + self.intercept) / 2
        )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""
    frequencies = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum(
        axis=1, keepdims=True
    )
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def normalize_features(feature_indices: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return a row's log-count ratios, L2-normalized so that long texts do not dominate."""
    values = ratios.take(feature_indices)
    return values / (math.sqrt(values @ values) or 1.0)


def fit_classifier(
    counts: np.ndarray, rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> Classifier:
    """Fit a calibrated classifier to ``rows`` of feature indices. ``counts`` must already include these rows.

    A row's own counts leak its label and inflate its margin. Calibration therefore uses out-of-fold margins,
    with each held-out row excluded from both the counts and the training set.
    """
    folds = np.empty(len(rows), int)
    margins = np.zeros(len(rows))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(rows)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        holdout, train, train_counts = (
            np.flatnonzero(folds == fold),
            np.flatnonzero(folds != fold),
            counts.copy(),
        )
        for i in holdout:
            train_counts[labels[i]][rows[i]] -= 1
        model = fit_linear_svm(
            [rows[i] for i in train],
            labels[train],
            log_count_ratios(train_counts),
            cost,
        )
        margins[holdout] = [model.margin(rows[i]) for i in holdout]
    slope, intercept = _fit_platt_scaling(margins, labels)
    return replace(
        fit_linear_svm(rows, labels, log_count_ratios(counts), cost),
        slope=slope,
        intercept=intercept,
    )


def fit_linear_svm(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = TOLERANCE,
    max_epochs: int = MAX_EPOCHS,
) -> Classifier:
    """Minimize ``|w|² / 2 + cost * hinge loss`` by dual coordinate descent (Hsieh et al., ICML 2008).

    The bias is the weight of a constant feature. Training stops early once no dual variable has a
    projected gradient whose magnitude exceeds ``tolerance``.
    """
    features = [normalize_features(row, ratios) for row in rows]
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [float(vector @ vector) + 1 for vector in features]
    weights = np.zeros_like(ratios)
    bias = 0.0
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row_weights = weights.take(rows[i])
            gradient = signs[i] * (float(row_weights @ features[i]) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * signs[i]:
                weights.put(rows[i], row_weights + step * features[i])
                bias, alphas[i], max_gradient = (
                    bias + step,
                    new_alpha,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return Classifier(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, falling back to the class prior if the margins are uninformative."""
    num_pos = int(labels.sum())
    num_neg = int((1 - labels).sum())
    prior_params = 0.0, math.log((num_pos + 1) / (num_neg + 1))
    if not num_pos or not num_neg:
        return prior_params
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.array(prior_params)
    # Use an upper bound on the Hessian so that updates never overshoot, as Newton steps can.
    inverse_bound = np.linalg.pinv(design.T @ design / 4)
    for _ in range(1000):
        params -= inverse_bound @ (
            design.T @ (0.5 + 0.5 * np.tanh(design @ params / 2) - targets)
        )
    return (float(params[0]), float(params[1])) if params[0] > 0 else prior_params
