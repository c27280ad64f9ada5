"""Sparse logistic regression with an elastic-net penalty, for samples that fit in memory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 60
_CONVERGENCE_TOLERANCE = 0.01


class Feature(NamedTuple):
    """A sparse feature: its non-zero row indices and values, and a lower bound on its weight."""

    rows: np.ndarray
    values: np.ndarray
    floor: float = -np.inf


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: Sequence[Feature],
    targets: np.ndarray,
    train_mask: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit the rows in ``train_mask`` by coordinate descent and return the weights and bias.

    Steps are damped, so the bias stays finite when all the targets are equal. With no training
    rows, the model predicts a probability near zero.
    """
    targets = np.where(train_mask, targets, 0.0)
    bias = float(
        np.log((targets.sum() + 0.01) / (train_mask.sum() - targets.sum() + 1))
    )
    weights, logits = np.zeros(len(features)), np.full(len(targets), bias)
    features = [
        Feature(rows[train_mask[rows]], values[train_mask[rows]], floor)
        for rows, values, floor in features
    ]
    bias_feature = Feature(np.flatnonzero(train_mask), np.ones(train_mask.sum()))

    def compute_derivatives(feature: Feature) -> tuple[float, float]:
        probs = sigmoid(logits[feature.rows])
        gradient = (probs - targets[feature.rows]) @ feature.values
        return gradient, (probs * (1 - probs)) @ feature.values**2

    for sweep in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        # Most weights stay at zero, so only update the active set between periodic full sweeps.
        is_full_sweep = sweep % 10 == 0
        for idx in range(len(features)) if is_full_sweep else np.flatnonzero(weights):
            gradient, curvature = compute_derivatives(features[idx])
            rho = curvature * weights[idx] - gradient
            proposed_weight = np.sign(rho) * max(abs(rho) - l1, 0) / (curvature + l2)
            step = min(
                max(max(proposed_weight, features[idx].floor) - weights[idx], -1.0), 1.0
            )
            weights[idx] += step
            logits[features[idx].rows] += step * features[idx].values
        gradient, curvature = compute_derivatives(bias_feature)
        step = -gradient / (curvature + 1)
        bias, logits = bias + step, logits + step
        if (
            is_full_sweep
            and np.abs(np.append(weights - prev_weights, step)).max()
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights, float(bias)
