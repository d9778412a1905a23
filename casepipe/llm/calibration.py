"""Probability calibration and decision threshold selection for raw classifier scores, using held-out examples."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Calibration(NamedTuple):
    """A logistic function that maps raw scores to calibrated probabilities."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling (1999). Smoothed targets keep the parameters finite. With no examples, it predicts 0.5."""
    n_positives = np.count_nonzero(labels)
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ params)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(*params.tolist())


def min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, in steps of 0.01. `false_negative_cost` is relative to one false positive.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """
    thresholds = np.arange(1, 100) / 100
    predictions = probabilities >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort([np.abs(thresholds - 1 / (1 + false_negative_cost)), costs])[0]
        ]
    )
