"""Gradient-boosted trees for yes-or-no questions, small enough to be fitted on a sample and applied inside tasks.

The trees are oblivious: all nodes of a level ask the same question, so applying a tree is a few array comparisons.
"""

from typing import NamedTuple

import numpy as np

from casepipe.llm.calibration import sigmoid

_MAX_SPLIT_POINTS = 63
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """Per level, the feature and the cut that it is compared with; and the value of each leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.values[
            (rows[:, self.features] > self.cuts) @ (1 << np.arange(len(self.cuts)))
        ]


def predict_log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The trees' summed answer for each row of features."""
    return sum((tree(rows) for tree in trees), np.zeros(len(rows)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    count: int = 80,
    depth: int = 5,
    rate: float = 0.3,
) -> list[Tree]:
    """Fit each tree by a Newton step on the logistic loss that the trees before it leave. No rows give no trees."""
    if not len(rows):
        return []
    cuts = np.stack([_cuts(column) for column in rows.T])
    bins = np.stack(
        [
            np.searchsorted(of_feature, column)
            for of_feature, column in zip(cuts, rows.T, strict=True)
        ]
    )
    trees, scores = [], np.zeros(len(rows))
    for _ in range(count):
        fitted = sigmoid(scores)
        slopes, curvatures = labels - fitted, fitted * (1 - fitted)
        leaves, questions = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            gains = np.stack(
                [
                    _split_gains(leaves, 1 << level, column, slopes, curvatures)
                    for column in bins
                ]
            )
            feature, cut = np.unravel_index(gains.argmax(), gains.shape)
            questions.append((feature, cuts[feature, cut]))
            leaves += (bins[feature] > cut) << level
        sums = [
            np.bincount(leaves, weights, 1 << depth) for weights in (slopes, curvatures)
        ]
        trees.append(
            Tree(
                *map(np.array, zip(*questions, strict=True)),
                rate * sums[0] / (sums[1] + _L2_PENALTY)
            )
        )
        scores += trees[-1].values[leaves]
    return trees


def _cuts(column: np.ndarray) -> np.ndarray:
    return np.quantile(
        np.unique(column), np.linspace(0, 1, _MAX_SPLIT_POINTS), method="nearest"
    )


def _split_gains(
    leaves: np.ndarray,
    leaf_count: int,
    bins: np.ndarray,
    slopes: np.ndarray,
    curvatures: np.ndarray,
):
    """For each cut of one feature, how far splitting all leaves there would lower the loss, up to a constant."""
    cells = leaves * _MAX_SPLIT_POINTS + bins
    shape = (leaf_count, _MAX_SPLIT_POINTS)
    slope, curvature = (
        np.bincount(cells, weights, leaf_count * _MAX_SPLIT_POINTS)
        .reshape(shape)
        .cumsum(axis=1)
        for weights in (slopes, curvatures)
    )
    above = (slope[:, -1:] - slope) ** 2 / (curvature[:, -1:] - curvature + _L2_PENALTY)
    return (slope**2 / (curvature + _L2_PENALTY) + above).sum(axis=0)
