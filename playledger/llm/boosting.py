"""Gradient-boosted trees for binary classification with monotonic constraints, trained on an in-memory sample.

Trees are grown on histograms with second-order steps (Chen and Guestrin, KDD 2016). A split on a constrained feature
must respect the constraint's direction, and the midpoint of its two child values bounds every descendant leaf.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored as flat node arrays. Values above ``threshold`` go ``right``; leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Traversal is vectorized over rows and trees, level by level."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(go_right, self.right[nodes], self.left[nodes])
        return _sigmoid(self.base + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: tree count, maximum depth, learning rate, L2 leaf penalty, minimum leaf size and bin count."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    bins: int = 128


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than ``bins`` edges: midpoints of adjacent distinct values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), bins - bins // 8 - 1, endpoint=False),
    )
    split_indices = np.union1d(
        quantiles, np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


class _TreeBuilder:
    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        directions: np.ndarray,
        settings: BoostingParams,
    ):
        self._labels = labels
        self._directions = directions[:, None]
        self._settings = settings
        self._edges = [_bin_edges(column, settings.bins) for column in rows.T]
        self._binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, rows.T)
            ]
        )
        self.base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self._margins = np.full(len(labels), self.base)
        self.nodes = []

    def add_tree(self) -> int:
        probs = _sigmoid(self._margins)
        self._gradient, self._curvature = probs - self._labels, probs * (1 - probs)
        return self._grow(np.arange(len(probs)), 0, -np.inf, np.inf)

    def _step(self, gradient, hessian, low: float, high: float):
        """Return the optimal leaf value within ``[low, high]`` and its loss reduction."""
        value = np.clip(-gradient / (hessian + self._settings.l2), low, high)
        return value, -gradient * value - (hessian + self._settings.l2) * value**2 / 2

    def _sums_up_to(self, row_indices: np.ndarray) -> np.ndarray:
        """Build cumulative gradient, Hessian and row count histograms for each feature."""
        weights = (self._gradient[row_indices], self._curvature[row_indices], None)
        binned = self._binned[:, row_indices]
        return np.cumsum(
            [
                [np.bincount(bins, weight, self._settings.bins) for bins in binned]
                for weight in weights
            ],
            axis=2,
        )

    def _grow(
        self, row_indices: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        node, settings = len(self.nodes), self._settings
        value, parent_gain = self._step(
            self._gradient[row_indices].sum(),
            self._curvature[row_indices].sum(),
            low,
            high,
        )
        self.nodes.append((0, np.inf, node, node, settings.rate * value))
        if depth < settings.depth:
            left_stats = self._sums_up_to(row_indices)
            right_stats = left_stats[:, :, -1:] - left_stats
            (left, left_gain), (right, right_gain) = (
                self._step(*stats[:2], low, high) for stats in (left_stats, right_stats)
            )
            is_valid_split = (
                np.minimum(left_stats[2], right_stats[2]) >= settings.min_leaf_rows
            )
            is_valid_split &= (right - left) * self._directions >= 0
            gains = np.where(is_valid_split, left_gain + right_gain - parent_gain, 0)
            feature, split_bin = best_split = np.unravel_index(
                gains.argmax(), gains.shape
            )
            if gains[best_split] > 1e-9:
                midpoint = (left[best_split] + right[best_split]) / 2
                go_right = self._binned[feature, row_indices] > split_bin
                direction = self._directions[feature, 0]
                child_bounds = (
                    [(low, midpoint), (midpoint, high)][::direction]
                    if direction
                    else [(low, high)] * 2
                )
                children = [
                    self._grow(row_indices[mask], depth + 1, *bounds)
                    for mask, bounds in zip((~go_right, go_right), child_bounds)
                ]
                self.nodes[node] = (
                    feature,
                    self._edges[feature][split_bin],
                    *children,
                    0.0,
                )
                return node
        self._margins[row_indices] += settings.rate * value
        return node


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: np.ndarray,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a boosted tree ensemble to 0/1 ``labels``.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing and 0 for
    unconstrained. With no training rows, every predicted probability is 0.5.
    """
    builder = _TreeBuilder(rows, labels.astype(float), directions, settings)
    roots = np.array([builder.add_tree() for _ in range(settings.trees)])
    return Forest(
        roots, *map(np.array, zip(*builder.nodes)), builder.base, settings.depth
    )
