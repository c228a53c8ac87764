"""Sparse multinomial logistic regression on an in-memory sample, with calibrated probabilities.

Weights are trained with follow-the-regularised-leader (FTRL; McMahan et al., KDD 2013), whose L1 penalty leaves most of
them exactly zero. Probabilities are then calibrated by temperature scaling on a holdout set (Guo et al., ICML 2017).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from playledger.llm.arrays import lengths_to_offsets
from playledger.operators.ragged import gather_indices, parent_indices

_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.02, 50, 201)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row offsets (``bounds``), column indices (``features``) and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``."""
        positions, lengths = gather_indices(self.bounds, indices)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[positions],
            self.values[positions],
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of ``terms``, which has one element per stored value."""
        non_empty_rows = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros(len(self))
        sums[non_empty_rows] = np.add.reduceat(
            terms, self.bounds[non_empty_rows], dtype=np.float64
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the transpose of ``weights``."""
        return np.column_stack(
            [
                self.sums(weight_row.take(self.features) * self.values)
                for weight_row in weights
            ]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SoftmaxModel:
    """A linear classifier with an intercept and a row of ``weights`` per class.

    ``features`` lists the features that have a non-zero weight, in ascending order.
    """

    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the uncalibrated score of each class."""
        feature_to_column = np.zeros(
            max(rows.features.max(initial=0), self.features.max(initial=0)) + 1,
            np.int64,
        )
        feature_to_column[self.features] = np.arange(1, len(self.features) + 1)
        padded_weights = np.pad(self.weights, [(0, 0), (1, 0)])
        return (
            replace(rows, features=feature_to_column[rows.features]).times(
                padded_weights
            )
            + self.intercepts
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the calibrated probability of each class."""
        return softmax(self.logits(rows) / self.temperature)


@dataclass(frozen=True)
class Ftrl:
    """Mini-batch FTRL trainer with learning rate ``alpha``, smoothing term ``beta`` and elastic net regularisation."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.1
    batch_rows: int = 32
    epochs: int = 2
    min_batches: int = 100

    def _weights(self, linear: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            (self.beta + np.sqrt(sq_grads)) / self.alpha + self.l2
        )

    def fit(self, rows: SparseRows, labels: np.ndarray, n_classes: int) -> SoftmaxModel:
        """Fit an uncalibrated model on at least one row. Intercepts use AdaGrad, which is FTRL without penalties."""
        linear, sq_grads = np.zeros(
            (2, n_classes, rows.features.max(initial=0) + 1), np.float32
        )
        intercepts, intercept_sq_grads = np.zeros((2, n_classes))
        rng = np.random.default_rng(0)
        batches_per_epoch = math.ceil(len(rows) / self.batch_rows)
        for _ in range(
            max(self.epochs, math.ceil(self.min_batches / batches_per_epoch))
        ):
            for indices in np.array_split(
                rng.permutation(len(rows)), batches_per_epoch
            ):
                batch = rows.take(indices)
                active, local_ids = np.unique(batch.features, return_inverse=True)
                old_sq_grads = sq_grads[:, active]
                weights = self._weights(linear[:, active], old_sq_grads)
                errors = softmax(
                    replace(batch, features=local_ids).times(weights) + intercepts
                )
                errors[np.arange(len(indices)), labels[indices]] -= 1
                row_indices = parent_indices(batch.bounds)
                gradient = np.stack(
                    [
                        np.bincount(local_ids, error[row_indices] * batch.values)
                        for error in errors.T
                    ]
                )
                sq_grads[:, active] = new_sq_grads = old_sq_grads + gradient**2
                linear[:, active] += (
                    gradient
                    - (np.sqrt(new_sq_grads) - np.sqrt(old_sq_grads))
                    / self.alpha
                    * weights
                )
                intercept_sq_grads += errors.sum(axis=0) ** 2
                intercepts -= (
                    self.alpha
                    * errors.sum(axis=0)
                    / (self.beta + np.sqrt(intercept_sq_grads))
                )
        nonzero = np.flatnonzero((np.abs(linear) > self.l1).any(axis=0))
        return SoftmaxModel(
            nonzero, self._weights(linear[:, nonzero], sq_grads[:, nonzero]), intercepts
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Platt's label smoothing prevents overconfidence when there are no errors: one pseudo-count is split across the
    incorrect classes.
    """
    n_rows, n_classes = logits.shape
    targets = np.where(
        np.eye(n_classes, dtype=bool)[labels], n_rows + 1, 1 / max(n_classes - 1, 1)
    ) / (n_rows + 2)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_calibrated(
    rows: SparseRows, labels: np.ndarray, n_classes: int, trainer: Ftrl
) -> SoftmaxModel:
    """Train a model, holding out every fifth row of each class for calibration.

    If every class has fewer than five rows, the temperature stays at 1.
    """
    is_holdout = np.zeros(len(rows), bool)
    for label in range(n_classes):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    model = trainer.fit(
        rows.take(np.flatnonzero(~is_holdout)), labels[~is_holdout], n_classes
    )
    if not is_holdout.any():
        return model
    logits = model.logits(rows.take(np.flatnonzero(is_holdout)))
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))
