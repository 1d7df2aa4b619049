"""Task-local sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskqueue.llm.words import ranges

_TEMPERATURES = np.geomspace(0.02, 20, 301)


class SparseRows(NamedTuple):
    """A CSR sparse matrix; the `features` and `values` of row i start at offset `bounds[i]`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, one per stored entry, by row."""
        row_sums = np.add.reduceat(np.append(entry_values, 0.0), self.bounds[:-1])
        return row_sums * (np.diff(self.bounds) > 0)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        row_sizes = np.diff(self.bounds)[row_indices]
        entry_indices = ranges(self.bounds[row_indices], row_sizes)
        return SparseRows(
            np.cumsum([0, *row_sizes]),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's logits from `weights` of shape (classes, features)."""
        return np.transpose(
            [self.sums(self.values * w.take(self.features)) for w in weights]
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with elastic-net regularization.

    The per-coordinate learning rate is `alpha` / (`beta` + gradient norm). The state holds two
    (classes, features) matrices: the adjusted gradient sum `z` and the squared gradient sum `n`.
    A weight is exactly zero unless the magnitude of its `z` exceeds `l1`.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    batch_rows: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative loss."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Train for one epoch on `rows`, updating `state` in place for active features only."""
        for start in range(0, len(labels), self.batch_rows):
            batch_indices = np.arange(start, min(start + self.batch_rows, len(labels)))
            batch = rows.take(batch_indices)
            active_features, columns = np.unique(batch.features, return_inverse=True)
            inputs = np.zeros((len(batch_indices), len(active_features)), np.float32)
            inputs[batch.owners(), columns] = batch.values
            active_state = state.take(active_features, axis=2)
            weights = self.weights(active_state)
            errors = np.exp(log_softmax(inputs @ weights.T))
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            gradient = errors.T @ inputs
            new_n = active_state[1] + gradient**2
            active_state[0] += (
                gradient
                - (np.sqrt(new_n) - np.sqrt(active_state[1])) / self.alpha * weights
            )
            active_state[1] = new_n
            state[:, :, active_features] = active_state


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def temperature_losses(logits: np.ndarray, labels: np.ndarray, doubt: float) -> dict:
    """Return the total cross-entropy `loss` for each candidate `temperature`.

    `doubt` is the label smoothing factor. Without smoothing, perfectly classified data would drive
    the temperature to zero.
    """
    targets = np.full(logits.shape, doubt / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - doubt
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return {"temperature": _TEMPERATURES, "loss": losses}
