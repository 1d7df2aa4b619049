"""Fully connected networks, including logistic regression as the case with no hidden layers."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_UNITS = 5000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities; extreme values saturate to exactly 0 or 1."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the log loss of each prediction directly from log-odds for numerical stability."""
    return np.logaddexp(0, log_odds) - labels * log_odds


class Layer(NamedTuple):
    """A dense layer with `weights` of shape (inputs, units) and `biases` of shape (units,)."""

    weights: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True, eq=False)
class DenseNetwork:
    """A network of ReLU hidden layers and a single-unit output layer that produces log-odds."""

    layers: tuple[Layer, ...]

    @classmethod
    def linear(cls, coefficients: np.ndarray, intercept: float) -> "DenseNetwork":
        """Build a logistic regression model from its coefficients and intercept."""
        return cls(
            (Layer(coefficients.reshape(-1, 1), np.array([intercept], dtype=float)),)
        )

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of default for each row of `inputs`.

        Sums are accumulated term by term for determinism. With matrix multiplication, rounding
        would depend on a row's position in the batch, so identical accounts would no longer tie.
        """
        activations = np.ascontiguousarray(inputs.T)
        for layer in self.layers:
            pre_activations = np.repeat(layer.biases[:, None], len(inputs), axis=1)
            for weights, activation in zip(layer.weights, activations, strict=True):
                pre_activations += weights[:, None] * activation
            activations = np.maximum(pre_activations, 0)
        return sigmoid(pre_activations[0])
