"""L2-regularized logistic regression using Newton's method.

The features are few but strongly collinear, so MLlib's L-BFGS needs over a hundred passes per
penalty. Also aggregating the exact Hessian cuts this to about seven, shared by all penalties.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from riskqueue.models.dense import DenseNetwork, log_loss, sigmoid
from riskqueue.operators.sampling import EQUAL_WEIGHTS
from riskqueue.training.blocks import Block, blocks_of
from riskqueue.training.dataset import TrainingSet

MAX_ITERATIONS = 2000

# A fit converges once a full step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-10

logger = logging.getLogger(__name__)


@dataclass
class _OptimizerState:
    """Optimizer state for one penalty. Parameter vectors hold the coefficients, then the intercept."""

    c_value: float
    weight_by_label: np.ndarray
    trial: np.ndarray
    best: np.ndarray
    best_objective: float = np.inf
    finished: bool = False

    def advance(
        self, loss: float, loss_gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Take a Newton step from `trial`, or halve the last step if the objective increased."""
        penalty_mask = np.append(np.ones(len(loss_gradient) - 1), 0)
        objective = self.c_value * loss + penalty_mask @ self.trial**2 / 2
        if objective > self.best_objective * (1 + TOLERANCE):
            self.trial = (self.trial + self.best) / 2
            return
        gradient = self.c_value * loss_gradient + penalty_mask * self.trial
        step = np.linalg.solve(self.c_value * hessian + np.diag(penalty_mask), gradient)
        self.best, self.best_objective = self.trial, objective
        self.trial = self.trial - step
        self.finished = gradient @ step / 2 < TOLERANCE * objective


def fit_logistic(
    train: TrainingSet, candidates: Sequence[Mapping]
) -> list[DenseNetwork]:
    """Fit one logistic model per candidate.

    Each minimizes `C` times the weighted log-loss plus half the squared L2 norm of the coefficients;
    the intercept is not penalized. Both classes get equal total weight unless `balanced` is false.
    """
    size = train.width + 1
    balanced_weights = train.counts.balanced_weights()
    states = [
        _OptimizerState(
            params["C"],
            np.array(
                balanced_weights if params.get("balanced", True) else EQUAL_WEIGHTS
            ),
            trial=np.zeros(size),
            best=np.zeros(size),
        )
        for params in candidates
    ]
    with blocks_of(train) as blocks:
        for _ in range(MAX_ITERATIONS):
            active = [state for state in states if not state.finished]
            if not active:
                break
            totals = blocks.total(
                partial(_compute_loss_and_derivatives, active)
            ).reshape(len(active), -1)
            for state, row in zip(active, totals, strict=True):
                state.advance(
                    row[0], row[1 : size + 1], row[size + 1 :].reshape(size, size)
                )
        else:
            logger.warning(
                "Logistic regression stopped after %d iterations", MAX_ITERATIONS
            )
    return [DenseNetwork.linear(state.trial[:-1], state.trial[-1]) for state in states]


def _compute_loss_and_derivatives(
    descents: Sequence[_OptimizerState], block: Block
) -> np.ndarray:
    """Return one row per optimizer state: the block's weighted log-loss, gradient and Hessian."""
    design_matrix = np.column_stack([block.inputs, np.ones(len(block.labels))])
    rows = []
    for state in descents:
        weights = state.weight_by_label[block.labels]
        log_odds = design_matrix @ state.trial
        probs = sigmoid(log_odds)
        scaled = design_matrix * np.sqrt(weights * probs * (1 - probs))[:, None]
        gradient = (weights * (probs - block.labels)) @ design_matrix
        loss = weights @ log_loss(log_odds, block.labels)
        rows.append(np.concatenate([[loss], gradient, (scaled.T @ scaled).ravel()]))
    return np.array(rows)
