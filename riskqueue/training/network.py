"""Data-parallel training of ReLU networks, with L2 regularization and early stopping.

MLlib's multilayer perceptron supports none of ReLU, L2 or early stopping. Here each epoch is one
pass over the data: every block runs mini-batch Adam from the same starting weights, and the
results are averaged, weighted by block size. The same pass computes the hold-out loss of the
starting weights, and can train any number of candidates at once.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import col

from riskqueue.functions.draws import SEED
from riskqueue.models.dense import DenseNetwork, Layer, log_loss, sigmoid
from riskqueue.operators.sampling import EQUAL_WEIGHTS, stratified_split
from riskqueue.training.blocks import Block, CachedBlocks, blocks_of
from riskqueue.training.dataset import TrainingSet

MAX_EPOCHS = 500
HOLD_OUT_FRACTIONS = {"fit": 0.9, "hold_out": 0.1}

# Stop early after PATIENCE epochs in which the hold-out loss fell by less than MIN_LOSS_IMPROVEMENT.
PATIENCE = 10
MIN_LOSS_IMPROVEMENT = 1e-4

# Adam (Kingma and Ba, 2015): batch size, learning rate, and decay rates of the moment estimates.
BATCH_SIZE = 200
LEARNING_RATE = 0.003
ADAM_BETAS = (0.9, 0.999)


class CandidateNetwork:
    """A network in training. `state` holds its flattened weights and Adam's moment estimates."""

    def __init__(self, n_features: int, params: Mapping, seed: int = SEED):
        self.params, self.seed = params, seed
        self.shapes = list(pairwise([n_features, *params["hidden_layer_sizes"], 1]))
        rng = np.random.default_rng(seed)
        weights = np.concatenate(
            [
                rng.uniform(-1, 1, (n_in + 1) * n_out) * math.sqrt(6 / (n_in + n_out))
                for n_in, n_out in self.shapes
            ]
        )
        self.state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        self.epochs = self.last_gain = 0
        self.best_weights = weights
        self.best_loss = np.inf

    @property
    def finished(self) -> bool:
        """Whether early stopping has triggered or the epoch limit has been reached."""
        return self.epochs - self.last_gain > PATIENCE or self.epochs >= MAX_EPOCHS

    def best_model(self) -> DenseNetwork:
        """Return the network with the weights that had the lowest hold-out loss."""
        return DenseNetwork(self._layers(self.best_weights))

    def record_loss(self, loss: float) -> None:
        """Record the current hold-out loss. The random initial weights never count as best."""
        if self.epochs and loss < self.best_loss:
            if loss < self.best_loss - MIN_LOSS_IMPROVEMENT:
                self.last_gain = self.epochs
            self.best_weights, self.best_loss = self.state[0], loss

    def record_epoch(self, loss_before: float, state_after: np.ndarray) -> None:
        """Record the hold-out loss of the epoch's starting weights, then apply the new state."""
        self.record_loss(loss_before)
        self.state = state_after.reshape(self.state.shape)
        self.epochs += 1

    def visit(self, block: Block, loss_weights: np.ndarray) -> np.ndarray:
        """Return a block's hold-out loss, followed by its updated state weighted by row count."""
        if not block.held_out:
            return np.append(0, self._trained_on(block) * len(block.labels))
        return np.append(self.loss_on(block, loss_weights), np.zeros(self.state.size))

    def loss_on(self, block: Block, loss_weights: np.ndarray) -> float:
        """Return a block's contribution to the hold-out loss of the current weights."""
        if not block.held_out:
            return 0.0
        log_odds = _forward_pass(self._layers(self.state[0]), block.inputs)[-1][:, 0]
        return loss_weights[block.labels] @ log_loss(log_odds, block.labels)

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of (summed log-loss + alpha / 2 * squared weights) / batch size."""
        layers = self._layers(weights)
        gradient = np.empty_like(weights)
        *activations, log_odds = _forward_pass(layers, inputs)
        error = sigmoid(log_odds) - labels[:, None]
        for layer, layer_grad, activation in reversed(
            list(zip(layers, self._layers(gradient), activations))
        ):
            layer_grad.weights[:] = (
                activation.T @ error + self.params["alpha"] * layer.weights
            )
            layer_grad.biases[:] = error.sum(axis=0)
            if activation is not inputs:
                error = error.dot(layer.weights.T)
                error *= activation > 0
        return gradient / len(labels)

    def _trained_on(self, block: Block) -> np.ndarray:
        weights, first_moment, second_moment = state = self.state.copy()
        learning_rate = self.params.get("learning_rate", LEARNING_RATE)
        beta1, beta2 = ADAM_BETAS
        rng = np.random.default_rng([self.seed, self.epochs, block.number])
        shuffled_indices = rng.permutation(len(block.labels))
        batches = np.array_split(
            shuffled_indices, math.ceil(len(shuffled_indices) / BATCH_SIZE)
        )
        for step, batch in enumerate(batches, start=self.epochs * len(batches) + 1):
            gradient = self.gradient(
                weights, block.inputs.take(batch, axis=0), block.labels[batch]
            )
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            bias_correction = math.sqrt(1 - beta2**step) / (1 - beta1**step)
            weights -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return state

    def _layers(self, flat_weights: np.ndarray) -> tuple[Layer, ...]:
        """Split `flat_weights` into per-layer views without copying."""
        layers, start = [], 0
        for n_in, n_out in self.shapes:
            matrix = flat_weights[start : start + (n_in + 1) * n_out].reshape(
                n_in + 1, n_out
            )
            layers.append(Layer(matrix[:-1], matrix[-1]))
            start += matrix.size
        return tuple(layers)


@dataclass(frozen=True)
class NetworkTrainer:
    """Runs epochs over cached training blocks and a disjoint hold-out set."""

    blocks: CachedBlocks
    n_fitted: int
    loss_weights: np.ndarray

    def run_epoch(self, candidates: Sequence[CandidateNetwork]) -> None:
        """Train all `candidates` for one epoch in a single pass over the data."""
        totals = self.blocks.total(
            partial(_train_candidates_on_block, candidates, self.loss_weights)
        )
        end_offsets = np.cumsum([1 + candidate.state.size for candidate in candidates])
        for candidate, total in zip(candidates, np.split(totals, end_offsets)):
            candidate.record_epoch(total[0], total[1:] / self.n_fitted)

    def measure(self, candidates: Sequence[CandidateNetwork]) -> None:
        """Record the final hold-out losses, as `run_epoch` only evaluates its starting weights."""
        losses = self.blocks.total(
            partial(_compute_candidate_losses, candidates, self.loss_weights)
        )
        for candidate, loss in zip(candidates, losses):
            candidate.record_loss(loss)


@contextmanager
def network_trainer(
    train: TrainingSet, rebalance: bool = True
) -> Iterator[NetworkTrainer]:
    """Yield a trainer that holds out 10% of `train` and, if `rebalance`, oversamples the rest.

    Splitting before oversampling keeps the two sets disjoint. The hold-out set gets matching
    class weights, so that its loss reflects the training objective.
    """
    split_df, split_counts = stratified_split(
        train.rows, HOLD_OUT_FRACTIONS, "role", train.seed
    )
    fit_df, hold_out_df = (
        split_df.filter(col("role") == role).drop("role") for role in split_counts
    )
    fit_set = replace(train, rows=fit_df, counts=split_counts["fit"])
    class_weights = EQUAL_WEIGHTS
    if rebalance and all(fit_set.counts):
        fit_set = fit_set.oversampled()
        class_weights = split_counts["hold_out"].balanced_weights()
    with blocks_of(fit_set, hold_out_df) as blocks:
        loss_weights = np.array(class_weights) / split_counts["hold_out"].total
        yield NetworkTrainer(blocks, fit_set.counts.total, loss_weights)


def fit_networks(
    train: TrainingSet, candidates: Sequence[Mapping], rebalance: bool = True
) -> list[DenseNetwork]:
    """Train a network for each candidate's `hidden_layer_sizes` and L2 penalty `alpha`."""
    networks = [
        CandidateNetwork(train.width, params, train.seed) for params in candidates
    ]
    with network_trainer(train, rebalance) as trainer:
        while active := [network for network in networks if not network.finished]:
            trainer.run_epoch(active)
        trainer.measure(networks)
    return [network.best_model() for network in networks]


def _train_candidates_on_block(
    candidates: Sequence[CandidateNetwork], loss_weights: np.ndarray, block: Block
) -> np.ndarray:
    return np.concatenate(
        [candidate.visit(block, loss_weights) for candidate in candidates]
    )


def _compute_candidate_losses(
    candidates: Sequence[CandidateNetwork], loss_weights: np.ndarray, block: Block
) -> np.ndarray:
    return np.array(
        [candidate.loss_on(block, loss_weights) for candidate in candidates]
    )


def _forward_pass(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs, the activations of each hidden layer, and the output log-odds."""
    activations = [inputs]
    for layer in layers[:-1]:
        pre_activation = activations[-1] @ layer.weights
        pre_activation += layer.biases
        activations.append(np.maximum(pre_activation, 0, out=pre_activation))
    return [*activations, activations[-1] @ layers[-1].weights + layers[-1].biases]
