"""An adaptive search for network hyperparameters within a time budget.

The search runs brackets of successive halving (Jamieson and Talwalkar, 2016): all candidates train
for a few epochs, and only the top third by validation AUC train further. The first bracket samples
the whole search space; later ones sample a shrinking region around the best candidate so far.
"""

import math
import time
from dataclasses import dataclass

import numpy as np

from riskqueue.functions.draws import SEED
from riskqueue.training.dataset import Dataset
from riskqueue.training.network import CandidateNetwork, NetworkTrainer, network_trainer
from riskqueue.training.search import compute_aucs, best_auc_index

BUDGET_SECONDS = 60.0
BRACKETS = 2
BRACKET_SIZE = 9

# Cumulative epochs per rung; the top 1 / REDUCTION_FACTOR of trials are promoted to the next rung.
RUNG_EPOCHS = (3, 9, 27)
REDUCTION_FACTOR = 3

# Bounds for the first-layer width, L2 penalty and learning rate, searched on a log scale.
_LOG_BOUNDS = np.log([(8, 128), (1e-5, 1.0), (1e-3, 3e-2)])


@dataclass
class HalvingTrial:
    """A candidate and its outcome: "abandoned", "out_of_time" or "completed"."""

    bracket_no: int
    position: np.ndarray
    network: CandidateNetwork
    val_auc: float | None = None
    outcome: str = "out_of_time"


def timeboxed_halving(
    dataset: Dataset,
    budget_seconds: float = BUDGET_SECONDS,
    n_brackets: int = BRACKETS,
    seed: int = SEED,
) -> list[HalvingTrial]:
    """Run successive halving until all brackets finish or the time budget expires.

    The deadline is checked between epochs, and partially trained networks are still validated. The
    search can therefore overrun by one epoch and one validation, but it always returns a result.
    """
    if not all(dataset.train.counts):
        raise ValueError("The search needs both defaults and non-defaults to train on")
    deadline = time.monotonic() + budget_seconds
    rng = np.random.default_rng(seed)
    trials: list[HalvingTrial] = []
    with network_trainer(dataset.train) as trainer:
        for bracket_no in range(1, n_brackets + 1):
            positions = rng.uniform(size=(BRACKET_SIZE, len(_LOG_BOUNDS) + 1))
            if trials:
                perturbed = (
                    best_halving_trial(trials).position + (positions - 0.5) / bracket_no
                )
                positions = np.clip(perturbed, 0, 1)
            networks = [
                CandidateNetwork(dataset.encoder.width, _decode_params(pos), seed)
                for pos in positions
            ]
            bracket = [
                HalvingTrial(bracket_no, *pair) for pair in zip(positions, networks)
            ]
            _run_bracket(bracket, trainer, dataset, deadline)
            trials += bracket
            if time.monotonic() >= deadline:
                break
    return trials


def best_halving_trial(trials: list[HalvingTrial]) -> HalvingTrial:
    """Return the trial with the highest validation AUC, taking the first on ties."""
    return trials[best_auc_index(trial.val_auc for trial in trials)]


def _run_bracket(
    active_trials: list[HalvingTrial],
    trainer: NetworkTrainer,
    dataset: Dataset,
    deadline: float,
) -> None:
    for rung, epochs in enumerate(RUNG_EPOCHS):
        if rung:
            ranked = sorted(active_trials, key=lambda trial: -(trial.val_auc or 0))
            active_trials = ranked[: math.ceil(len(ranked) / REDUCTION_FACTOR)]
            for trial in ranked[len(active_trials) :]:
                trial.outcome = "abandoned"
        networks = [trial.network for trial in active_trials]
        within_budget = _train_up_to(epochs, networks, trainer, deadline)
        trainer.measure(networks)
        aucs = compute_aucs(
            [network.best_model() for network in networks], dataset.part("val")
        )
        for trial, auc in zip(active_trials, aucs):
            trial.val_auc = auc
        if not within_budget:
            return
    for trial in active_trials:
        trial.outcome = "completed"


def _train_up_to(
    epochs: int,
    networks: list[CandidateNetwork],
    trainer: NetworkTrainer,
    deadline: float,
) -> bool:
    """Train until every network reaches `epochs` or finishes; return False on timeout."""
    while active := [
        net for net in networks if net.epochs < epochs and not net.finished
    ]:
        trainer.run_epoch(active)
        if time.monotonic() >= deadline:
            return False
    return True


def _decode_params(position: np.ndarray) -> dict:
    """Map a point in the unit hypercube to hyperparameters; the last axis toggles a second layer."""
    low, high = _LOG_BOUNDS.T
    units, alpha, rate = np.exp(low + position[:-1] * (high - low))
    layers = (round(units), round(units / 2)) if position[-1] > 0.5 else (round(units),)
    return {
        "hidden_layer_sizes": layers,
        "alpha": float(f"{alpha:.2g}"),
        "learning_rate": float(f"{rate:.2g}"),
    }
