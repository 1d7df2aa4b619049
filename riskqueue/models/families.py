"""The model families that the library trains, stores, scores and explains."""

import math
from collections.abc import Iterable

import numpy as np

from riskqueue.models.dense import DenseNetwork
from riskqueue.models.trees import LEAF, Nodes, TreeEnsemble

FAMILIES = ("logistic", "forest", "boosted", "network")
TREE_FAMILIES = ("forest", "boosted")

RiskModel = DenseNetwork | TreeEnsemble


def validate_families(families: Iterable[str]) -> None:
    """Raise `ValueError` if any name is not in `FAMILIES`."""
    for family in families:
        if family not in FAMILIES:
            raise ValueError(
                f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
            )


def constant_model(family: str, n_features: int, probability: float) -> RiskModel:
    """Build a model of `family` that predicts the same probability for every account."""
    log_odds = math.log(probability / (1 - probability))
    if family not in TREE_FAMILIES:
        return DenseNetwork.linear(np.zeros(n_features), log_odds)
    boosted = family == "boosted"
    root = Nodes(0, 1, LEAF, 0.0, log_odds if boosted else probability, 1.0)
    return TreeEnsemble(Nodes(*map(np.atleast_1d, root)), boosted)
