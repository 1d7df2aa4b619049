"""Grid search: fit every candidate on the training set and select the best by validation AUC."""

import json
import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from riskqueue.models.families import RiskModel, validate_families, constant_model
from riskqueue.operators.evaluation import evaluate_scores
from riskqueue.operators.scoring import score_with_models
from riskqueue.operators.sizing import spread
from riskqueue.training.concurrency import side_by_side
from riskqueue.training.dataset import Dataset, TrainingSet
from riskqueue.training.ensembles import fit_boosted, fit_forests
from riskqueue.training.logistic import fit_logistic
from riskqueue.training.network import fit_networks

Grid = Sequence[Mapping]

logger = logging.getLogger(__name__)


def build_param_grid(**param_values: Sequence) -> list[dict]:
    """Return every combination of parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


# Maximum number of labelled accounts per unlimited-depth tree. Each tree is sampled independently.
UNLIMITED_DEPTH_MAX_SAMPLES = 20_000

# Hyperparameter grid for each model family.
GRIDS = {
    "logistic": build_param_grid(C=[0.01, 0.1, 1.0, 10.0]),
    "forest": [
        (
            params
            if params["max_depth"]
            else {**params, "max_samples": UNLIMITED_DEPTH_MAX_SAMPLES}
        )
        for params in build_param_grid(n_estimators=[200, 400], max_depth=[6, 10, None])
    ],
    "boosted": build_param_grid(
        n_estimators=[200, 400], max_depth=[3, 5], learning_rate=[0.05, 0.1]
    ),
    "network": build_param_grid(
        hidden_layer_sizes=[(32,), (64, 32)], alpha=[0.0001, 0.001]
    ),
}

# Hyperparameters for each model family when no search is run.
DEFAULT_PARAMS = {
    "logistic": {"C": 10.0},
    "forest": {"n_estimators": 400, "max_depth": 10},
    "boosted": {"n_estimators": 200, "max_depth": 3, "learning_rate": 0.05},
    "network": {"hidden_layer_sizes": (32,), "alpha": 0.001},
}

_FITTERS = {
    "logistic": fit_logistic,
    "forest": fit_forests,
    "boosted": fit_boosted,
    "network": fit_networks,
}


@dataclass(frozen=True)
class Trial:
    """A fitted candidate. `val_auc` is None if the validation set is missing a class."""

    family: str
    grid_index: int
    params: Mapping
    model: RiskModel
    val_auc: float | None

    @property
    def params_json(self) -> str:
        """The parameters serialized as JSON for reports."""
        return json.dumps(self.params)


def fit_family(train: TrainingSet, family: str, candidates: Grid) -> list[RiskModel]:
    """Fit one model per candidate, or return constant models if `train` is missing a class."""
    validate_families([family])
    if not all(train.counts):
        logger.warning(
            "The train set lacks an outcome, so the %s model is constant", family
        )
        smoothed_rate = (train.counts.defaults + 1) / (train.counts.total + 2)
        return [constant_model(family, train.width, smoothed_rate) for _ in candidates]
    return _FITTERS[family](train, candidates)


def compute_aucs(
    models: Sequence[RiskModel], encoded_df: DataFrame
) -> list[float | None]:
    """Compute each model's exact AUC in a single pass over the labelled accounts."""
    input_df = spread(encoded_df.select("id", "label", "features"))
    scores_df = score_with_models(input_df, dict(enumerate(models)), "model_no")
    aucs = dict(
        evaluate_scores(scores_df, ["model_no"]).select("model_no", "auc").collect()
    )
    return [aucs.get(model_no) for model_no in range(len(models))]


def best_auc_index(aucs: Iterable[float | None]) -> int:
    """Return the index of the highest AUC, choosing the first on ties."""
    filled_aucs = [-math.inf if auc is None else auc for auc in aucs]
    return filled_aucs.index(max(filled_aucs))


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest validation AUC, without refitting its model."""
    return trials[best_auc_index(trial.val_auc for trial in trials)]


def grid_search(dataset: Dataset, family: str, candidates: Grid) -> list[Trial]:
    """Fit all candidates of one model family and evaluate them on the validation set."""
    models = fit_family(dataset.train, family, candidates)
    results = zip(
        candidates, models, compute_aucs(models, dataset.part("val")), strict=True
    )
    trials = [Trial(family, index, *result) for index, result in enumerate(results)]
    best = best_trial(trials)
    logger.info(
        "Best %s candidate: %s, validation AUC %s",
        family,
        best.params_json,
        best.val_auc,
    )
    return trials


def tune_families(
    dataset: Dataset, grids: Mapping[str, Grid] = GRIDS
) -> dict[str, list[Trial]]:
    """Run the grid searches for several model families concurrently."""
    validate_families(grids)
    search_results = side_by_side(
        dataset.rows.sparkSession,
        lambda family: grid_search(dataset, family, grids[family]),
        grids,
    )
    return dict(zip(grids, search_results))
