"""Tests for invariants that must hold at a scale of tens of thousands of accounts."""

import numpy as np
import pytest
from pyspark import SparkContext
from riskqueue.plans.inputs import load_training_data
from riskqueue.sources.tables import read_table
from riskqueue.training import ensembles, network, search
from riskqueue.training.dataset import Design, prepare_dataset
from tests.helpers import QUICK_GRIDS, pairwise_auc


@pytest.fixture(scope="module")
def train(spark, large_dir):
    accounts = read_table(spark, large_dir, "accounts")
    return prepare_dataset(accounts, Design((0.8, 0.1, 0.1))).checkpointed().train


@pytest.fixture(scope="module")
def delay_auc(spark, large_dir) -> dict[str, float]:
    dataset = load_training_data(spark, large_dir)
    feature_index = dataset.encoder.feature_names.index("num__MAX_DELAY")
    splits = {split: dataset.part(split).toPandas() for split in ("val", "test")}
    return {
        split: pairwise_auc(
            split_pdf.label, np.stack(split_pdf.features)[:, feature_index]
        )
        for split, split_pdf in splits.items()
    }


def test_forest_fitted_in_grid_matches_standalone_fit(train):
    target_params = {"n_estimators": 4, "max_depth": 10}
    other_params = [
        {"n_estimators": 2, "max_depth": 6},
        {"n_estimators": 4, "max_depth": None},
    ]
    grid_forest, _, full_depth_forest = ensembles.fit_forests(
        train, [target_params, *other_params]
    )
    (standalone_forest,) = ensembles.fit_forests(train, [target_params])
    assert train.counts.total > 20_000
    np.testing.assert_array_equal(grid_forest.nodes, standalone_forest.nodes)
    assert (
        np.isin(
            full_depth_forest.nodes.leaf_value[full_depth_forest.is_leaf].round(9),
            [0, 1],
        ).mean()
        > 0.9
    )


@pytest.mark.parametrize("family", ["forest", "boosted", "network"])
def test_seeded_training_is_deterministic_across_core_counts(
    train, monkeypatch, family
):
    monkeypatch.setattr(network, "MAX_EPOCHS", 3)
    inputs = np.random.default_rng(0).normal(size=(200, train.width))
    risk_scores = []
    for n_cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        (model,) = search.fit_family(train, family, QUICK_GRIDS[family][:1])
        risk_scores.append(model.probability(inputs))
    np.testing.assert_array_equal(*risk_scores)
