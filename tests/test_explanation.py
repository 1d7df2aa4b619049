"""Tests for Shapley values and feature importance, against reference implementations."""

import math
from collections.abc import Callable
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from riskqueue.models.dense import DenseNetwork, Layer
from riskqueue.models.encoder import Encoder, ModelInput
from riskqueue.models.trees import LEAF, Nodes, TreeEnsemble
from riskqueue.operators import importance
from riskqueue.operators.sizing import create_local_df
from riskqueue.plans import explanation
from riskqueue.sources.model_store import load_encoder, load_model
from tests.helpers import load_encoded_accounts, pairwise_auc, read_table_rows

N_FEATURES = 5


def random_trees(boosted: bool) -> TreeEnsemble:
    """Build a single-leaf tree plus unbalanced trees that reuse features but never split on the last one."""
    rng, nodes = np.random.default_rng(4), []

    def build_subtree(tree_no: int, node_no: int, cover: float) -> None:
        if tree_no == 0 or node_no >= 64 or (node_no > 1 and rng.random() < 0.2):
            nodes.append((tree_no, node_no, LEAF, 0.0, rng.random(), cover))
            return
        split = rng.integers(N_FEATURES - 1), float(rng.integers(-1, 2))
        nodes.append((tree_no, node_no, *split, 0.0, cover))
        left_fraction = rng.uniform(0.01, 0.99)
        build_subtree(tree_no, 2 * node_no, cover * left_fraction)
        build_subtree(tree_no, 2 * node_no + 1, cover * (1 - left_fraction))

    for tree_no in range(4):
        build_subtree(tree_no, 1, 100.0)
    return TreeEnsemble.of(Nodes(*map(np.array, zip(*nodes))), boosted)


def tree_value_function(
    model: TreeEnsemble, row: np.ndarray
) -> Callable[[np.ndarray], float]:
    nodes = {(node[0], node[1]): Nodes(*node) for node in zip(*model.nodes)}

    def traverse(coalition: np.ndarray, tree_no: int, node_no: int) -> float:
        node = nodes[tree_no, node_no]
        if node.feature_no == LEAF:
            return node.leaf_value
        if coalition[node.feature_no]:
            return traverse(
                coalition,
                tree_no,
                2 * node_no + int(row[node.feature_no] > node.threshold),
            )
        children = (2 * node_no, 2 * node_no + 1)
        return (
            sum(
                nodes[tree_no, n].cover * traverse(coalition, tree_no, n)
                for n in children
            )
            / node.cover
        )

    aggregate = np.sum if model.boosted else np.mean
    return lambda coalition: aggregate(
        [traverse(coalition, tree_no, 1) for tree_no in range(len(model.roots))]
    )


def exact_shapley(value_fn: Callable[[np.ndarray], float]) -> np.ndarray:
    """Compute exact Shapley values as a weighted sum over all feature subsets."""
    values = np.zeros(N_FEATURES)
    for coalition in map(np.array, product([False, True], repeat=N_FEATURES)):
        n_other_features = coalition.sum() - coalition
        weights = [
            1 / (N_FEATURES * math.comb(N_FEATURES - 1, size))
            for size in n_other_features
        ]
        values += np.where(coalition, 1, -1) * weights * value_fn(coalition)
    return values


def make_features_df(spark, inputs: np.ndarray):
    return create_local_df(
        spark, enumerate(inputs.tolist()), "id bigint, features array<double>"
    )


def to_attribution_matrix(
    attributions: pd.DataFrame, inputs: pd.DataFrame
) -> pd.DataFrame:
    assert len(attributions) == inputs.size
    values = attributions.pivot(index="id", columns="feature", values="shap_value")
    return values.loc[inputs.index, inputs.columns]


def random_network(*layer_sizes: int) -> DenseNetwork:
    rng = np.random.default_rng(7)
    shapes = pairwise([*layer_sizes, 1])
    return DenseNetwork(
        tuple(
            Layer(rng.normal(0, 0.5, shape), rng.normal(size=shape[1]))
            for shape in shapes
        )
    )


def test_shap_values_of_saved_tree_models_are_additive(spark, tiny_dir):
    inputs = load_encoded_accounts(spark, tiny_dir)
    predict_by_job = {
        explanation.shap_boosted: load_model(spark, tiny_dir, "boosted").leaf_sum,
        explanation.shap_forest: load_model(spark, tiny_dir, "forest").probability,
    }
    for job, predict in predict_by_job.items():
        attributions = job(spark, tiny_dir).toPandas()
        (base_value,) = attributions.base_value.unique()
        totals = base_value + to_attribution_matrix(attributions, inputs).sum(axis=1)
        np.testing.assert_allclose(totals, predict(inputs.to_numpy()), atol=1e-10)


def test_top_features_are_ranked_by_mean_abs_shap_over_all_accounts(spark, tiny_dir):
    attributions = explanation.shap_boosted(spark, tiny_dir).toPandas()
    expected = (
        attributions.shap_value.abs().groupby(attributions.feature).mean().nlargest(15)
    )
    actual = (
        explanation.portfolio_top_features(spark, tiny_dir)
        .toPandas()
        .sort_values("place")
    )
    assert list(actual.feature) == list(expected.index)
    np.testing.assert_allclose(actual.mean_abs_shap, expected)
    assert set(actual.n_accounts) == {attributions.id.nunique()}


def test_shap_values_of_saved_dense_models_match_monte_carlo_estimate(spark, small_dir):
    inputs = load_encoded_accounts(spark, small_dir)
    rows = inputs.to_numpy()
    rng = np.random.default_rng(7)
    attributions = explanation.shap_model_agnostic(spark, small_dir).toPandas()
    for family in ("logistic", "network"):
        model = load_model(spark, small_dir, family)
        family_shap = attributions[attributions.model_family == family]
        risk_scores = model.probability(rows)
        values, (base_value,) = (
            to_attribution_matrix(family_shap, inputs).to_numpy(),
            family_shap.base_value.unique(),
        )
        np.testing.assert_allclose(
            base_value + values.sum(axis=1), risk_scores, atol=1e-9
        )
        assert base_value == pytest.approx(risk_scores.mean(), abs=0.02)
        simulated = []
        for row in rows[:8]:
            feature_ranks = rng.random(rows.shape).argsort(axis=1)
            step_scores = [
                model.probability(np.where(feature_ranks < step, row, rows))
                for step in range(36)
            ]
            simulated.append(
                np.take_along_axis(
                    np.diff(step_scores, axis=0).T, feature_ranks, 1
                ).mean(axis=0)
            )
        assert np.abs(values[:8] - simulated).sum() <= 0.2 * np.abs(simulated).sum()


def test_permutation_importance_matches_full_table_permutation(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(importance, "ACCOUNTS_PER_DECK", 500)
    labels = (
        pd.DataFrame(read_table_rows(small_dir, "accounts"))
        .set_index("id")
        .label.dropna()
    )
    inputs, labels = load_encoded_accounts(spark, small_dir).align(
        labels, "inner", axis=0
    )
    model = load_model(spark, small_dir, "boosted")
    rows = inputs.to_numpy()
    positions_by_source = load_encoder(spark, small_dir).positions_by_source()
    result = explanation.permutation_importance(spark, small_dir).collect()
    assert {row.source_column for row in result} == positions_by_source.keys()
    base_auc = pairwise_auc(labels, model.probability(rows))
    rng = np.random.default_rng(8)
    for row in result:
        permuted = rows.copy()
        positions = positions_by_source[row.source_column]
        aucs = []
        for _ in range(4):
            permuted[:, positions] = rng.permutation(rows[:, positions])
            aucs.append(pairwise_auc(labels, model.probability(permuted)))
        assert row.base_auc == pytest.approx(base_auc)
        assert row.auc_loss == pytest.approx(
            base_auc - np.mean(aucs), abs=1 / math.sqrt(len(rows))
        )


def test_unused_feature_has_zero_importance_and_single_class_has_null_auc(spark):
    encoder = Encoder(tuple(ModelInput(name, name, "num") for name in "abcde"))
    inputs = make_features_df(
        spark, np.random.default_rng(9).normal(size=(60, N_FEATURES))
    )
    two_class_df, single_class_df = (
        importance.compute_permutation_importance(
            inputs.selectExpr("*", label_expr), random_trees(True), encoder
        )
        for label_expr in ("int(id % 2) AS label", "1 AS label")
    )
    assert two_class_df.where("source_column = 'e'").first().auc_loss == 0
    assert {row[1:] for row in single_class_df.collect()} == {(None, None)}
