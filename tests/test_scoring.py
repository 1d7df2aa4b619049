"""Tests that scoring with multiple tree models at once matches scoring with each separately."""

import numpy as np
import pytest

from riskqueue.models.trees import LEAF, Nodes, TreeEnsemble
from riskqueue.operators import scoring
from riskqueue.operators.sizing import create_local_df

N_FEATURES = 6


def make_unbalanced_trees(boosted: bool, seed: int) -> TreeEnsemble:
    """Build an ensemble of six trees of depth 30 in which every right child is a leaf."""
    rng, nodes = np.random.default_rng(seed), []
    for tree_no in range(6):
        for depth in range(30):
            split = rng.integers(N_FEATURES), 3 - depth / 10
            nodes.append((tree_no, 2**depth, *split, rng.random(), 1.0))
            nodes.append((tree_no, 2 ** (depth + 1) + 1, LEAF, 0.0, rng.random(), 1.0))
        nodes.append((tree_no, 2**30, LEAF, 0.0, rng.random(), 1.0))
    return TreeEnsemble.of(Nodes(*map(np.array, zip(*nodes))), boosted)


@pytest.mark.parametrize("boosted", [True, False])
def test_shared_trees_are_broadcast_once_and_scores_match(spark, monkeypatch, boosted):
    full_model = make_unbalanced_trees(boosted, 0)
    other_model = make_unbalanced_trees(boosted, 1)
    models = dict(
        enumerate(
            [
                full_model.cut(2, 30),
                full_model,
                full_model.cut(5, 30),
                other_model.cut(2, 30),
            ]
        )
    )
    vectors = (
        [None] * 20
        + np.random.default_rng(2).normal(size=(40, N_FEATURES)).tolist()
        + [None]
    )
    encoded_df = create_local_df(
        spark, enumerate(vectors), "id bigint, features array<double>"
    )
    expected = {
        (row.id, model_no, row.risk_score)
        for model_no, model in models.items()
        for row in scoring.score(encoded_df, model).collect()
    }
    original_broadcast = scoring.broadcast_model
    broadcast_models = []
    monkeypatch.setattr(
        scoring,
        "broadcast_model",
        lambda _, model: broadcast_models.append(model)
        or original_broadcast(spark, model),
    )
    actual = scoring.score_with_models(encoded_df, models, "model_no").collect()
    assert len(actual) == len(expected) and set(actual) == expected
    assert [len(model.roots) for model in broadcast_models] == [6, 2]


def test_leaf_sum_matches_row_by_row_traversal_of_unbalanced_trees():
    model = make_unbalanced_trees(True, 0)
    inputs = np.random.default_rng(3).normal(size=(300, N_FEATURES))
    nodes = {node[:2]: Nodes(*node) for node in zip(*model.nodes)}
    expected = np.zeros(len(inputs))
    for row_no, tree_no in np.ndindex(len(inputs), len(model.roots)):
        node = nodes[tree_no, 1]
        while node.feature_no != LEAF:
            goes_right = inputs[row_no, node.feature_no] > node.threshold
            node = nodes[tree_no, 2 * node.node_no + goes_right]
        expected[row_no] += node.leaf_value
    np.testing.assert_array_equal(model.leaf_sum(inputs), expected)
