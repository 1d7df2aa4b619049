"""Feature importance for tree models, computed on labelled accounts with a `features` column."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskqueue.functions.draws import SEED
from riskqueue.models.encoder import Encoder
from riskqueue.models.trees import TreeEnsemble
from riskqueue.operators.batches import broadcast_model, to_matrix
from riskqueue.operators.evaluation import evaluate_scores
from riskqueue.operators.ordering import sum_preceding
from riskqueue.operators.sampling import sample_fixed_size, group_randomly
from riskqueue.operators.scoring import margin
from riskqueue.operators.sizing import create_local_df
from riskqueue.workspace import checkpoint

N_PERMUTATIONS = 3
ACCOUNTS_PER_DECK = 4096
N_SCORE_BOUNDARIES = 2048

_SCORE_DECIMALS = 10


def compute_impurity_importance(
    encoded_df: DataFrame, model: TreeEnsemble, encoder: Encoder
) -> DataFrame:
    """Return each feature's number of split nodes and their total decrease in Gini impurity.

    Each task pre-aggregates the account and default counts for the left and right branch of
    every node, so only one row per node and task is shuffled.
    """
    spark = encoded_df.sparkSession
    model_bc = broadcast_model(spark, model)
    count_cols = ("n_left", "defaults_left", "n_right", "defaults_right")
    branch_counts_df = encoded_df.select("label", "features").mapInArrow(
        lambda batches: _count_branches(model_bc.value, batches),
        f"node bigint, feature_no bigint, {', '.join(f'{name} double' for name in count_cols)}",
    )
    gain_sql = """2 * n_left * n_right / (n_left + n_right)
        * pow(defaults_left / n_left - defaults_right / n_right, 2)"""
    gains_df = (
        branch_counts_df.groupBy("node", "feature_no")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("n_left > 0 AND n_right > 0")
        .groupBy("feature_no")
        .agg(expr(f"sum({gain_sql}) AS gain"))
    )
    n_nodes = np.bincount(
        model.nodes.feature_no[~model.is_leaf], minlength=encoder.width
    )
    features_df = create_local_df(
        spark,
        zip(range(encoder.width), encoder.feature_names, n_nodes),
        "feature_no bigint, feature string, n_nodes bigint",
    )
    return (
        features_df.join(gains_df, "feature_no", "left")
        .fillna({"gain": 0.0})
        .select("feature", "n_nodes", "gain")
        .withColumn(
            "importance", expr("coalesce(try_divide(gain, sum(gain) OVER ()), 0)")
        )
    )


def compute_permutation_importance(
    encoded_df: DataFrame, model: TreeEnsemble, encoder: Encoder, seed: int = SEED
) -> DataFrame:
    """Return the exact `base_auc` and the `auc_loss` from permuting each source column.

    Accounts are split into random, randomly ordered groups (decks). Each account takes the value
    of a preceding account in its group, which is a uniformly random donor, so one Spark shuffle
    covers all columns. Every group builds a score histogram over the same few thousand quantile
    boundaries, and the merged histograms give the AUC over all pairs in the full table.
    """
    spark = encoded_df.sparkSession
    margin_col = margin(spark, model).alias("risk_score")
    scores_df = checkpoint(encoded_df.select("id", "label", margin_col))
    baseline = evaluate_scores(scores_df).first()
    source_positions = encoder.positions_by_source()
    n_groups = math.ceil(max(baseline.n_accounts, 1) / ACCOUNTS_PER_DECK)
    model_bc = broadcast_model(spark, model)
    positions = list(source_positions.values())
    bin_edges = (
        sample_fixed_size(scores_df, N_SCORE_BOUNDARIES)
        .toArrow()["risk_score"]
        .to_numpy()
    )
    bin_edges = np.unique(bin_edges.round(_SCORE_DECIMALS))
    histogram_df = (
        group_randomly(encoded_df.select("id", "label", "features"), n_groups, seed)
        .applyInArrow(
            lambda deck: _count_permuted_scores(
                model_bc.value, [*positions, []], bin_edges, deck
            ),
            "source_no bigint, cell bigint, non_defaults double, defaults double",
        )
        .groupBy("source_no", "cell")
        .agg(*(F.sum(name).alias(name) for name in ("non_defaults", "defaults")))
    )
    concordant_pairs_sql = "sum(defaults * (lower + non_defaults / 2))"
    aucs = dict(
        histogram_df.withColumn(
            "lower", sum_preceding("non_defaults", ["cell"], ["source_no"])
        )
        .groupBy("source_no")
        .agg(
            expr(
                f"try_divide({concordant_pairs_sql}, sum(defaults) * sum(non_defaults))"
            )
        )
        .collect()
    )
    # The last entry is an unpermuted control, so the binning error cancels out of each loss.
    losses = [
        (
            source,
            baseline.auc,
            None if baseline.auc is None else aucs[len(source_positions)] - aucs[i],
        )
        for i, source in enumerate(source_positions)
    ]
    return create_local_df(
        spark, losses, "source_column string, base_auc double, auc_loss double"
    )


def _count_branches(
    model: TreeEnsemble, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_nodes = len(model.is_leaf)
    node_counts = np.zeros((n_nodes, 2))
    for batch in batches:
        features = to_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        for leaves in model.leaves(features):
            bins = 2 * leaves + labels
            node_counts += np.bincount(bins.ravel(), minlength=2 * n_nodes).reshape(
                n_nodes, 2
            )
    split_nodes = np.flatnonzero(~model.is_leaf)
    _, depths = np.frexp(model.nodes.node_no[split_nodes])
    for depth in np.unique(depths)[::-1]:
        level = split_nodes[depths == depth]
        node_counts[level] = (
            node_counts[model.left[level]] + node_counts[model.left[level] + 1]
        )
    left = node_counts[model.left[split_nodes]]
    right = node_counts[model.left[split_nodes] + 1]
    yield pa.record_batch(
        {
            "node": split_nodes,
            "feature_no": model.nodes.feature_no[split_nodes].astype(np.int64),
            "n_left": left.sum(axis=1),
            "defaults_left": left[:, 1],
            "n_right": right.sum(axis=1),
            "defaults_right": right[:, 1],
        }
    )


def _count_permuted_scores(
    model: TreeEnsemble,
    source_positions: list[list[int]],
    bin_edges: np.ndarray,
    deck: pa.Table,
) -> pa.Table:
    """Count labels at and between the bin edges per permuted column, rescoring only its trees."""
    deck = deck.sort_by("place")
    features = to_matrix(deck["features"])
    labels = deck["label"].to_numpy()
    total = model.leaf_sum(features)
    counts = np.zeros((len(source_positions), 2 * len(bin_edges) + 1, 2))
    for histogram, positions in zip(counts, source_positions):
        affected_trees = model.nodes.tree_no[np.isin(model.nodes.feature_no, positions)]
        roots = model.roots[np.isin(model.nodes.tree_no[model.roots], affected_trees)]
        base_sum = model.leaf_sum(features, roots)
        permuted = features.copy()
        for shift in range(1, N_PERMUTATIONS + 1):
            permuted[:, positions] = np.roll(features[:, positions], shift, axis=0)
            scores = (total + (model.leaf_sum(permuted, roots) - base_sum)).round(
                _SCORE_DECIMALS
            )
            bins = bin_edges.searchsorted(scores, "left") + bin_edges.searchsorted(
                scores, "right"
            )
            np.add.at(histogram, (bins, labels), 1)
    source_indices, bins = np.nonzero(counts.any(axis=2))
    columns = ["source_no", "cell", "non_defaults", "defaults"]
    return pa.table([source_indices, bins, *counts[source_indices, bins].T], columns)
