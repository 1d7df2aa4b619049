"""Random forests in which each tree is fitted on a bounded bootstrap sample of the training set.

These trees need no further passes over the table. Spark samples the accounts for each tree and
groups them by tree, so no group exceeds the sample size. MLlib would instead shuffle a histogram
for each of the millions of tiny nodes in a deep forest.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, explode, lit, pmod, sequence

from riskqueue.functions.draws import random_hash
from riskqueue.models.trees import LEAF, Nodes, TreeEnsemble
from riskqueue.operators.batches import distribute_package, to_matrix
from riskqueue.operators.lookups import MAX_BROADCAST_ROWS
from riskqueue.operators.ordering import with_rank
from riskqueue.operators.sizing import collect_bounded
from riskqueue.sources.model_store import parse_tree_nodes
from riskqueue.training.dataset import TrainingSet
from riskqueue.workspace import checkpoint

TREES_PER_TASK = 8

_NODES_DDL = "tree_no int, node_no bigint, feature_no int, threshold double, leaf_value double, cover double"
_EPSILON = 1e-12


def grow_sampled_forest(
    train: TrainingSet,
    n_trees: int,
    max_depth: int,
    max_samples: int,
    n_bins: int,
    max_nodes: int,
) -> TreeEnsemble:
    """Fit class-balanced trees, each on a bootstrap sample of at most `max_samples` accounts."""
    distribute_package(train.rows.sparkSession)
    class_weights = np.array(train.counts.balanced_weights())
    seed = train.seed

    def fit_tree(sample: pa.Table) -> pa.Table:
        sample, tree_no = sample.sort_by("pick"), sample["tree_no"][0].as_py()
        labels, (bins, bin_edges) = sample["label"].to_numpy(), _bin_features(
            sample["features"], n_bins
        )
        weights = sample["copies"].to_numpy() * class_weights[labels]
        nodes = _grow_tree(
            bins,
            bin_edges,
            labels,
            weights,
            max_depth,
            np.random.default_rng([seed, tree_no]),
        )
        return pa.table(
            [np.full(len(nodes[0]), tree_no, np.int32), *nodes], Nodes._fields
        )

    samples_df = _draw_bootstrap_samples(
        train, n_trees, min(max_samples, train.counts.total)
    )
    nodes_df = checkpoint(
        samples_df.groupBy("tree_no").applyInArrow(fit_tree, _NODES_DDL)
    )
    nodes = collect_bounded(nodes_df, max_nodes, "tree nodes; lower max_samples")
    return TreeEnsemble.of(parse_tree_nodes(nodes), boosted=False)


def _draw_bootstrap_samples(
    train: TrainingSet, n_trees: int, sample_size: int
) -> DataFrame:
    """Sample `sample_size` accounts per `tree_no` with replacement, counting draws in `copies`."""
    n_tasks = math.ceil(n_trees / TREES_PER_TASK)
    trees_df = train.rows.sparkSession.range(n_trees).selectExpr("int(id) AS tree_no")
    sampled_rank = (
        pmod(
            random_hash("bootstrap", "tree_no", "draw_no", seed=train.seed),
            train.counts.total,
        )
        + 1
    )
    draw_counts_df = (
        trees_df.repartitionById(n_tasks, "tree_no")
        .withColumn("draw_no", explode(sequence(lit(1), lit(sample_size))))
        .groupBy("tree_no", sampled_rank.alias("pick"))
        .agg(count("*").alias("copies"))
    )
    accounts_df = with_rank(train.rows, ["id"], "pick").select(
        "pick", "label", "features"
    )
    if train.counts.total <= MAX_BROADCAST_ROWS:
        return draw_counts_df.join(broadcast(accounts_df), "pick")
    return draw_counts_df.join(accounts_df.hint("merge"), "pick").repartitionById(
        n_tasks, "tree_no"
    )


def _bin_features(
    features: pa.ChunkedArray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index of each value and the inclusive upper bin edges of each feature."""
    columns = to_matrix(features).T
    bin_edges = np.full((len(columns), n_bins), np.inf)
    for feature_edges, column in zip(bin_edges, columns):
        values = np.unique(column)
        if len(values) > n_bins:
            values = np.quantile(
                column, np.arange(1, n_bins + 1) / n_bins, method="lower"
            )
        feature_edges[: len(values) - 1] = values[:-1]
    return (
        np.transpose([*map(np.searchsorted, bin_edges, columns)]).astype(
            np.int16, order="C"
        ),
        bin_edges,
    )


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Grow a tree level by level, using each node's best Gini split on a random feature subset."""
    (n_features, n_bins), levels = bin_edges.shape, []
    subset_size = math.ceil(math.sqrt(n_features))
    node_nos, row_idx, node_idx = (
        np.ones(1, np.int64),
        np.arange(len(bins)),
        np.zeros(len(bins), int),
    )
    while n_nodes := len(node_nos):
        feature_subsets = rng.random((n_nodes, n_features)).argsort(axis=1)[
            :, :subset_size
        ]
        histogram_idx = (
            node_idx[:, None] * subset_size + np.arange(subset_size)
        ) * n_bins
        histogram_idx += bins[row_idx[:, None], feature_subsets[node_idx]]
        left_weight, left_defaults = (
            np.bincount(
                histogram_idx.ravel(),
                np.repeat(row_weights, subset_size),
                n_nodes * subset_size * n_bins,
            )
            .reshape(n_nodes, subset_size, n_bins)
            .cumsum(axis=2)
            for row_weights in (weights[row_idx], weights[row_idx] * labels[row_idx])
        )
        cover = left_weight[:, :, -1:]
        default_rate = left_defaults[:, :, -1:] / cover
        weight_product = left_weight * (cover - left_weight)
        gains = (left_defaults - default_rate * left_weight) ** 2 / np.where(
            weight_product > 0, weight_product, np.inf
        )
        subset_idx, split_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), n_bins
        )
        feature_no = feature_subsets[np.arange(n_nodes), subset_idx]
        should_split = (gains.max(axis=(1, 2)) > _EPSILON) & (len(levels) < max_depth)
        split_features = np.where(should_split, feature_no, LEAF).astype(np.int32)
        thresholds = np.where(should_split, bin_edges[feature_no, split_bin], 0.0)
        levels.append(
            (
                node_nos,
                split_features,
                thresholds,
                default_rate[:, 0, 0],
                cover[:, 0, 0].copy(),
            )
        )

        row_idx, node_idx = (
            row_idx[should_split[node_idx]],
            node_idx[should_split[node_idx]],
        )
        goes_right = bins[row_idx, feature_no[node_idx]] > split_bin[node_idx]
        node_idx = 2 * (np.cumsum(should_split) - 1)[node_idx] + goes_right
        node_nos = (2 * node_nos[should_split, None] + np.arange(2)).ravel()
    return [*map(np.concatenate, zip(*levels))]
