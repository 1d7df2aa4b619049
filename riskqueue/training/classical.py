"""The six classical techniques of the published baseline, all fitted without class rebalancing."""

import math
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, explode, expr, lit

from riskqueue.functions.draws import SEED
from riskqueue.functions.literals import sql_array, sql_double
from riskqueue.models.dense import DenseNetwork
from riskqueue.operators.neighbors import find_nearest_neighbors
from riskqueue.operators.sampling import EQUAL_WEIGHTS
from riskqueue.operators.scoring import sigmoid, score
from riskqueue.training.blocks import Block, blocks_of
from riskqueue.training.concurrency import side_by_side
from riskqueue.training.dataset import TrainingSet
from riskqueue.training.ensembles import to_mllib_rows
from riskqueue.training.logistic import fit_logistic
from riskqueue.training.network import fit_networks
from riskqueue.training.search import DEFAULT_PARAMS

TREE_DEPTH = 6
TREE_MIN_LEAF_SHARE = 0.01

# Naive Bayes uses equal-width bins within BAYES_RANGE standard deviations, plus one bin per tail.
BAYES_BINS = 10
BAYES_RANGE = 2


def score_classical_models(train: TrainingSet, accounts: DataFrame) -> DataFrame:
    """Score `accounts` (`id`, `label`, `features`), returning one row per account and `technique`."""
    if not all(train.counts):
        raise ValueError(
            "The classical techniques need both defaults and non-defaults to train on"
        )

    def score_technique(technique: str) -> DataFrame:
        scores = _TECHNIQUES[technique](
            train, accounts.select("id", "label", "features")
        )
        return scores.select(
            lit(technique).alias("technique"), "id", "label", "risk_score"
        )

    scores = side_by_side(accounts.sparkSession, score_technique, _TECHNIQUES)
    return reduce(DataFrame.unionByName, scores)


def fit_discriminant(train: TrainingSet) -> DenseNetwork:
    """Fit linear discriminant analysis: two Gaussian classes with a shared covariance matrix."""
    with blocks_of(train) as blocks:
        moments = blocks.total(_compute_moments).reshape(-1, train.width)
    counts = np.array(train.counts)[:, None]
    means = moments[:2] / counts
    covariance = (moments[2:] - means.T @ (counts * means)) / train.counts.total
    # One-hot and derived features are collinear with other features, so the matrix is singular.
    coefficients = np.linalg.pinv(covariance, rcond=1e-10, hermitian=True) @ (
        means[1] - means[0]
    )
    return DenseNetwork.linear(
        coefficients, _prior_log_odds(train) - coefficients @ means.mean(axis=0)
    )


def _prior_log_odds(train: TrainingSet) -> float:
    return math.log(train.counts.defaults / train.counts.non_defaults)


def _compute_moments(block: Block) -> np.ndarray:
    """Return the per-class feature sums, followed by the Gram matrix of the features."""
    return (
        np.column_stack([1 - block.labels, block.labels, block.inputs]).T @ block.inputs
    )


def _score_logistic(train: TrainingSet, accounts: DataFrame) -> DataFrame:
    (model,) = fit_logistic(train, [{**DEFAULT_PARAMS["logistic"], "balanced": False}])
    return score(accounts, model)


def _score_network(train: TrainingSet, accounts: DataFrame) -> DataFrame:
    (model,) = fit_networks(train, [DEFAULT_PARAMS["network"]], rebalance=False)
    return score(accounts, model)


def _score_naive_bayes(train: TrainingSet, accounts: DataFrame) -> DataFrame:
    """Score with naive Bayes on binned features; amounts are too skewed for the Gaussian variant."""
    bin_ids = expr(
        f"transform(features, (value, feature_no) -> feature_no * {BAYES_BINS} "
        f"+ width_bucket(value, -{BAYES_RANGE}, {BAYES_RANGE}, {BAYES_BINS - 2}))"
    )
    bin_counts_df = (
        train.rows.select("label", explode(bin_ids)).groupBy("label", "col").count()
    )
    counts = np.ones((2, train.width * BAYES_BINS))
    for label, bin_id, count in bin_counts_df.collect():
        counts[label, bin_id] += count
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    log_ratios = expr(
        sql_array(map(sql_double, np.log(likelihoods[1] / likelihoods[0])))
    )
    prior = lit(_prior_log_odds(train))
    log_odds = aggregate(
        bin_ids, prior, lambda acc, bin_id: acc + log_ratios[bin_id.cast("int")]
    )
    return accounts.withColumn("risk_score", sigmoid(log_odds))


def _score_decision_tree(train: TrainingSet, accounts: DataFrame) -> DataFrame:
    tree = DecisionTreeRegressor(
        maxDepth=TREE_DEPTH,
        minWeightFractionPerNode=TREE_MIN_LEAF_SHARE,
        predictionCol="risk_score",
        seed=SEED,
    )
    vectors = accounts.withColumn("features", array_to_vector("features"))
    return tree.fit(to_mllib_rows(train, EQUAL_WEIGHTS)).transform(vectors)


_TECHNIQUES = {
    "nearest_neighbor": lambda train, accounts: find_nearest_neighbors(
        accounts, train.rows
    ),
    "logistic": _score_logistic,
    "discriminant": lambda train, accounts: score(accounts, fit_discriminant(train)),
    "naive_bayes": _score_naive_bayes,
    "network": _score_network,
    "tree": _score_decision_tree,
}
