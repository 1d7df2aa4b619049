"""Fit random forests and boosted trees for a list of hyperparameter candidates.

Candidates share a fit where possible: a smaller ensemble is a prefix of a larger one, and a
shallow forest is a truncated deeper one. Forests of unlimited depth are always fitted separately,
and those with `max_samples` are fitted by `sampled_forest`.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskqueue.models.trees import MAX_NODES, TreeEnsemble
from riskqueue.operators.sampling import ClassWeights, weight_by_label
from riskqueue.operators.sizing import choose_partition_count
from riskqueue.training.boosting import BoostingParams, fit_boosted_trees
from riskqueue.training.dataset import TrainingSet
from riskqueue.training.forest import grow_forest
from riskqueue.training.sampled_forest import grow_sampled_forest
from riskqueue.workspace import checkpoint

# MLlib's maximum tree depth, used when `max_depth` is None.
MAX_TREE_DEPTH = 30

TREES_PER_FIT = 50
FOREST_BINS = 32
BOOSTING_BINS = 64

# MLlib's sampling depends on partitioning, so the partition count is independent of cluster size:
# it is as close to PARTITIONS as the (min, max) bounds in PARTITION_ROWS allow.
PARTITIONS = 64
PARTITION_ROWS = (32_768, 250_000)


def fit_forests(
    train: TrainingSet, candidates: Sequence[Mapping]
) -> list[TreeEnsemble]:
    """Fit a class-balanced forest for each candidate's `n_estimators` and `max_depth`.

    Each tree's bootstrap sample is the size of `train`, capped at the candidate's `max_samples`. A
    fully grown tree's node count is proportional to its sample, so `max_samples` bounds its size.
    """
    shapes = [
        (params["n_estimators"], params["max_depth"] or MAX_TREE_DEPTH)
        for params in candidates
    ]
    group_keys = [
        (params["max_depth"] is None, params.get("max_samples"))
        for params in candidates
    ]
    forests = {}
    for group_key in dict.fromkeys(group_keys):
        n_trees, depth = map(
            max,
            zip(*(shape for shape, key in zip(shapes, group_keys) if key == group_key)),
        )
        if max_samples := group_key[1]:
            forests[group_key] = grow_sampled_forest(
                train, n_trees, depth, max_samples, FOREST_BINS, MAX_NODES
            )
        else:
            forests[group_key] = grow_forest(
                train, n_trees, depth, FOREST_BINS, TREES_PER_FIT, MAX_NODES
            )
    return [
        forests[group_key].cut(*shape) for group_key, shape in zip(group_keys, shapes)
    ]


def fit_boosted(
    train: TrainingSet, candidates: Sequence[Mapping]
) -> list[TreeEnsemble]:
    """Fit boosted trees for each candidate's `n_estimators`, `max_depth` and `learning_rate`.

    The models minimize log-loss, with defaults upweighted to balance the classes.
    """
    settings = [(params["max_depth"], params["learning_rate"]) for params in candidates]
    sizes = [params["n_estimators"] for params in candidates]
    for size, (depth, rate) in zip(sizes, settings):
        if size < 1 or not 0 <= depth <= MAX_TREE_DEPTH or not 0 < rate <= 1:
            raise ValueError(
                f"Cannot boost {size} trees of depth {depth} at the rate {rate}"
            )
    max_trees = dict(sorted(zip(settings, sizes)))
    fit_params = [BoostingParams(size, *setting) for setting, size in max_trees.items()]
    ensembles = dict(
        zip(max_trees, fit_boosted_trees(train, fit_params, BOOSTING_BINS))
    )
    return [
        ensembles[setting].cut(size, MAX_TREE_DEPTH)
        for setting, size in zip(settings, sizes)
    ]


def to_mllib_rows(train: TrainingSet, weights: ClassWeights) -> DataFrame:
    """Convert `train` to MLlib input, fixing the row order because MLlib's sampling depends on it."""
    n_partitions = choose_partition_count(
        train.counts.total, PARTITIONS, *PARTITION_ROWS
    )
    sorted_df = train.rows.repartition(n_partitions, "id").sortWithinPartitions("id")
    return checkpoint(
        sorted_df.select(
            col("label").cast("double"),
            array_to_vector("features").alias("features"),
            weight_by_label(weights).alias("weight"),
        )
    )
