"""Train gradient-boosted trees with MLlib's log-loss update, sharing data passes across all fits.

Each pass adds one level to the current tree of every fit. Tasks aggregate residuals by node,
feature and bin, but only for the smaller child of each split: the sibling's histogram is derived
by subtraction from the parent's. The sums are integers, so the trees do not depend on partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Row, SparkSession

from riskqueue.models.dense import sigmoid
from riskqueue.models.trees import LEAF, Nodes, TreeEnsemble
from riskqueue.operators.sizing import choose_partition_count
from riskqueue.sources.folders import delete_temp_folder
from riskqueue.training.binning import (
    FeatureBundles,
    build_binned_blocks,
    compute_bin_edges,
    unpack_block,
)
from riskqueue.training.blocks import FAN_IN
from riskqueue.training.dataset import TrainingSet

BLOCK_ROWS = 32_768
BLOCKS_PER_TASK = 32

# Completed trees are sent to the executors on each pass until added to the cached log-odds.
PASSES_PER_UPDATE = 20
UPDATES_PER_CHECKPOINT = 10

# A single int64 packs both the count and the residual sum of up to _MAX_ROWS accounts.
_MAX_ROWS = (1 << 16) - 1
_RESIDUAL_SCALE = 1 << 30
_COUNT_SHIFT = 46
_EPSILON = 1e-12

# Split conditions by internal node ID: `FeatureBundles.test` for the last bin of the left child.
type Tests = Mapping[int, tuple[int, int, int]]


class BoostingParams(NamedTuple):
    """Hyperparameters for one fit."""

    n_trees: int
    depth: int
    rate: float


class _Block(NamedTuple):
    """A block of accounts, with a row of `codes` per feature bundle and of `log_odds` per fit."""

    codes: np.ndarray
    labels: np.ndarray
    log_odds: Sequence[np.ndarray]


class _HistogramRequest(NamedTuple):
    """A fit's `recent` trees (splits and leaves), current tree's splits, and nodes to aggregate."""

    recent: Sequence[tuple[Tests, Mapping[int, float]]]
    tests: Tests
    nodes: Sequence[int]


class _BoostingState:
    """Training state of one fit. Each histogram holds both class counts and the residual sum."""

    def __init__(
        self, params: BoostingParams, bin_edges: np.ndarray, class_weights: np.ndarray
    ):
        self.setting = params
        self.cuts = bin_edges
        self.class_weights = class_weights
        self.n_grown, self.nodes, self.recent = 0, [], []
        self.tests, self.leaves, self.parents = {}, {}, {}
        self.bundles = FeatureBundles(bin_edges)
        self.asked = [1]

    def question(self) -> _HistogramRequest:
        """Return a snapshot of the state needed to compute the next pass's histograms."""
        return _HistogramRequest(
            tuple(self.recent), dict(self.tests), tuple(self.asked)
        )

    def advance(self, histograms: Iterator[np.ndarray]) -> None:
        """Consume the requested nodes' histograms, then split those nodes and their siblings."""
        level = dict(zip(self.asked, histograms))
        level |= {
            node_id ^ 1: self.parents[node_id // 2] - hist
            for node_id, hist in level.items()
            if node_id > 1
        }
        self.parents, self.asked = level, []
        for node_id, histogram in level.items():
            self._split(node_id, histogram)
        if level and not self.asked:
            self.recent.append((self.tests, self.leaves))
            self.n_grown, self.tests, self.leaves = self.n_grown + 1, {}, {}
            self.asked = [1] if self.n_grown < self.setting.n_trees else []

    def _split(self, node_id: int, histogram: np.ndarray) -> None:
        left = histogram.cumsum(axis=2).reshape(3, -1)
        *counts, residuals = np.stack([left, left[:, -1:] - left], axis=1)
        covers = counts[0] * self.class_weights[0] + counts[1] * self.class_weights[1]
        residuals = residuals * (self.class_weights.max() / _RESIDUAL_SCALE)
        means = residuals / np.where(covers > 0, covers, np.inf)
        best = (covers[0] * covers[1] * (means[0] - means[1]) ** 2).argmax()
        covers, means = covers[:, best], means[:, best]
        if not (
            self.setting.depth and covers.all() and abs(means[0] - means[1]) > _EPSILON
        ):
            self._add_leaf(node_id, means @ covers / covers.sum(), covers.sum())
            return
        split = divmod(int(best), self.cuts.shape[1])
        self.tests[node_id] = self.bundles.test(*split)
        self.nodes.append(
            (self.n_grown, node_id, split[0], self.cuts[split], 0.0, covers.sum())
        )
        if node_id.bit_length() < self.setting.depth:
            self.asked.append(2 * node_id + int(sum(counts)[:, best].argmin()))
        else:
            for side in range(2):
                self._add_leaf(2 * node_id + side, means[side], covers[side])

    def _add_leaf(self, node_id: int, mean_residual: float, cover: float) -> None:
        # MLlib fits half the log-odds: first to labels of -1 and 1, then to 4x the residuals.
        self.leaves[node_id] = value = mean_residual * (
            8 * self.setting.rate if self.n_grown else 4
        )
        self.nodes.append((self.n_grown, node_id, LEAF, 0.0, value, cover))


def fit_boosted_trees(
    train: TrainingSet, settings: Sequence[BoostingParams], n_bins: int
) -> list[TreeEnsemble]:
    """Fit one ensemble per setting on all of `train`, upweighting defaults to balance classes."""
    spark = train.rows.sparkSession
    weights = train.counts.boosting_weights()
    bin_edges = compute_bin_edges(train, weights, n_bins)
    class_weights = np.array(weights, float)
    bundles = FeatureBundles(bin_edges)
    states = [_BoostingState(params, bin_edges, class_weights) for params in settings]
    packed_df, n_blocks = build_binned_blocks(train, bin_edges, BLOCK_ROWS)
    n_partitions = choose_partition_count(
        n_blocks, spark.sparkContext.defaultParallelism, 1, BLOCKS_PER_TASK
    )
    init_blocks = partial(_init_blocks, bundles, len(states))
    blocks = _CachedBlocks(
        spark, packed_df.coalesce(n_partitions).rdd.flatMap(init_blocks)
    )
    try:
        n_passes = 0
        while any(state.asked for state in states):
            if (n_passes := n_passes + 1) % PASSES_PER_UPDATE == 0:
                blocks.update([state.question() for state in states])
                for state in states:
                    state.recent = []
            bundle_histograms = blocks.total(
                [state.question() for state in states], class_weights, bundles.shape
            )
            histogram_iter = iter(bundles.by_input(bundle_histograms))
            for state in states:
                state.advance(histogram_iter)
    finally:
        blocks.release()
    return [
        TreeEnsemble.of(Nodes(*map(np.array, zip(*state.nodes))), boosted=True)
        for state in states
    ]


class _CachedBlocks:
    """A persisted RDD of blocks with their latest log-odds, checkpointed to truncate lineage."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self.spark = spark
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.n_updates, self.folder = 0, None

    def total(
        self,
        questions: Sequence[_HistogramRequest],
        class_weights: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Sum each requested node's histogram over all accounts; `shape` is (bundles, codes)."""
        depth = 1 if self.blocks.getNumPartitions() <= FAN_IN else 2
        compute_histograms = partial(
            _compute_histograms, questions, class_weights, shape
        )
        return self.blocks.map(compute_histograms).treeReduce(add, depth)

    def update(self, questions: Sequence[_HistogramRequest]) -> None:
        """Add the recent trees' predictions to the cached log-odds."""
        previous_rdd, self.n_updates = self.blocks, self.n_updates + 1
        self.blocks = previous_rdd.map(partial(_update_log_odds, questions))
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if self.n_updates % UPDATES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
        self.blocks.count()
        previous_rdd.unpersist()
        if self.blocks.isCheckpointed():
            self._drop_checkpoint()
            self.folder = self.blocks.getCheckpointFile()

    def release(self) -> None:
        """Unpersist the blocks and delete the last checkpoint."""
        self.blocks.unpersist()
        self._drop_checkpoint()

    def _drop_checkpoint(self) -> None:
        if self.folder:
            delete_temp_folder(self.spark, self.folder)


def _init_blocks(bundles: FeatureBundles, n_fits: int, packed: Row) -> Iterator[_Block]:
    bins, labels = unpack_block(packed.bins, packed.labels)
    for rows in (
        slice(start, start + _MAX_ROWS) for start in range(0, len(labels), _MAX_ROWS)
    ):
        yield _Block(
            bundles.codes(bins[rows]),
            labels[rows],
            np.zeros((n_fits, len(labels[rows]))),
        )


def _update_log_odds(questions: Sequence[_HistogramRequest], block: _Block) -> _Block:
    updated_log_odds = []
    for request, log_odds in zip(questions, block.log_odds, strict=True):
        for splits, leaves in request.recent:
            log_odds = log_odds + np.array([*leaves.values()]).take(
                _assign_nodes(block.codes, splits, leaves)
            )
        updated_log_odds.append(log_odds)
    return block._replace(log_odds=updated_log_odds)


def _assign_nodes(codes: np.ndarray, splits: Tests, nodes: Iterable[int]) -> np.ndarray:
    """Return the index in `nodes` of each account's node, or the node count if it is not listed."""
    index_by_node = {node_id: index for index, node_id in enumerate(nodes)}
    index_type = np.min_scalar_type(len(index_by_node)).type

    def traverse(node_id: int) -> np.ndarray:
        if node_id not in splits:
            return index_type(index_by_node.get(node_id, len(index_by_node)))
        bundle_index, mask, threshold = splits[node_id]
        left = traverse(2 * node_id)
        right = traverse(2 * node_id + 1)
        return left ^ (left ^ right) * ((codes[bundle_index] & mask) > threshold).view(
            np.uint8
        )

    return np.broadcast_to(traverse(1), codes.shape[1])


def _compute_histograms(
    questions: Sequence[_HistogramRequest],
    class_weights: np.ndarray,
    shape: tuple[int, int],
    block: _Block,
) -> np.ndarray:
    scaled_weights, (n_bundles, n_codes) = (
        class_weights / class_weights.max() * _RESIDUAL_SCALE,
        shape,
    )
    fit_histograms = []
    for request, log_odds in zip(questions, block.log_odds, strict=True):
        if not request.nodes:
            continue
        fit_block = block._replace(log_odds=[log_odds])
        node_indices = _assign_nodes(block.codes, request.tests, request.nodes)
        if request.tests:
            rows = np.flatnonzero(node_indices < len(request.nodes))
            codes = fit_block.codes.take(rows, axis=1)
            node_indices = node_indices.take(rows)
            fit_block = _Block(
                codes, fit_block.labels.take(rows), [log_odds.take(rows)]
            )
        residuals = np.abs(
            fit_block.labels - sigmoid(*_update_log_odds([request], fit_block).log_odds)
        )
        packed_stats = np.rint(
            residuals * scaled_weights.take(fit_block.labels)
        ).astype(np.int64) + (1 << _COUNT_SHIFT)
        offsets = (2 * node_indices.astype(np.intp) + fit_block.labels) * n_codes
        sums = np.zeros((n_bundles, len(request.nodes) * 2 * n_codes), np.int64)
        for bundle_sums, codes in zip(sums, fit_block.codes):
            np.add.at(bundle_sums, offsets + codes, packed_stats)
        fit_histograms.append(
            sums.reshape(n_bundles, -1, 2, n_codes).transpose(2, 1, 0, 3)
        )
    sums = np.concatenate(fit_histograms, axis=1)
    counts = sums >> _COUNT_SHIFT
    residuals = sums & ((1 << _COUNT_SHIFT) - 1)
    return np.stack([*counts, residuals[1] - residuals[0]], axis=1)
