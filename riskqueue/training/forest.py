"""Random forests on the full training set, grown level-wise with one pass per level for all trees.

Tasks count the sampled accounts in their blocks by node, feature, bin and class. The histograms
are shuffled by tree and merged to find the best splits. Each pass regenerates bootstrap samples
from the seed and routes accounts from the root, so no state is stored per account and tree. Counts
are integers, so the forest is deterministic regardless of partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql.functions import col, explode, lit

from riskqueue.models.trees import LEAF, Nodes, TreeEnsemble
from riskqueue.training.binning import (
    build_binned_blocks,
    compute_bin_edges,
    unpack_block,
)
from riskqueue.training.dataset import TrainingSet
from riskqueue.workspace import cached

BLOCK_ROWS = 32_768
BLOCKS_PER_TASK = 16

_EPSILON = 1e-12
_SPLITS_DDL = (
    "tree_no int, feature_no array<int>, last_bin array<int>, sides array<double>"
)

type Batches = Iterator[pa.RecordBatch]


class _TreeLevel(NamedTuple):
    """The splits of one level's open nodes, and each child's index among the next open nodes.

    A trailing sentinel index represents all finished nodes and maps to the next level's sentinel.
    """

    feature_no: np.ndarray
    last_bin: np.ndarray
    onward: np.ndarray


@dataclass(frozen=True)
class _ForestState:
    """The levels grown so far for each tree that still has open nodes."""

    trees: dict[int, list[_TreeLevel]]
    width: int
    n_bins: int
    class_weights: np.ndarray
    seed: int

    def tried(self, tree_no: int) -> np.ndarray:
        """Return the random subset of candidate features for each open node of a tree."""
        levels = self.trees[tree_no]
        sort_keys = np.random.default_rng([self.seed, 0, tree_no, len(levels)]).random(
            (levels[-1].onward[-1] if levels else 1, self.width)
        )
        return sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(self.width))]

    def histogram(self, tree_no: int, blocks: Sequence[dict]) -> np.ndarray:
        """Count a tree's bootstrap sample by candidate feature, open node, class and bin."""
        feature_subsets = self.tried(tree_no)
        size = len(feature_subsets) * self.n_bins * 2
        padded_features = np.pad(feature_subsets, [(0, 1), (0, 0)]).T.copy()
        counts = np.zeros((len(padded_features), size))
        for block in blocks:
            bins, labels = unpack_block(block["bins"], block["labels"])
            rng = np.random.default_rng([self.seed, 1, tree_no, block["number"]])
            sample_counts = _poisson_lookup_table().take(
                rng.integers(1 << 16, size=len(labels), dtype=np.uint16)
            )
            rows = np.flatnonzero(sample_counts > 0)
            row_offsets = rows * self.width
            node_indices = np.zeros(len(rows), np.intp)
            for feature_no, last_bin, child_indices in self.trees[tree_no]:
                goes_right = bins.take(
                    row_offsets + feature_no.take(node_indices)
                ) > last_bin.take(node_indices)
                node_indices = child_indices.take(2 * node_indices + goes_right)
            sample_counts = sample_counts.take(rows).astype(float)
            bin_offsets = (2 * node_indices + labels.take(rows)) * self.n_bins
            for feature_counts, feature_by_node in zip(counts, padded_features):
                feature_bins = bins.take(
                    row_offsets + feature_by_node.take(node_indices)
                )
                feature_counts += np.bincount(
                    bin_offsets + feature_bins, sample_counts, size
                )[:size]
        return counts


def grow_forest(
    train: TrainingSet,
    n_trees: int,
    depth: int,
    n_bins: int,
    trees_per_task: int,
    max_nodes: int,
) -> TreeEnsemble:
    """Grow class-balanced Gini trees, each on a Poisson bootstrap sample of all of `train`."""
    sc = train.rows.sparkSession.sparkContext
    weights = train.counts.balanced_weights()
    bin_edges = compute_bin_edges(train, weights, n_bins)
    blocks, n_blocks = build_binned_blocks(train, bin_edges, BLOCK_ROWS)
    n_groups = math.ceil(n_blocks / BLOCKS_PER_TASK)
    n_shares = math.ceil(n_trees / trees_per_task)
    tasks_df = blocks.withColumn(
        "share", explode(lit(list(range(n_shares))))
    ).repartitionById(
        n_groups * n_shares, col("number") % n_groups * n_shares + col("share")
    )
    trees, node_chunks = {tree_no: [] for tree_no in range(n_trees)}, []
    open_nodes = {tree_no: np.ones(1, np.int64) for tree_no in trees}
    with cached(tasks_df):
        for _ in range(depth):
            state_bc = sc.broadcast(
                _ForestState(trees, train.width, n_bins, np.array(weights), train.seed)
            )
            splits_df = (
                tasks_df.mapInArrow(
                    partial(_compute_histograms, state_bc, n_shares),
                    "tree_no long, counts binary",
                )
                .repartitionById(
                    min(n_trees, n_groups * n_shares), col("tree_no").cast("int")
                )
                .sortWithinPartitions("tree_no")
                .mapInArrow(partial(_find_best_splits, state_bc), _SPLITS_DDL)
            )
            best_splits = splits_df.toArrow()
            state_bc.destroy()
            for tree_no, *columns in zip(
                best_splits["tree_no"].to_pylist(), *best_splits.columns[1:]
            ):
                arrays = (column.values.to_numpy() for column in columns)
                nodes, level, open_nodes[tree_no] = _split(
                    open_nodes[tree_no], bin_edges, *arrays
                )
                trees[tree_no].append(level)
                nodes = nodes._replace(tree_no=nodes.tree_no + tree_no)
                if len(trees[tree_no]) < depth:
                    nodes = nodes.take(~np.isin(nodes.node_no, open_nodes[tree_no]))
                node_chunks.append(nodes)
            if sum(len(chunk.node_no) for chunk in node_chunks) > max_nodes:
                raise ValueError(
                    f"Expected at most {max_nodes} tree nodes; lower max_depth"
                )
            if not (
                trees := {
                    no: levels for no, levels in trees.items() if len(open_nodes[no])
                }
            ):
                break
    return TreeEnsemble.of(
        Nodes(*map(np.concatenate, zip(*node_chunks))), boosted=False
    )


@cache
def _poisson_lookup_table() -> np.ndarray:
    """Return an inverse-CDF table mapping uniform 16-bit integers to Poisson(1) counts."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _compute_histograms(growth: Broadcast, n_shares: int, batches: Batches) -> Batches:
    blocks = [block for batch in batches for block in batch.to_pylist()]
    for tree_no in growth.value.trees:
        if tree_blocks := [
            block for block in blocks if block["share"] == tree_no % n_shares
        ]:
            counts = growth.value.histogram(tree_no, tree_blocks)
            downcast_counts = counts.astype(np.min_scalar_type(int(counts.max())))
            yield pa.record_batch(
                {"tree_no": [tree_no], "counts": [downcast_counts.tobytes()]}
            )


def _find_best_splits(shared: Broadcast, batches: Batches) -> Batches:
    """Yield each open node's best split (or `LEAF`) and the weighted class counts of its children."""
    state = shared.value
    rows = (
        row
        for batch in batches
        for row in zip(batch["tree_no"].to_pylist(), batch["counts"])
    )
    for tree_no, tree_rows in groupby(rows, itemgetter(0)):
        feature_subsets = state.tried(tree_no)
        counts = np.zeros(feature_subsets.size * 2 * state.n_bins)
        for _, partial_hist in tree_rows:
            counts += np.frombuffer(
                partial_hist.as_buffer(),
                f"u{len(partial_hist.as_buffer()) // len(counts)}",
            )
        counts = (
            counts.reshape(*feature_subsets.T.shape, 2, -1)
            .transpose(2, 1, 0, 3)
            .cumsum(axis=3)
        )
        left = (
            counts.reshape(2, len(feature_subsets), -1)
            * state.class_weights[:, None, None]
        )
        right = left[:, :, -1:] - left
        cover_products = left.sum(axis=0) * right.sum(axis=0)
        gains = (left[0] * right[1] - left[1] * right[0]) ** 2 / np.where(
            cover_products > 0, cover_products, np.inf
        )
        nodes = np.arange(len(feature_subsets))
        best = gains.argmax(axis=1)
        has_gain = gains[nodes, best] > _EPSILON * left[:, :, -1].sum(axis=0) ** 2
        subset_index, last_bin = np.divmod(best, state.n_bins)
        yield pa.record_batch(
            {
                "tree_no": np.array([tree_no], np.int32),
                "feature_no": [
                    np.where(
                        has_gain, feature_subsets[nodes, subset_index], LEAF
                    ).astype(np.int32)
                ],
                "last_bin": [last_bin.astype(np.int32)],
                "sides": [
                    np.concatenate(
                        [left[:, nodes, best], right[:, nodes, best]]
                    ).T.ravel()
                ],
            }
        )


def _split(
    node_no: np.ndarray,
    bin_edges: np.ndarray,
    feature_no: np.ndarray,
    last_bin: np.ndarray,
    child_counts: np.ndarray,
) -> tuple[Nodes, _TreeLevel, np.ndarray]:
    """Apply splits; return the nodes (children as leaves), their level, and the open children."""
    child_counts = child_counts.reshape(-1, 2)
    is_split = feature_no != LEAF
    children = (2 * node_no[:, None] + np.arange(2)).ravel()
    exists = np.repeat(is_split, 2)
    is_open = exists & child_counts.all(axis=1)
    child_indices = np.full(len(children) + 2, is_open.sum())
    child_indices[:-2][is_open] = np.arange(is_open.sum())
    level = _TreeLevel(
        np.append(feature_no * is_split, 0),
        np.append(last_bin, 0).astype("u1"),
        child_indices,
    )
    class_counts = np.concatenate(
        [child_counts[::2] + child_counts[1::2], child_counts[exists]]
    )
    cover = class_counts.sum(axis=1)
    # A tree with an empty bootstrap sample falls back to the balanced class prior.
    class_counts[cover == 0], cover[cover == 0] = 0.5, 1
    nodes = Nodes(
        np.zeros(len(cover), np.int32),
        np.append(node_no, children[exists]),
        np.append(feature_no, np.full(exists.sum(), LEAF, np.int32)),
        np.append(
            np.where(is_split, bin_edges[feature_no, last_bin], 0),
            np.zeros(exists.sum()),
        ),
        class_counts[:, 1] / cover,
        cover,
    )
    return nodes, level, children[is_open]
