"""Random forests and boosted trees stored as flat node arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np

from riskqueue.models.dense import sigmoid

LEAF = -1
MAX_NODES = 16_000_000

# Number of (tree, row) pairs traversed per batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_000

# Depths at which rows that have already reached a leaf are removed from the traversal.
_LEAF_CHECK_DEPTHS = range(12, 64, 4)


class Nodes(NamedTuple):
    """Tree nodes in columnar form, with one array per attribute.

    The root of each tree is node 1. Values at or below the threshold of node n go to node 2n, and
    all others to node 2n + 1. `cover` is the training weight that reached the node.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    def take(self, indexer: np.ndarray) -> "Nodes":
        """Select nodes by index array or boolean mask."""
        return Nodes(*(column[indexer] for column in self))


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees whose leaf values are summed as log-odds (`boosted`) or averaged as probabilities."""

    nodes: Nodes
    boosted: bool

    @classmethod
    def of(cls, nodes: Nodes, boosted: bool) -> "TreeEnsemble":
        """Build an ensemble from nodes in any order."""
        return cls(nodes.take(np.lexsort((nodes.node_no, nodes.tree_no))), boosted)

    @cached_property
    def roots(self) -> np.ndarray:
        """The index of each tree's root."""
        return np.flatnonzero(self.nodes.node_no == 1)

    @cached_property
    def depth(self) -> int:
        """The number of splits on the longest root-to-leaf path."""
        return int(self.nodes.node_no.max()).bit_length() - 1

    @cached_property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.nodes.feature_no == LEAF

    @cached_property
    def left(self) -> np.ndarray:
        """Each node's left child index; the right child is at +1. Leaves point to themselves."""
        trees = np.split(self.nodes.node_no, self.roots[1:])
        children = [
            root + np.searchsorted(tree, 2 * tree)
            for root, tree in zip(self.roots, trees)
        ]
        return np.where(
            self.is_leaf, np.arange(len(self.is_leaf)), np.concatenate(children)
        )

    @cached_property
    def _tests(self) -> tuple[np.ndarray, np.ndarray]:
        """Each node's split feature and threshold; leaves get a split that loops back to them."""
        feature_no = np.maximum(self.nodes.feature_no, 0).astype(np.intp)
        return feature_no, np.where(self.is_leaf, np.inf, self.nodes.threshold)

    def cut(self, n_trees: int, max_depth: int) -> "TreeEnsemble":
        """Keep the first `n_trees` trees, pruned to `max_depth`; internal nodes need a value."""
        node_no_limit = 2 ** (max_depth + 1)
        mask = (self.nodes.tree_no < n_trees) & (self.nodes.node_no < node_no_limit)
        nodes = self.nodes.take(mask)
        feature_no = np.where(
            nodes.node_no >= node_no_limit // 2, LEAF, nodes.feature_no
        )
        return TreeEnsemble(nodes._replace(feature_no=feature_no), self.boosted)

    def starts_with(self, other: "TreeEnsemble") -> bool:
        """Return whether the trees of `other` are a prefix of this ensemble."""
        n_nodes = len(other.is_leaf)
        return n_nodes in [*self.roots, len(self.is_leaf)] and all(
            np.array_equal(col[:n_nodes], prefix)
            for col, prefix in zip(self.nodes, other.nodes)
        )

    def leaves(
        self, inputs: np.ndarray, roots: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the index of the leaf that each row reaches from `roots` (default: all roots).

        Trees are processed in batches, each yielding a matrix of shape (trees, rows).
        """
        roots = self.roots if roots is None else roots
        feature_no, threshold = self._tests
        columns = np.ascontiguousarray(inputs.T)
        step = max(_TRAVERSAL_BATCH_SIZE // max(len(inputs), 1), 1)
        values = inputs.ravel()
        offsets = np.tile(np.arange(len(inputs)) * inputs.shape[1], step)
        for start in range(0, len(roots), step):
            batch = roots[start : start + step]
            idx = self.left[batch, None] + (
                columns[feature_no[batch]] > threshold[batch, None]
            )
            yield self._descend(values, offsets[: idx.size], idx.ravel(), 1).reshape(
                idx.shape
            )

    def _descend(
        self, values: np.ndarray, offsets: np.ndarray, idx: np.ndarray, depth: int
    ) -> np.ndarray:
        """Traverse from nodes `idx` at `depth` to leaves; rows start at `offsets` in `values`."""
        feature_no, threshold = self._tests
        for level in range(depth, self.depth):
            if level > depth and level in _LEAF_CHECK_DEPTHS:
                active = np.flatnonzero(~self.is_leaf.take(idx))
                idx[active] = self._descend(
                    values, offsets.take(active), idx.take(active), level
                )
                break
            goes_right = values.take(offsets + feature_no.take(idx)) > threshold.take(
                idx
            )
            idx = self.left.take(idx)
            idx += goes_right
        return idx

    def leaf_sum(
        self, inputs: np.ndarray, roots: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum each row's leaf values in tree order, so identical rows get identical sums."""
        total = np.zeros(len(inputs))
        for leaf_idx in self.leaves(inputs, roots):
            for values in self.nodes.leaf_value.take(leaf_idx):
                total += values
        return total

    def leading_sums(self, inputs: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
        """Compute `leaf_sum` over the first n trees in one pass, one column per n in `sizes`."""
        total, sums = np.zeros(len(inputs)), {}
        for size, leaf_idx in enumerate(
            chain.from_iterable(self.leaves(inputs)), start=1
        ):
            total += self.nodes.leaf_value.take(leaf_idx)
            if size in sizes:
                sums[size] = total.copy()
        return np.column_stack([sums[size] for size in sizes])

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of default for each row of `inputs`."""
        total = self.leaf_sum(inputs)
        return sigmoid(total) if self.boosted else total / len(self.roots)
