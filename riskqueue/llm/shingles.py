"""Shingle sets, MinHash sketches, and pairwise comparison of a few hundred sets within a task."""

import math
from collections.abc import Sequence

import numpy as np

from riskqueue.llm.words import HASH_BASE, Words, mix64, spaced_words

SKETCH_TOKENS = 128
TOKEN_BYTES = 4

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: Sequence[str], size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `size` words as sorted hashes.

    A text with fewer words yields a single shingle, or none if it has no words.
    """
    words = Words.of(texts, spaced_words())
    hashes, starts = words.ngrams(size)
    sets = []
    for i, shingles in enumerate(
        np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
    ):
        if len(shingles):
            shingles.sort()
            shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif words.counts[i]:
            word_hashes = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            shingles = mix64(
                (word_hashes * np.cumprod(np.full(len(word_hashes), HASH_BASE))).sum(
                    keepdims=True
                )
            )
        sets.append(shingles)
    return sets


def minhash_sketches(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Return `SKETCH_TOKENS` MinHash tokens per set, all zero for an empty set.

    Two sketches match at a given position with probability equal to the sets' Jaccard similarity.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = np.zeros((len(sets), SKETCH_TOKENS), np.uint32)
    if (non_empty := np.flatnonzero(sizes)).size:
        values = np.concatenate(sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        multipliers = np.random.default_rng(seed).integers(
            1 << 32, size=SKETCH_TOKENS, dtype=np.uint32
        )
        min_hashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers | 1
        ]
        sketches[non_empty] = np.transpose(min_hashes)
    return sketches


def min_matching_tokens(similarity: float, false_negative_rate: float) -> int:
    """Return the highest matching-token threshold that meets `false_negative_rate` at `similarity`."""
    n = SKETCH_TOKENS
    pmf = [
        math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(n)
    ]
    return int(np.searchsorted(np.cumsum(pmf), false_negative_rate, side="right"))


def matching_tokens_upper_bound(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the matching tokens of each sketch pair, using one byte per token."""
    fingerprints = (sketches ^ (sketches >> 8)).astype(np.uint8)
    matches = fingerprints[left] == fingerprints[right]
    return np.bitwise_count(matches.view(np.uint64)).sum(axis=1)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes; the diagonal is not meaningful."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = np.diff(values[order]) == 0
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[set_indices[batch], columns[batch] - start] = 1
        counts += incidence @ incidence.T
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
