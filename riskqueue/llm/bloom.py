"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

A count c is quantized to level 1 + floor(log2(c)), and the key is inserted once for each level up
to that one. A lookup probes successive levels until one is absent, so it may overestimate a level
but never underestimates it. All bits of an entry are in one 64-bit word, so a probe takes a single
memory access.

The filter is partitioned by key range into segments, which tasks can build independently.
"""

import io
import itertools
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from typing import BinaryIO

import numpy as np

from riskqueue.llm.words import HASH_BASE, mix64, ranges

BITS_PER_ENTRY = 12
MAX_LEVEL = 63

_BITS_SET_PER_KEY = 5
_WORD_BYTES = 8
_LEVEL_MIN_COUNTS = 2.0 ** np.arange(MAX_LEVEL)
# Each level dequantizes to the geometric mean of its minimum and maximum count.
DEQUANTIZED_COUNTS = np.append(
    0.0, np.sqrt(_LEVEL_MIN_COUNTS * (2 * _LEVEL_MIN_COUNTS - 1))
)


def quantize(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count; a count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def assign_segments(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Range-partition uniformly hashed keys into `n_segments` equal-width segments."""
    return (((keys >> 32) * np.uint64(n_segments)) >> 32).view(np.int64)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a segment's 64-bit words, sized to fit the given keys and counts."""
    levels = quantize(counts)
    entry_levels = ranges(np.ones_like(levels), levels).astype(np.uint64)
    words = np.zeros(len(entry_levels) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(
        words,
        *_entry_indices_and_masks(
            np.repeat(keys, levels), entry_levels, np.uint64(len(words))
        )
    )
    return words


def write_segments(
    segments: Iterable[tuple[int, bytes]], n_segments: int, file: BinaryIO
) -> tuple[np.ndarray, np.ndarray]:
    """Write a `CountFilter`'s words to an empty file and return the segment starts and sizes."""
    file.write(bytes(_WORD_BYTES))
    starts = np.zeros(n_segments, np.int64)
    sizes = np.ones(n_segments, np.uint64)
    for index, words in segments:
        starts[index], sizes[index] = (
            file.tell() // _WORD_BYTES,
            len(words) // _WORD_BYTES,
        )
        file.write(words)
    return starts, sizes


@dataclass(frozen=True)
class CountFilter:
    """The concatenated `words` of all segments, with each segment's start offset and size."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, segments: Iterable[tuple[int, bytes]], n_segments: int
    ) -> "CountFilter":
        """Build a filter from (index, bytes) segments in any order; missing ones are empty."""
        buffer = io.BytesIO()
        layout = write_segments(segments, n_segments, buffer)
        return cls(np.frombuffer(buffer.getvalue(), np.uint64), *layout)

    def levels(
        self, keys: np.ndarray, most: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Look up each key's level, capped at `most`."""
        most = np.broadcast_to(most, keys.shape)
        segments = assign_segments(keys, len(self.sizes))
        starts = self.starts.take(segments)
        sizes = self.sizes.take(segments)
        key_levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(most)
        for level in itertools.count(1):
            if not len(active):
                return key_levels
            probe = np.full(1, level, np.uint64)
            indices, masks = _entry_indices_and_masks(
                keys.take(active), probe, sizes.take(active)
            )
            present = self.words.take(starts.take(active) + indices) & masks == masks
            active = active.compress(present)
            key_levels[active] = level
            active = active.compress(most.take(active) > level)


def _entry_indices_and_masks(
    keys: np.ndarray, levels: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each (key, level) entry."""
    hashes = mix64(keys + levels * HASH_BASE)
    masks = _build_mask_table().take(hashes.astype(np.uint16))
    return (((hashes >> 32) * n_words) >> 32).view(np.int64), masks


@cache
def _build_mask_table() -> np.ndarray:
    """Precompute a pseudo-random bitmask per 16-bit value; lookup is cheaper than computing it."""
    hashes = mix64(np.arange(1, (1 << 16) + 1, dtype=np.uint64))
    bits = [
        np.uint64(1) << ((hashes >> 6 * bit) & 63) for bit in range(_BITS_SET_PER_KEY)
    ]
    return np.bitwise_or.reduce(bits)
