"""Exact corpus-wide n-gram counts, shuffled as packed arrays.

Most n-grams occur once, so row overhead would dominate with one row per n-gram. Instead, a count
table has one row per `segment` of the key range, with sorted `keys` and their `counts` as bytes.
Keys are hashes, and tasks pre-aggregate before the shuffle, so frequent words cause no skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskqueue.llm.bloom import assign_segments
from riskqueue.llm.words import (
    HASH_BASE,
    HASH_BASE_INVERSE,
    Batches,
    Words,
    map_batches,
    mix64,
    spaced_words,
)

END_TOKEN_HASH = np.uint64(0x2545F4914F6CDD1D)

_COUNT_TABLE_DDL = "segment long, keys binary, counts binary"
_WORD_MASK = np.uint64((1 << 24) - 1)
_KEY_BATCH_SIZE = 1 << 20

type Counts = tuple[np.ndarray, np.ndarray]
type Tally = Callable[[Batches], Iterable[Counts]]


@dataclass(frozen=True)
class Tokens:
    """Word hashes for a batch of texts.

    Each text is followed by `END_TOKEN_HASH`, which also serves as the start token.
    """

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenize texts by splitting on ASCII whitespace and lowercasing A-Z."""
        words = Words.of(texts, spaced_words())
        starts = words.bounds[:-1] + np.arange(len(texts))
        return cls(
            np.insert(words.hashes, words.bounds[1:], END_TOKEN_HASH),
            starts,
            words.counts + 1,
        )

    @classmethod
    def from_words(
        cls, unique_hashes: np.ndarray, inverse: np.ndarray, counts: np.ndarray
    ) -> "Tokens":
        """Build tokens from a precomputed `words` pair and per-text token `counts`."""
        tokens = cls(unique_hashes[inverse], np.cumsum(counts) - counts, counts)
        vars(tokens)["words"] = unique_hashes, inverse
        return tokens

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.starts, self.counts)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted unique hashes, and each token's index into them."""
        return np.unique(self.hashes, return_inverse=True)

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for each size up to `order`.

        A key uses 40 bits for the context and 24 for the last word, so that `prefix_context_keys`
        can recover the context.
        """
        keys = [self.hashes]
        while len(keys) < order:
            keys.append(
                (to_context_keys(np.roll(keys[-1], 1)) | self.hashes & _WORD_MASK)
                * HASH_BASE
            )
        return keys

    def have_context(self, size: int) -> np.ndarray:
        """Return a mask of the tokens whose n-gram of length `size` stays within their text."""
        return self.places >= size - 2

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.starts)


def to_context_keys(keys: np.ndarray) -> np.ndarray:
    """Return the key that identifies each n-gram as the context of longer n-grams."""
    return mix64(keys) & ~_WORD_MASK


def prefix_context_keys(keys: np.ndarray) -> np.ndarray:
    """Return `to_context_keys` of each n-gram without its last word."""
    return (keys * HASH_BASE_INVERSE) & ~_WORD_MASK


def shuffle_partial_counts(
    source: DataFrame, tally: Tally, n_segments: int
) -> DataFrame:
    """Compute sorted partial counts per partition with `tally` and repartition them by segment."""
    partial_counts = map_batches(
        source, partial(_emit_partial_counts, tally, n_segments), _COUNT_TABLE_DDL
    )
    return partial_counts.repartitionById(
        n_segments, partial_counts["segment"].cast("int")
    )


def build_count_table(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Sum the output of `shuffle_partial_counts`, keeping keys that reach `min_count`."""
    return map_batches(
        partial_counts, partial(_reduce_counts, min_count), _COUNT_TABLE_DDL
    )


def sum_counts_by_segment(batches: Batches) -> Iterator[tuple[int, Counts]]:
    """Yield summed counts per segment for a partition of `shuffle_partial_counts` or a count table."""
    for segment, rows in groupby(unpack(batches), itemgetter(0)):
        parts, n_buffered = [], 0
        for _, part in rows:
            parts.append(part)
            if (n_buffered := n_buffered + len(part[0])) >= _KEY_BATCH_SIZE:
                parts, n_buffered = [merge_counts(parts)], 0
        yield segment, merge_counts(parts)


def count_keys(keys: Iterable[np.ndarray]) -> Iterator[Counts]:
    """Yield partial key counts, flushing once at least `_KEY_BATCH_SIZE` keys are buffered."""
    buffer, n_buffered = [], 0
    for block in keys:
        buffer.append(block)
        if (n_buffered := n_buffered + len(block)) >= _KEY_BATCH_SIZE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def merge_counts(parts: Sequence[Counts]) -> Counts:
    """Merge partial counts into sorted unique keys and their total counts."""
    keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def unpack(batches: Batches) -> Iterator[tuple[int, Counts]]:
    """Deserialize each count table row into its segment and counts."""
    for batch in batches:
        columns = batch.select(["segment", "keys", "counts"]).columns
        for segment, keys, counts in zip(*columns, strict=True):
            keys = np.frombuffer(keys.as_buffer(), np.uint64)
            counts = counts.as_buffer()
            itemsize = len(counts) // len(keys) if len(keys) else 1
            yield segment.as_py(), (
                keys,
                np.frombuffer(counts, f"u{itemsize}").astype(np.int64),
            )


def _serialize_counts(segment: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return {
        "segment": segment,
        "keys": keys.tobytes(),
        "counts": downcast_counts.tobytes(),
    }


def _emit_partial_counts(tally: Tally, n_segments: int, batches: Batches) -> Batches:
    for keys, counts in tally(batches):
        segments = assign_segments(keys, n_segments)
        bounds = pairwise([*np.flatnonzero(np.diff(segments, prepend=-1)), len(keys)])
        if rows := [
            _serialize_counts(int(segments[a]), keys[a:b], counts[a:b])
            for a, b in bounds
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def _reduce_counts(min_count: int, batches: Batches) -> Batches:
    for segment, (keys, counts) in sum_counts_by_segment(batches):
        is_frequent = counts >= min_count
        yield pa.RecordBatch.from_pylist(
            [_serialize_counts(segment, keys[is_frequent], counts[is_frequent])]
        )
