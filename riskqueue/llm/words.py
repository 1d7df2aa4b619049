"""Convert texts to arrays of word hashes for NumPy code that runs in Spark tasks.

Texts are processed in blocks of about `BLOCK_BYTES`, so task memory scales with the longest text
rather than the Arrow batch size. Words are identified by 64-bit hashes.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskqueue.operators.batches import distribute_package

BATCH_BYTES = 4 << 20
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1 << 12

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

type Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow`, shipping this package to the executors so it need not be installed there.

    Also sets the session's Arrow batch size limit to `BATCH_BYTES` unless one is already set. The
    JVM and Python each hold several copies of a batch, and neither releases that memory.
    """
    spark = rows.sparkSession
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return rows.mapInArrow(work, schema)


def sum_partition_vectors(
    rows: DataFrame, work: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors that `work` computes per partition, shuffling only their nonzero entries."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = work(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(float)}
        )

    entries_df = map_batches(rows, emit_nonzero_entries, "place long, value double")
    indices, values = entries_df.groupBy("place").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)


def decoded_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, decoded texts) blocks of whole texts, treating nulls as empty strings."""
    raw_texts = texts.fill_null("").cast(pa.large_binary())
    row_sizes = np.maximum(
        pc.binary_length(raw_texts).to_numpy(), block_bytes // BLOCK_ROWS
    )
    block_ids = (np.cumsum(row_sizes) - row_sizes) // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(raw_texts)]
    ):
        row_slice = slice(int(start), int(end))
        yield row_slice, [
            text.decode(errors="replace") for text in raw_texts[row_slice].to_pylist()
        ]


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield blocks of rows, each paired with the decoded values of its `text` column."""
    for batch in batches:
        for row_slice, texts in decoded_blocks(batch["text"], block_bytes):
            yield batch[row_slice], texts


@cache
def spaced_words() -> np.ndarray:
    """Return an alphabet that splits words on ASCII whitespace only and case-folds A-Z."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    symbols[list(b" \t\n\v\f\r")] = 0
    return symbols


@cache
def plain_words(digits: bool = True) -> np.ndarray:
    """Return an alphabet of lowercased letters and optional digits; all else is a separator."""
    symbols = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = symbols.copy().view("U1")
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
    symbols[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return symbols * (np.strings.isalnum if digits else np.strings.isalpha)(characters)


def to_symbols(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Map each code point to its symbol in the `alphabet` lookup table; separators map to 0."""
    return alphabet.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Words:
    """Flattened word hashes of several texts; text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> "Words":
        """Split texts into words and hash each as the difference of two polynomial prefix sums."""
        symbols = to_symbols(" ".join(["", *texts, ""]), alphabet)
        is_word_char = symbols != 0
        edges = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]).reshape(-1, 2)
        word_starts = edges[:, 0].copy()
        word_ends = edges[:, 1]
        powers, inverse_powers = _hash_base_powers(max(len(symbols), 2 * BLOCK_BYTES))
        prefix_sums = symbols * powers[: len(symbols)]
        np.cumsum(prefix_sums, out=prefix_sums)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        hashes = mix64(
            (prefix_sums[word_ends] - prefix_sums[word_starts])
            * inverse_powers[word_starts]
        )
        return cls(
            hashes, np.searchsorted(word_starts, text_offsets), edges, text_offsets
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of every n-gram that lies within one text."""
        n_windows = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for offset in range(1, n):
            hashes *= HASH_BASE
            hashes += self.hashes[offset : offset + n_windows]
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[n - 1 :])
        return mix64(hashes[starts]), starts

    def spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and end code point offsets within their texts."""
        text_offsets = self.origins[self.owners[starts]]
        return (
            self.edges[starts, 0] - text_offsets,
            self.edges[ends - 1, 1] - text_offsets,
        )


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(count, HASH_BASE)), np.cumprod(
        np.full(count, HASH_BASE_INVERSE)
    )
