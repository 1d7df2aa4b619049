"""Score texts with an n-gram model whose counts are stored in log-frequency Bloom filters.

The model uses interpolated absolute discounting with a discount of 1:

    p(w | h) = (max(c(hw) - 1, 0) + s(h) * p(w | h without its first word)) / c(h)

where s(h) is the number of distinct words seen after h. A singleton n-gram therefore contributes
only through s(h) and takes no space in a filter. Unigrams use add-0.1 smoothing. Every c and s is
counted exactly over the whole corpus and looked up by probing. An n-gram cannot be more frequent
than its sub-n-grams, which short-circuits most lookups and removes most false positives.

Small filters are broadcast. Larger ones, up to a second size limit, are distributed as files that
an executor's workers memory-map. For the remaining filters, texts are grouped into token blocks of
about a million tokens. Each block sends every segment one packed array of the distinct keys not
ruled out by the other filters, and receives one byte per key. All three strategies give the same
result.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended; a null
or empty text has only that token. Rows are scored independently, regardless of `doc_id`, and
duplicates are counted each time they occur. A model fitted on an empty corpus scores every text 0.
Texts are never truncated, and other columns are ignored.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from riskqueue.llm import bloom, ngram_counts
from riskqueue.llm.bloom import MAX_LEVEL, DEQUANTIZED_COUNTS, CountFilter
from riskqueue.llm.frames import (
    Scratch,
    checkpoint_and_clean_shuffle,
    select_id_and_text,
    join_skewed,
)
from riskqueue.llm.ngram_counts import (
    Counts,
    Tokens,
    build_count_table,
    shuffle_partial_counts,
    unpack,
)
from riskqueue.llm.words import Batches, map_batches, text_blocks
from riskqueue.operators.batches import broadcast_model
from riskqueue.operators.sizing import choose_partition_count
from riskqueue.workspace import checkpoint, temporary_results

PSEUDO_COUNT = 0.1
MAX_BROADCAST_BYTES = 256 << 20
MAX_COMMON_WORDS = 500_000

# Each worker holds its own copy of a broadcast, so a shared file can be larger by this factor.
_WORKERS_PER_FILE = 8
_CHUNKS_PER_FILTER = 4
_CHUNK_BYTES = 16 << 20
_TOKEN_BLOCK_SIZE = 1 << 20
_TOKEN_BLOCKS_PER_TASK = 4
_TOKEN_BLOCK_DDL = (
    "doc_ids array<long>, counts binary, words binary, which binary, levels binary"
)

# Takes a filter index and each token's maximum possible level, and returns the tokens' levels.
type Probe = Callable[[int, np.ndarray | int], np.ndarray]

# The document IDs and tokens of a block of texts, and the probe that looks up their levels.
type Reading = tuple[pa.Array, Tokens, Probe]


@dataclass(frozen=True)
class _MemoryMappedFilter:
    """A filter distributed through `SparkFiles`, with the same `value` interface as a broadcast."""

    name: str
    starts: np.ndarray
    sizes: np.ndarray

    @cached_property
    def value(self) -> CountFilter:
        """Memory-map the filter, so that only the probed pages are read."""
        words = np.memmap(SparkFiles.get(self.name), np.uint64, mode="r")
        return CountFilter(np.asarray(words), self.starts, self.sizes)


type SharedFilters = Sequence[Broadcast | _MemoryMappedFilter]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with `filters` as (`segment`, `words`) rows and an exact `count` per `word`.

    Filter 2n - 2 stores n-gram counts. Filter 2n - 1 stores their distinct continuation counts, but
    only for contexts with a repeated continuation: other contexts leave probabilities unchanged.
    """

    n_segments: int
    n_tokens: int
    n_words: int
    filters: Sequence[DataFrame]
    vocabulary: DataFrame

    def score(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        common_words: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the model's log10 probability of the text. `base_score` is the unigram baseline
        from exact word counts, for measuring what the context adds. To compute it, the counts of
        at most `common_words` words are broadcast, and the rest are looked up with a join.
        """
        word_mass = self.n_tokens + PSEUDO_COUNT * (self.n_words + 1)
        common = broadcast_model(
            docs.sparkSession, _most_frequent_words(self.vocabulary, common_words)
        )
        shared = _broadcast_filters(self.filters, self.n_segments, max_broadcast_bytes)
        schema = "doc_id long, n_tokens long, score double, log_counts double, rare array<long>"
        with Scratch(docs, "language-model") as scratch:
            with temporary_results(docs.sparkSession):
                input_df, read = select_id_and_text(docs), partial(
                    _read_text_blocks, shared
                )
                if len(shared) < len(self.filters):
                    input_df = self._answered_sheets(input_df, shared)
                    read = partial(_read_token_blocks, len(self.filters))
                score_fn = partial(_score, len(self.filters), word_mass, read, common)
                scored_df = scratch.table(
                    _with_row_id(map_batches(input_df, score_fn, schema))
                )
            return checkpoint(
                _add_rare_word_log_counts(scored_df, self.vocabulary, word_mass)
            )

    def _answered_sheets(self, texts_df: DataFrame, shared: SharedFilters) -> DataFrame:
        """Return each token block, followed by its lookup results from filters not in `shared`."""
        blocks_df = checkpoint(
            _with_row_id(
                map_batches(
                    texts_df, partial(_build_token_blocks, shared), _TOKEN_BLOCK_DDL
                )
            )
        )
        request_fn = partial(_emit_lookup_requests, len(self.filters), self.n_segments)
        filter_dfs = [
            df.withColumn("filter", lit(number))
            for number, df in enumerate(self.filters)
        ]
        copartitioned_df = (
            map_batches(
                blocks_df,
                request_fn,
                "row long, filter long, segment long, keys binary",
            )
            .unionByName(
                reduce(DataFrame.union, filter_dfs[len(shared) :]),
                allowMissingColumns=True,
            )
            .repartitionById(self.n_segments, col("segment").cast("int"))
            .sortWithinPartitions("filter", "segment", col("words").isNull())
        )
        results_df = map_batches(
            copartitioned_df,
            _probe_segments,
            "row long, filter long, segment long, answers binary",
        )
        parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
        return (
            blocks_df.unionByName(
                checkpoint_and_clean_shuffle(results_df), allowMissingColumns=True
            )
            .repartition(
                choose_partition_count(
                    blocks_df.count(), parallelism, 1, _TOKEN_BLOCKS_PER_TASK
                ),
                "row",
            )
            .sortWithinPartitions("row", "filter", "segment")
        )


def fit_language_model(
    docs: DataFrame, order: int = 3, segment_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit an n-gram model of the given `order`, using one segment per `segment_bytes` of text."""
    if order < 1:
        raise ValueError("The order must be at least 1")
    texts_df = select_id_and_text(docs).select("text")
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_segments = n_bytes // segment_bytes + 1
    filters = []

    def build_ngram_table(size: int) -> DataFrame:
        prefilters = (
            _broadcast_filters(filters[-1:], n_segments, MAX_BROADCAST_BYTES)
            if size > 2
            else []
        )
        partial_counts_df = shuffle_partial_counts(
            texts_df, partial(_count_ngrams, size, prefilters), n_segments
        )
        return checkpoint_and_clean_shuffle(
            build_count_table(partial_counts_df, min_count=min(size, 2))
        )

    def add_filter(counts_df: DataFrame) -> None:
        filter_df = map_batches(
            counts_df,
            partial(_build_filter_segments, len(filters)),
            "segment long, words binary",
        )
        filters.append(checkpoint_and_clean_shuffle(filter_df))

    unigrams_df = lower_order_df = build_ngram_table(1)
    add_filter(unigrams_df)
    for size in range(2, order + 1):
        ngrams_df = build_ngram_table(size)
        contexts_df = lower_order_df.withColumn("is_context", lit(True))
        combined_df = contexts_df.union(ngrams_df.withColumn("is_context", lit(False)))
        add_filter(
            shuffle_partial_counts(combined_df, _count_continuations, n_segments)
        )
        add_filter(ngrams_df)
        lower_order_df = ngrams_df
    vocabulary = checkpoint(
        map_batches(unigrams_df, _emit_word_counts, "word long, count long")
    )
    n_tokens, n_words = vocabulary.agg(F.sum("count"), count("*")).first()
    return LanguageModel(n_segments, n_tokens or 0, n_words, filters, vocabulary)


def _count_ngrams(
    size: int, sieves: SharedFilters, batches: Batches
) -> Iterator[Counts]:
    """Count n-grams, using the lower-order filter to prune known singletons before the shuffle."""

    def extract_keys(texts: Sequence[str]) -> np.ndarray:
        tokens = Tokens.of(texts)
        keys = tokens.ngrams(size)
        is_candidate = tokens.have_context(size)
        for prefilter in sieves:
            is_repeated = prefilter.value.levels(keys[-2], most=1) > 0
            is_candidate &= is_repeated & np.roll(is_repeated, 1)
        return keys[-1][is_candidate]

    return ngram_counts.count_keys(
        extract_keys(texts) for _, texts in text_blocks(batches)
    )


def _count_continuations(batches: Batches) -> Iterator[Counts]:
    """Emit each context's count under its key and its repeated continuations under key + 1."""
    for batch in batches:
        context_flags = batch["is_context"].to_pylist()
        for is_context, (_, (keys, counts)) in zip(
            context_flags, unpack([batch]), strict=True
        ):
            if is_context:
                yield ngram_counts.merge_counts(
                    [(ngram_counts.to_context_keys(keys), counts)]
                )
            else:
                yield ngram_counts.merge_counts(
                    [(ngram_counts.prefix_context_keys(keys) + 1, counts - 1)]
                )


def _build_filter_segments(number: int, batches: Batches) -> Batches:
    for segment, (keys, counts) in ngram_counts.sum_counts_by_segment(batches):
        if number % 2:
            # Distinct continuations = context occurrences - repeated continuations.
            repeat_indices = np.flatnonzero(keys & 1)
            keys = keys[repeat_indices] - 1
            counts = counts[repeat_indices - 1] - counts[repeat_indices]
        elif number:
            counts = counts - 1
        segment_data = bloom.build_segment(keys, np.maximum(counts, 1)).tobytes()
        yield pa.record_batch({"segment": [segment], "words": [segment_data]})


def _emit_word_counts(batches: Batches) -> Batches:
    for _, (keys, counts) in unpack(batches):
        yield pa.record_batch({"word": keys.view(np.int64), "count": counts})


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique `row` ID, since `doc_id` may repeat. It is stable only once materialized."""
    return rows.withColumn("row", monotonically_increasing_id())


def _most_frequent_words(vocabulary: DataFrame, max_words: int) -> Counts:
    """Return word counts at or above the lowest log2 level that keeps at most `max_words`."""
    level = floor(log2("count"))
    n_words, min_level = 0, MAX_LEVEL
    for bucket_level, bucket_size in sorted(
        vocabulary.groupBy(level).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) <= max_words:
            min_level = bucket_level
    columns = vocabulary.filter(level >= min_level).toArrow().columns
    return ngram_counts.merge_counts([tuple(column.to_numpy() for column in columns)])


def _broadcast_filters(
    filters: Sequence[DataFrame], n_segments: int, max_bytes: int
) -> SharedFilters:
    """Distribute the leading filters that fit: as broadcasts up to `max_bytes`, then as files."""
    spark = filters[0].sparkSession
    shared = []
    total_bytes = 0
    for filter_df in filters:
        n_bytes = filter_df.agg(F.sum(F.length("words"))).first()[0] or 0
        if (total_bytes := total_bytes + n_bytes) > max_bytes * _WORKERS_PER_FILE:
            break
        segments = filter_df.coalesce(
            max(_CHUNKS_PER_FILTER, n_bytes // _CHUNK_BYTES)
        ).toLocalIterator()
        if total_bytes <= max_bytes:
            shared.append(broadcast_model(spark, CountFilter.of(segments, n_segments)))
        else:
            tmp_dir = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
            path = Path(tmp_dir, f"counts-{uuid.uuid4().hex}")
            with path.open("wb") as file:
                layout = bloom.write_segments(segments, n_segments, file)
            spark.sparkContext.addFile(path.as_uri())
            shared.append(_MemoryMappedFilter(path.name, *layout))
    return shared


def _filter_lookup_keys(ngrams: Sequence[np.ndarray], number: int) -> np.ndarray:
    """Return the lookup keys for filter `number`, given the n-gram keys of each order."""
    keys = ngrams[number // 2]
    return ngram_counts.to_context_keys(keys) if number % 2 else keys


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _build_token_blocks(shared: SharedFilters, batches: Batches) -> Batches:
    buffer, n_tokens = [], 0
    for rows, texts in text_blocks(batches):
        tokens = Tokens.of(texts)
        buffer.append((rows["doc_id"].to_pylist(), tokens.hashes, tokens.counts))
        if (n_tokens := n_tokens + len(tokens.hashes)) >= _TOKEN_BLOCK_SIZE:
            yield _serialize_token_block(shared, buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield _serialize_token_block(shared, buffer)


def _serialize_token_block(
    shared: SharedFilters, chunks: Iterable[tuple]
) -> pa.RecordBatch:
    """Pack the tokens of many texts and their levels in the shared filters into a single row."""
    doc_ids, hashes, counts = zip(*chunks, strict=True)
    words, word_indices = np.unique(np.concatenate(hashes), return_inverse=True)
    tokens = Tokens.from_words(words, word_indices, np.concatenate(counts))
    levels = _lookup_token_levels(
        tokens, _make_filter_probe(tokens, shared), len(shared)
    )
    return pa.record_batch(
        {
            "doc_ids": pa.array(
                [[doc_id for chunk_ids in doc_ids for doc_id in chunk_ids]],
                pa.list_(pa.int64()),
            ),
            "counts": [tokens.counts.tobytes()],
            "words": [words.tobytes()],
            "which": [word_indices.astype(np.uint32).tobytes()],
            "levels": [levels.tobytes()],
        }
    )


def _deserialize_token_block(
    block: dict, n_filters: int
) -> tuple[Tokens, np.ndarray, int]:
    """Return a block's tokens, upper bounds on their levels, and the number of resolved filters."""
    tokens = Tokens.from_words(
        np.frombuffer(block["words"], np.uint64),
        np.frombuffer(block["which"], np.uint32),
        np.frombuffer(block["counts"], np.int64),
    )
    resolved = np.frombuffer(block["levels"], np.uint8).reshape(-1, len(tokens.hashes))
    max_levels = _lookup_token_levels(
        tokens, lambda i, bound: resolved[i] if i < len(resolved) else bound, n_filters
    )
    return tokens, max_levels, len(resolved)


def _emit_lookup_requests(n_filters: int, n_segments: int, batches: Batches) -> Batches:
    for block in _iter_records(batches):
        tokens, max_levels, n_resolved = _deserialize_token_block(block, n_filters)
        ngrams = tokens.ngrams(n_filters // 2 + 1)
        for number in range(n_resolved, n_filters):
            keys = np.sort(_filter_lookup_keys(ngrams, number)[max_levels[number] > 0])
            keys = keys[np.diff(keys, prepend=keys[:1] + 1) != 0]
            segments = bloom.assign_segments(keys, n_segments)
            if len(run_starts := np.flatnonzero(np.diff(segments, prepend=-1))):
                yield pa.record_batch(
                    {
                        "row": np.full(len(run_starts), block["row"]),
                        "filter": np.full(len(run_starts), number),
                        "segment": segments[run_starts],
                        "keys": [
                            segment_keys.tobytes()
                            for segment_keys in np.split(keys, run_starts[1:])
                        ],
                    }
                )


def _probe_segments(batches: Batches) -> Batches:
    """Probe each filter segment with the lookup requests sorted after it in the partition."""
    current_group_key = segment = None
    for batch in batches:
        group_keys = np.column_stack([batch["filter"], batch["segment"]])
        runs = np.unique(group_keys, axis=0, return_index=True, return_counts=True)
        for group_key, offset, length in zip(*runs, strict=True):
            rows = batch.slice(offset, length)
            if segment_data := rows["words"][0].as_py():
                current_group_key = tuple(group_key)
                segment = CountFilter.of([(0, segment_data)], 1)
                rows = rows[1:]
            elif tuple(group_key) != current_group_key:
                segment = CountFilter.of([], 1)
            if requests := rows["keys"].to_pylist():
                levels = segment.levels(np.frombuffer(b"".join(requests), np.uint64))
                ends = (
                    np.cumsum([len(request) for request in requests])
                    // np.uint64().itemsize
                )
                results = pa.array(
                    [result.tobytes() for result in np.split(levels, ends[:-1])]
                )
                yield rows.select(["row", "filter", "segment"]).append_column(
                    "answers", results
                )


def _read_text_blocks(shared: SharedFilters, batches: Batches) -> Iterator[Reading]:
    for rows, texts in text_blocks(batches):
        tokens = Tokens.of(texts)
        yield rows["doc_id"], tokens, _make_filter_probe(tokens, shared)


def _read_token_blocks(n_filters: int, batches: Batches) -> Iterator[Reading]:
    """Deserialize each token block and merge in its lookup results.

    Segments are key ranges, so each filter's results arrive in the order of its sorted distinct keys.
    """
    for _, records in groupby(_iter_records(batches), itemgetter("row")):
        block = next(records)
        tokens, levels, _ = _deserialize_token_block(block, n_filters)
        ngrams = tokens.ngrams(n_filters // 2 + 1)
        for number, responses in groupby(records, itemgetter("filter")):
            results = np.frombuffer(
                b"".join(response["answers"] for response in responses), np.uint8
            )
            token_indices = np.flatnonzero(levels[number])
            _, key_indices = np.unique(
                _filter_lookup_keys(ngrams, number)[token_indices], return_inverse=True
            )
            levels[number, token_indices] = results[key_indices]
        yield pa.array(block["doc_ids"], pa.int64()), tokens, _make_precomputed_probe(
            levels
        )


def _make_filter_probe(tokens: Tokens, filters: SharedFilters) -> Probe:
    ngrams, (words, word_indices) = tokens.ngrams(len(filters) // 2 + 1), tokens.words

    def probe(number: int, max_levels: np.ndarray | int) -> np.ndarray:
        if number < 2:
            return np.minimum(
                filters[number].value.levels(_filter_lookup_keys([words], number))[
                    word_indices
                ],
                max_levels,
            )
        return filters[number].value.levels(
            _filter_lookup_keys(ngrams, number), max_levels
        )

    return probe


def _make_precomputed_probe(levels: np.ndarray) -> Probe:
    return lambda number, max_levels: np.minimum(levels[number], max_levels)


def _lookup_token_levels(tokens: Tokens, probe: Probe, n_filters: int) -> np.ndarray:
    """Return each token's level in each filter, capped by the bounds from the preceding filters."""
    levels = np.empty((n_filters, len(tokens.hashes)), np.uint8)
    for number in range(n_filters):
        max_levels = levels[number - 1] if number else MAX_LEVEL
        if number and number % 2 == 0:
            lower_order_levels, continuation_levels = levels[number - 2 : number]
            is_candidate = (np.roll(continuation_levels, 1) > 0) & tokens.have_context(
                number // 2 + 1
            )
            max_levels = (
                np.minimum(lower_order_levels, np.roll(lower_order_levels, 1))
                * is_candidate
            )
        levels[number] = probe(number, max_levels)
    return levels


def _token_probabilities(
    tokens: Tokens, levels: np.ndarray, word_mass: float
) -> np.ndarray:
    counts = DEQUANTIZED_COUNTS[levels]
    probs = np.minimum((counts[0] + PSEUDO_COUNT) / word_mass, 1)
    for number in range(2, len(levels), 2):
        context_counts = np.roll(counts[number - 2], 1) * tokens.have_context(
            number // 2 + 1
        )
        continuation_counts = np.roll(counts[number - 1], 1)
        # Quantized counts can sum to more than the context count; keep probabilities at most 1.
        denominator = np.maximum(context_counts, counts[number] + continuation_counts)
        is_known_context = (context_counts > 0) & (continuation_counts > 0)
        np.divide(
            counts[number] + continuation_counts * probs,
            denominator,
            out=probs,
            where=is_known_context,
        )
    return probs


def _score(
    n_filters: int,
    word_mass: float,
    read: Callable[[Batches], Iterator[Reading]],
    common: Broadcast,
    batches: Batches,
) -> Batches:
    # Append a sentinel that matches no word, so `searchsorted` always returns a valid index.
    words = np.append(common.value[0], np.iinfo(np.int64).max)
    counts = np.append(common.value[1], 0)
    for doc_ids, tokens, probe in read(batches):
        probs = _token_probabilities(
            tokens, _lookup_token_levels(tokens, probe, n_filters), word_mass
        )
        hashes, (distinct_words, word_indices) = (
            tokens.hashes.view(np.int64),
            tokens.words,
        )
        vocab_indices = np.searchsorted(words, distinct_words.view(np.int64))[
            word_indices
        ]
        is_rare = words[vocab_indices] != hashes
        offsets = np.append(0, np.cumsum(tokens.sums(is_rare))).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": tokens.counts,
                "score": tokens.sums(np.log10(probs)),
                "log_counts": tokens.sums(
                    np.log10(counts[vocab_indices] + PSEUDO_COUNT) * ~is_rare
                ),
                "rare": pa.ListArray.from_arrays(offsets, hashes[is_rare]),
            }
        )


def _add_rare_word_log_counts(
    scored: DataFrame, vocabulary: DataFrame, word_mass: float
) -> DataFrame:
    """Join each row's `rare` words to the vocabulary to compute `base_score` and `n_known`."""
    rare_words_df = scored.select("row", explode("rare").alias("word"))
    gain = log10(col("count") / PSEUDO_COUNT + 1)
    matched = join_skewed(
        rare_words_df, vocabulary.hint("shuffle_hash"), "word"
    ).groupBy("row")
    matched = matched.agg(count("*").alias("n_found"), F.sum(gain).alias("gain"))
    log_counts = (
        col("log_counts") + col("n_rare") * math.log10(PSEUDO_COUNT) + col("gain")
    )
    return (
        scored.withColumn("n_rare", F.size("rare"))
        .join(matched, "row", "left")
        .fillna(0, ["n_found", "gain"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + col("n_found")).alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(word_mass)).alias("base_score"),
            "score",
        )
    )
