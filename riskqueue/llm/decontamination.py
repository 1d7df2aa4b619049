"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

Rare word n-grams from the items serve as seeds that link them to candidate document passages.
Rarity is estimated from the corpus frequencies of an n-gram's words rather than from the n-gram's
own frequency, which is high for exactly the items that leaked most. Each candidate passage is then
scored with word-level Smith-Waterman alignment.

Items are broadcast in size-bounded blocks, so the corpus is never shuffled and a passage shared by
many documents causes no skew.

Matching ignores case and punctuation. Null or empty texts and items shorter than a seed never
match. Rows with a null `doc_id` are dropped, and rows with the same `doc_id` count as one document.
Ties between matches are broken by lowest `item_id`, then by earliest position. Texts are never
truncated, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    min_by,
    struct,
)

from riskqueue.llm.alignment import MATCH, PassageIndex, window_minima
from riskqueue.llm.frames import broadcast_if_small, select_id_and_text
from riskqueue.llm.sharding import plan_shards
from riskqueue.llm.words import (
    Batches,
    Words,
    map_batches,
    plain_words,
    sum_partition_vectors,
    text_blocks,
)
from riskqueue.operators.batches import broadcast_model
from riskqueue.operators.sizing import create_local_df
from riskqueue.workspace import checkpoint

_OVERLAP_DDL = (
    "doc_id long, item_id {}, score double, matched_words long, start long, end long"
)


@dataclass(frozen=True)
class MatchSettings:
    """Seed selection parameters and match thresholds.

    A seed is an n-gram of `seed_words` words whose probability of occurring by chance is at most
    1 in 2 ** `seed_bits`. The rarest n-gram in each window of `seed_window` is always a seed, so
    every verbatim run of `seed_words` + `seed_window` - 1 words contains one.

    A verbatim copy scores 1. A passage matches if it scores at least `min_score` and shares
    `min_words` words with the item (or every word of a shorter item), or if its alignment score
    reaches that of `verbatim_words` consecutive matching words.

    Text shared by more than `template_repeats` items is treated as an instruction template in items
    where it covers less than `min_score` of the words. It is seeded and aligned as usual, but a
    passage found only through template seeds must reach `min_score`.
    """

    seed_words: int = 3
    seed_bits: float = 26.0
    seed_window: int = 3
    template_repeats: int = 100
    min_score: float = 0.45
    min_words: int = 8
    verbatim_words: int = 13
    block_bytes: int = 16 << 20


def find_overlaps(
    docs: DataFrame, items: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find every passage in `docs` that matches an (`item_id`, `text`) row of `items`.

    Returns `doc_id`, `item_id`, `score`, `matched_words`, and the passage's `start` and `end`
    offsets in code points.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    schema = _OVERLAP_DDL.format(items.schema["item_id"].dataType.simpleString())
    overlap_dfs = [create_local_df(docs.sparkSession, [], schema)]
    distinct_items = checkpoint(
        items.select("item_id", "text").filter(length("text") > 0).distinct()
    )
    for block in _iter_item_blocks(distinct_items, matching.block_bytes):
        indexes = _build_seed_indexes(
            block["text"].to_pylist(), distinct_items, texts, matching
        )
        index_broadcast = broadcast_model(
            docs.sparkSession, (*indexes, block["item_id"].combine_chunks())
        )
        overlap_dfs.append(
            checkpoint(
                map_batches(
                    texts, partial(_search_overlaps, index_broadcast, matching), schema
                )
            )
        )
        index_broadcast.unpersist()
    return reduce(DataFrame.union, overlap_dfs).distinct()


def contamination_report(
    docs: DataFrame, items: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each document's `contaminated` flag, number of matched items and best match."""
    match = struct("item_id", "score", "matched_words", "start", "end")
    best_match = min_by(match, struct(-col("score"), "item_id", "start", "end"))
    per_doc = (
        find_overlaps(docs, items, matching)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            best_match.alias("closest"),
        )
    )
    doc_ids = select_id_and_text(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(per_doc, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop documents that match any item, preserving all input columns."""
    contaminated_ids = checkpoint(
        find_overlaps(docs, items, matching).select("doc_id").distinct()
    )
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).select(docs["*"])


def _iter_item_blocks(
    distinct_items: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items in blocks of at most `block_bytes`; an oversized item gets its own block."""
    plan = plan_shards(distinct_items, block_bytes, keys=distinct_items.columns)
    sharded_items = plan.assign(distinct_items)
    for (shard_id,) in plan.shards.select("shard_id").collect():
        yield sharded_items.filter(col("shard_id") == shard_id).toArrow()


def _build_seed_indexes(
    item_texts: list[str],
    all_items: DataFrame,
    corpus: DataFrame,
    matching: MatchSettings,
) -> tuple[PassageIndex, PassageIndex]:
    """Build a block's two seed indexes: one for item content, one for instruction templates."""
    item_words = Words.of(item_texts, plain_words())
    vocabulary, word_ids = np.unique(item_words.hashes, return_inverse=True)
    count_fn = partial(_count_words, broadcast_model(corpus.sparkSession, vocabulary))
    word_counts = sum_partition_vectors(
        corpus.select("text"), count_fn, len(vocabulary) + 1
    )
    word_bits = np.log2((word_counts.sum() + 1) / (word_counts[word_ids] + 1))
    ngrams, ngram_starts = item_words.ngrams(matching.seed_words)
    ngram_bits = sum(
        word_bits[ngram_starts + offset] for offset in range(matching.seed_words)
    )
    item_indices = item_words.owners[ngram_starts]
    is_rare = window_minima(-ngram_bits, item_indices, matching.seed_window) | (
        ngram_bits >= matching.seed_bits
    )
    unique_ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    count_fn = partial(
        _count_document_frequencies,
        broadcast_model(corpus.sparkSession, unique_ngrams),
        matching,
    )
    item_frequencies = sum_partition_vectors(
        all_items.select("text"), count_fn, len(unique_ngrams)
    )
    is_shared = item_frequencies[ngram_ids] > matching.template_repeats
    shared_positions = np.unique(
        ngram_starts[is_shared, None] + np.arange(matching.seed_words)
    )
    n_shared = np.bincount(
        item_words.owners[shared_positions], minlength=len(item_words.counts)
    )
    is_template = (
        is_shared & (n_shared < matching.min_score * item_words.counts)[item_indices]
    )
    return (
        PassageIndex.of(item_words, matching.seed_words, is_rare & ~is_template),
        PassageIndex.of(item_words, matching.seed_words, is_rare & is_template),
    )


def _count_words(vocabulary: Broadcast, batches: Batches) -> np.ndarray:
    """Count each word of the sorted vocabulary; the last entry counts out-of-vocabulary words."""
    padded_vocab = np.append(vocabulary.value, np.uint64(0))
    counts = np.zeros(len(padded_vocab), np.int64)
    for _, texts in text_blocks(batches):
        words, occurrences = np.unique(
            Words.of(texts, plain_words()).hashes, return_counts=True
        )
        indices = np.searchsorted(padded_vocab[:-1], words)
        np.add.at(
            counts, np.where(padded_vocab[indices] == words, indices, -1), occurrences
        )
    return counts


def _count_document_frequencies(
    ngrams: Broadcast, matching: MatchSettings, batches: Batches
) -> np.ndarray:
    """Count the texts that contain each of the sorted n-grams."""
    sorted_ngrams = ngrams.value
    counts = np.zeros(len(sorted_ngrams), np.int64)
    for _, texts in text_blocks(batches):
        words = Words.of(texts, plain_words())
        text_ngrams, ngram_starts = words.ngrams(matching.seed_words)
        low, high = (
            sorted_ngrams.searchsorted(text_ngrams, side) for side in ("left", "right")
        )
        ngram_text_pairs = np.unique(
            (low * len(texts) + words.owners[ngram_starts])[high > low]
        )
        np.add.at(counts, ngram_text_pairs // len(texts), 1)
    return counts


def _search_overlaps(
    shared: Broadcast, matching: MatchSettings, batches: Batches
) -> Batches:
    content_index, template_index, item_ids = shared.value
    item_lengths = np.diff(content_index.bounds)
    fuzzy_threshold = np.floor(matching.min_score * MATCH * item_lengths)
    searches = (
        (content_index, MATCH * matching.verbatim_words),
        (template_index, np.inf),
    )
    for batch, texts in text_blocks(batches):
        words = Words.of(texts, plain_words())
        for index, verbatim_threshold in searches:
            min_raw_score = np.minimum(fuzzy_threshold, verbatim_threshold)
            for alignments in index.align_in_batches(words, min_score=min_raw_score):
                scores = alignments.score / (MATCH * item_lengths[alignments.passage])
                is_fuzzy_match = (scores >= matching.min_score) & (
                    alignments.matched
                    >= np.minimum(matching.min_words, item_lengths[alignments.passage])
                )
                is_match = is_fuzzy_match | (alignments.score >= verbatim_threshold)
                matches = alignments.take(is_match)
                starts, ends = words.spans(matches.first, matches.end)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(words.owners[matches.first]),
                        "item_id": item_ids.take(matches.passage),
                        "score": scores[is_match],
                        "matched_words": matches.matched,
                        "start": starts,
                        "end": ends,
                    }
                )
