"""Quality filters with adaptive cutoffs per language and source, using only DataFrame operations.

Signal distributions differ by source: a symbol ratio that indicates junk in news is normal in a
shell scripting forum. Each signal is therefore summarized per language and source, and a document
fails if it is an outlier relative to its group's interquartile range (IQR). Unlike a percentile
cutoff, this drops nothing from a clean group.

The summaries are logarithmic histograms (DDSketch: Masson, Rim and Lee, 2019). They merge by
summing counts, so tasks pre-aggregate before the shuffle, cutoffs do not depend on partitioning,
and small groups fall back to the merged sketch of their language or of the whole corpus.

Null or blank texts have no words and fail. A null language or source is treated as a regular group.
Rows are evaluated independently of their `doc_id`, and duplicate rows all count. Texts are never
truncated, and other columns are ignored.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskqueue.llm.frames import broadcast_if_small, join_skewed
from riskqueue.llm.lists import indices, let, total
from riskqueue.workspace import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Buckets grow by 2%, so quantile error is at most 1%. Values below the minimum share one bucket.
_BUCKET_GROWTH_FACTOR = 1.02
_MIN_BUCKET_VALUE = 1e-4


class QualityRule(NamedTuple):
    """A ratio signal (`count` / `per`) and the minimum margins below and above its quartiles.

    The margins matter when a group's IQR is close to zero. None leaves that side unbounded.
    """

    count: str
    per: str
    room_below: float | None
    room_above: float | None


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 2.0, 3.0),
    "symbols": QualityRule("n_symbols", "n_words", None, 0.1),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", None, 0.3),
    "repeated_words": QualityRule("n_repeat_words", "n_words", None, 0.25),
    "non_letters": QualityRule("n_non_letters", "word_chars", None, 0.25),
    "capitals": QualityRule("n_capitals", "word_chars", None, 0.25),
}


def assess_quality(
    docs: DataFrame, spread: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Return each row's text counts, `base_failed`, `kept` and the names of its `failed_rules`.

    A rule fails if its signal is more than `spread` IQRs outside the quartiles; a value equal to a
    cutoff passes. A group needs `min_group_docs` documents that pass the base rules to get its own
    cutoffs.
    """
    counts = checkpoint(compute_text_counts(docs))
    return apply_cutoffs(
        counts, compute_cutoffs(build_signal_sketches(counts), spread, min_group_docs)
    )


def drop_low_quality(
    docs: DataFrame, spread: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Drop rows with a null `doc_id` and all rows whose `doc_id` has a failing row."""
    failed_ids = (
        assess_quality(docs, spread, min_group_docs)
        .filter(~col("kept"))
        .select("doc_id")
    )
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.join(
        broadcast_if_small(checkpoint(failed_ids)), "doc_id", "left_anti"
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute word, line and character counts for each text, without a shuffle.

    `base_failed` flags texts that fail regardless of their group: those that are very short or
    consist largely of repeated passages.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def word_counts(words: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def line_counts(lines: Column) -> Column:
        n_duplicates = size(lines) - size(array_distinct(lines))
        return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    text_stats = docs.select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), word_counts).alias(
            "words"
        ),
        let(lines, line_counts).alias("lines"),
        # Most text is lowercase letters and whitespace; strip them so the other counts scan less.
        regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("rest"),
    )
    counts = {
        "n_words": col("words.n_words"),
        "word_chars": col("words.word_chars"),
        "n_symbols": regexp_count("rest", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": col("lines.n_dup_lines"),
        "n_repeat_words": col("words.n_repeat_words"),
        "n_lines": col("lines.n_lines"),
        "n_non_letters": regexp_count("rest", lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count("rest", lit(r"\p{Lu}")),
    }
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    too_short = col("n_words") < MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return text_stats.select("doc_id", "lang", "source", *count_cols).withColumn(
        "base_failed", too_short | too_repetitive
    )


def build_signal_sketches(counts: DataFrame) -> DataFrame:
    """Return (`lang`, `source`, `signal`, `bucket`, `n_docs`) for texts that pass the base rules."""
    signals = counts.filter(~col("base_failed")).select(
        "lang",
        "source",
        *(_signal_value(rule).alias(name) for name, rule in RULES.items()),
    )
    bucket = ceil(
        log(_BUCKET_GROWTH_FACTOR, greatest("value", lit(_MIN_BUCKET_VALUE)))
    ).alias("bucket")
    unpivoted = signals.unpivot(["lang", "source"], list(RULES), "signal", "value")
    return unpivoted.groupBy("lang", "source", "signal", bucket).agg(
        F.count("*").alias("n_docs")
    )


def merge_sketches(sketches: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per `by` group."""
    return sketches.groupBy(*by, "signal", "bucket").agg(
        F.sum("n_docs").alias("n_docs")
    )


def compute_cutoffs(
    sketches: DataFrame, spread: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Return `limits`, each rule's inclusive bounds, for every `group` of language and source."""
    sketches = checkpoint(sketches)
    by_group = _compute_iqr_limits(sketches, _group_key(), spread)
    by_language = _compute_iqr_limits(sketches, struct("lang"), spread).filter(
        f"n_docs >= {min_group_docs}"
    )
    by_language = by_language.select("group", "limits").toDF("language", "wider")
    global_limits = (
        _compute_iqr_limits(sketches, lit("all"), spread).select("limits").scalar()
    )
    with_language = checkpoint(by_group.withColumn("language", struct("group.lang")))
    group_limits = when(col("n_docs") >= min_group_docs, col("limits"))
    joined = join_skewed(with_language, checkpoint(by_language), "language", "left")
    return checkpoint(
        joined.select(
            "group", coalesce(group_limits, "wider", global_limits).alias("limits")
        )
    )


def apply_cutoffs(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Evaluate the output of `compute_text_counts` against the limits from `compute_cutoffs`.

    Only the base rules apply to groups without cutoffs.
    """

    def name_if_failed(name: str, rule: QualityRule) -> Column:
        value = _signal_value(rule)
        bounds = col("limits")[name]
        return when((value < bounds["low"]) | (value > bounds["high"]), lit(name))

    failed_rules = array_compact(
        array(*(name_if_failed(name, rule) for name, rule in RULES.items()))
    )
    joined = join_skewed(
        counts.withColumn("group", _group_key()), limits, "group", "left"
    )
    passed = ~col("base_failed") & (size(failed_rules) == 0)
    return joined.select(
        *counts.columns, passed.alias("kept"), failed_rules.alias("failed_rules")
    )


def _group_key() -> Column:
    """Return a null-safe join key; nulls inside a struct compare as equal."""
    return struct("lang", "source")


def _signal_value(rule: QualityRule) -> Column:
    return try_divide(rule.count, rule.per)


def _compute_iqr_limits(sketches: DataFrame, group: Column, spread: float) -> DataFrame:
    """Compute IQR-based limits from each group's merged sketches, which have a few hundred buckets."""
    window = Window.partitionBy("group", "signal")
    cdf = F.sum("n_docs").over(window.orderBy("bucket")) / F.sum("n_docs").over(window)
    buckets = merge_sketches(sketches, [group.alias("group")]).withColumn("share", cdf)

    def quantile(name: str, probability: float) -> Column:
        at_or_above = (col("signal") == name) & (col("share") >= probability)
        return F.pow(
            lit(_BUCKET_GROWTH_FACTOR), F.min(when(at_or_above, col("bucket"))) - 0.5
        )

    def rule_limits(name: str, rule: QualityRule) -> Column:
        q1 = quantile(name, 0.25)
        q3 = quantile(name, 0.75)
        lower_margin, upper_margin = (
            greatest(
                spread * (q3 - q1), lit(math.inf if min_margin is None else min_margin)
            )
            for min_margin in (rule.room_below, rule.room_above)
        )
        return struct(
            (q1 - lower_margin).alias("low"), (q3 + upper_margin).alias("high")
        ).alias(name)

    return buckets.groupBy("group").agg(
        (F.sum("n_docs") / len(RULES)).alias("n_docs"),
        struct(*(rule_limits(name, rule) for name, rule in RULES.items())).alias(
            "limits"
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `WINDOW_WORDS` words that repeats within the text."""
    ngram_starts = indices(size(words) - (WINDOW_WORDS - 1))

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def start_if_duplicate(entry: Column, index: Column) -> Column:
            neighbors = (
                get(sorted_entries, index + offset)["hash"] for offset in (-1, 1)
            )
            return when(entry["hash"].isin(*neighbors), entry["first"])

        return sort_array(array_compact(transform(sorted_entries, start_if_duplicate)))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return total(transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("first"))
        )
        n_repeated = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    return let(
        transform(ngram_starts, lambda start: xxhash64(ngram_at(start))),
        count_from_hashes,
    )
