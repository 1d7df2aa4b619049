"""Detect personal data (PII) by format and by context, using only DataFrame operations.

Well-formed addresses and numbers seed a pattern bootstrap (Agichtein and Gravano, 2000):

1. Every candidate identifier is a mention, and its surrounding words form context patterns such as
   `call me _` or `card _ expires`.
2. A pattern's confidence for a kind is computed from the distinct known values it occurs with, then
   propagated with damping to its other values. This iterates over the pattern-value graph.
3. Mentions matching a high-confidence pattern are also personal data, regardless of format.

Support counts distinct values, so a heavily duplicated passage counts only once.

Null or empty texts have no spans and are left unchanged. Rows are processed independently of their
`doc_id`. Confidence ties go to the alphabetically last kind. Texts are never truncated. Other
columns are passed through, except that those with the name of an output column are overwritten.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from riskqueue.llm import frames, identifiers
from riskqueue.llm.frames import Scratch, join_skewed
from riskqueue.workspace import checkpoint

# Matches grouped digits, or a word with optional inner punctuation that contains a digit or "@".
_MENTION_PATTERN = (
    r"(?<![A-Za-z0-9_])(?:[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++(?![A-Za-z0-9_@])"
    r"|(?=[A-Za-z_.%+/-]{0,64}+[0-9@])[A-Za-z0-9_]++(?:[.@%+/-][A-Za-z0-9_]++)*+)"
)
_MIN_DIGITS = 5
_CONTEXT_CHARACTERS = 64
_CONTEXT_WORD_PATTERN = r"[\p{L}\p{N}]+|[=:#]"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that limit how far the bootstrap can drift from its seeds.

    A pattern needs `min_support` known values of a kind and must reach `min_confidence`. Unlabeled
    values count against a pattern with `unknown_weight`, and values of another kind with full
    weight. A value's trust is `damping` times the confidence of its best pattern, so it decays
    over the `rounds`.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.75
    unknown_weight: float = 0.25
    damping: float = 0.9


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add the array columns `formatted_spans` (found by format) and `discovered_spans` (by context).

    `seeds` optionally lists more known identifiers as (`kind`, `value`), such as employee numbers.
    """
    input_df = docs.drop("formatted_spans", "discovered_spans")
    with Scratch(docs, "personal-data") as scratch:
        mentions = _extract_mentions(input_df, seeds, scratch)
        discovered = checkpoint(
            _discover_spans(mentions, _bootstrap_patterns(mentions, settings, scratch))
        )
    spans = sort_array(collect_list(struct("kind", "start", "end")))
    spans_by_text = discovered.groupBy("text_key").agg(spans.alias("spans"))
    if discovered.count() <= frames.MAX_BROADCAST_ROWS:
        spans_by_text = broadcast(spans_by_text)
    return input_df.join(
        spans_by_text, _text_join_key(input_df) == spans_by_text["text_key"], "left"
    ).select(
        input_df["*"],
        identifiers.formatted_spans(input_df["text"]).alias("formatted_spans"),
        coalesce(spans_by_text["spans"], array()).alias("discovered_spans"),
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return `docs` with each detected span in `text` replaced by a placeholder such as `[PHONE]`."""
    nested_df = docs.select(
        "doc_id", "text", struct(*docs.drop("text").columns).alias("others")
    )
    spans = concat("formatted_spans", "discovered_spans")
    masked_text = identifiers.mask_spans(col("text"), spans)
    return find_personal_data(nested_df, seeds, settings).select(
        *(
            (masked_text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return the high-confidence patterns for review: `pattern`, `kind`, `confidence`, `support`."""
    with Scratch(docs, "personal-data") as scratch:
        return checkpoint(
            _bootstrap_patterns(
                _extract_mentions(docs, seeds, scratch), settings, scratch
            )
        )


def _text_join_key(docs: DataFrame) -> Column:
    """Return a key that joins spans back to their text, even if `doc_id` is null or duplicated."""
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("hash"))


def _extract_mentions(
    docs: DataFrame, seeds: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Extract candidate identifiers with their offsets, context `patterns` and kind, if known."""
    matches = inline(
        identifiers.find_matches_with_offsets(col("text"), _MENTION_PATTERN)
    )
    candidates = docs.filter(identifiers.may_contain_identifier(col("text")))
    candidates = candidates.select(
        _text_join_key(docs).alias("text_key"), "text"
    ).select("text_key", matches)
    value = col("value")
    mentions = candidates.filter(
        value.contains("@") | (length(identifiers.extract_digits(value)) >= _MIN_DIGITS)
    ).select(
        "text_key",
        "start",
        "end",
        _hash_value(value),
        identifiers.detect_format(value).alias("format"),
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )
    mentions = scratch.table(mentions)
    if seeds is None:
        return mentions.withColumn("listed", lit(None).cast("string"))
    seed_kinds = scratch.table(
        seeds.groupBy(_hash_value(value)).agg(F.max("kind").alias("listed"))
    )
    return scratch.table(join_skewed(mentions, seed_kinds, "value", "left"))


def _hash_value(value: Column) -> Column:
    """Hash a value for comparison, so that no personal data is written to scratch tables."""
    return xxhash64(lower(value)).alias("value")


def _context_patterns(before: Column, after: Column) -> Column:
    left_words, right_words = (
        regexp_extract_all(lower(context), lit(_CONTEXT_WORD_PATTERN), 0)
        for context in (
            right(before, lit(_CONTEXT_CHARACTERS)),
            left(after, lit(_CONTEXT_CHARACTERS)),
        )
    )
    second_last, last = (try_element_at(left_words, lit(index)) for index in (-2, -1))
    first = get(right_words, 0)
    second = get(right_words, 1)
    space = lit(" ")
    patterns = array(
        concat(last, lit(" _")),
        concat(second_last, space, last, lit(" _")),
        concat(last, lit(" _ "), first),
        concat(lit("_ "), first, space, second),
    )
    return array_compact(patterns)


def _bootstrap_patterns(
    mentions: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> DataFrame:
    """Alternate between scoring patterns from their values and values from their patterns."""
    occurrences = mentions.withColumn("pattern", explode("patterns"))
    seed_kind = F.max(coalesce("format", "listed")).alias("seed")
    edges = scratch.table(occurrences.groupBy("pattern", "value").agg(seed_kind))
    is_seed = col("seed").isNotNull()
    seed_trust = is_seed.cast("double")
    labeled_edges = edges.withColumns({"kind": col("seed"), "trust": seed_trust})
    patterns = scratch.table(_confident_patterns(labeled_edges, settings))
    for _ in range(settings.rounds - 1):
        best_pattern = F.max(struct("confidence", "kind"))
        matches_by_value = join_skewed(
            edges.filter(~is_seed), patterns, "pattern"
        ).groupBy("value")
        trust = (settings.damping * best_pattern["confidence"]).alias("trust")
        inferred_labels = scratch.table(
            matches_by_value.agg(best_pattern["kind"].alias("kind"), trust)
        )
        if inferred_labels.count() == 0:
            break
        labeled_edges = join_skewed(
            edges, inferred_labels, "value", "left"
        ).withColumns(
            {"kind": coalesce("seed", "kind"), "trust": coalesce("trust", seed_trust)}
        )
        patterns = scratch.table(_confident_patterns(labeled_edges, settings))
    return patterns


def _confident_patterns(edges: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    Confidence is the top kind's share of the evidence, smoothed with one negative pseudocount.
    """
    kind_stats = edges.groupBy("pattern", "kind").agg(
        F.sum(col("trust").cast("decimal(9, 8)")).cast("double").alias("trust"),
        count("*").alias("support"),
    )
    evidence = F.sum("trust") + settings.unknown_weight * (
        F.sum("support") - F.sum("trust")
    )
    top_kind = F.max(struct("trust", "kind", "support"))
    scored = kind_stats.groupBy("pattern").agg(
        top_kind["kind"].alias("kind"),
        F.round(top_kind["trust"] / (evidence + 1), 6).alias("confidence"),
        top_kind["support"].alias("support"),
    )
    return scored.filter(
        col("kind").isNotNull()
        & (col("support") >= settings.min_support)
        & (col("confidence") >= settings.min_confidence)
    )


def _discover_spans(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return spans with no recognized format that match a seed or a high-confidence pattern."""
    unformatted = mentions.filter(col("format").isNull())
    span_cols = ["text_key", "start", "end"]
    pattern_matches = join_skewed(
        unformatted.select(*span_cols, explode("patterns").alias("pattern")),
        patterns,
        "pattern",
    )
    seed_matches = unformatted.filter(col("listed").isNotNull()).select(
        *span_cols, lit(1.0), "listed"
    )
    candidates = pattern_matches.select(*span_cols, "confidence", "kind").union(
        seed_matches
    )
    return candidates.groupBy(*span_cols).agg(
        F.max(struct("confidence", "kind"))["kind"].alias("kind")
    )
