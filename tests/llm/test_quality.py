"""Tests for quality rules: counts against brute force, cutoffs on known low-quality documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskqueue.llm import jobs, jobs_sql, quality
from tests.helpers import assert_same_table, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    run_corpus_sql,
    normalize_rows,
    random_text,
    split_words,
    with_clashing_columns,
)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def text_with_symbols(seed: int, n_symbols: int) -> str:
    return random_text(100, seed).replace(" ", "# ", n_symbols)


def test_quality_job_matches_sql_counts_and_labels(spark, small_dir):
    verdicts = jobs.quality_verdicts(spark, small_dir).toArrow()
    expected = run_corpus_sql(jobs_sql.TEXT_COUNTS_SQL, small_dir)
    assert_same_table(verdicts.select(expected.schema.names), expected)
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in verdicts.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_table_rows(small_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) > 0.98
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.1
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "<é ", "\n", "a\r\n"], k=90)) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab c " * 4 + "a bc " * 4,
        f"{random_text(100_000, 1)} {random_text(50, 1)}",
    ]
    counts = quality.compute_text_counts(make_corpus(spark, enumerate(texts))).collect()
    assert [row[3:8] for row in counts] == list(map(plain_counts, texts))


def test_cutoffs_are_per_group_with_fallback_for_small_groups(spark, large_lookups):
    groups = (
        [("en", "news", 0)] * 200 + [("en", "forum", 40)] * 60 + [(None, None, 40)] * 60
    )
    rows = [
        (n, text_with_symbols(n, base_symbols + n % 5), *group)
        for n, (*group, base_symbols) in enumerate(groups)
    ]
    probe_groups = [
        ("en", "news"),
        ("en", "forum"),
        ("en", "tiny"),
        (None, "tiny"),
        ("xx", "tiny"),
    ]
    rows += [
        (1000 + n, text_with_symbols(0, 40), *group)
        for n, group in enumerate(probe_groups)
    ]
    rows.append((2000, random_text(100, 0).upper(), "xx", "tiny"))
    verdicts = index_by_doc_id(quality.assess_quality(make_corpus(spark, rows)))
    failed_rules = {
        doc_id: row.failed_rules for doc_id, row in verdicts.items() if not row.kept
    }
    assert failed_rules == {1000: ["symbols"], 1002: ["symbols"], 2000: ["capitals"]}


def test_merged_sketches_match_single_sketch_and_approximate_quartiles(spark):
    counts = quality.compute_text_counts(
        make_corpus(spark, [(n, text_with_symbols(n, n)) for n in range(1, 81)])
    )
    partial_sketches = [
        quality.build_signal_sketches(counts.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged = quality.merge_sketches(
        partial_sketches[0].union(partial_sketches[1]), ["lang", "source"]
    )
    assert sorted(merged.collect()) == sorted(
        quality.build_signal_sketches(counts).collect()
    )
    (row,) = quality.compute_cutoffs(merged, spread=1).collect()
    assert row.limits.symbols.high == pytest.approx(0.6 + (0.6 - 0.2), rel=0.015)


def test_every_edge_case_row_gets_a_verdict(spark):
    valid_rows = [
        (1, random_text(20, 1)),
        (1, random_text(20, 1)),
        (None, random_text(30, 2), None, None),
    ]
    docs = with_clashing_columns(
        make_corpus(
            spark, [*valid_rows, *enumerate([random_text(19, 3), *EDGE_CASE_TEXTS], 2)]
        )
    )
    verdicts = quality.assess_quality(docs)
    assert (
        verdicts.filter("base_failed AND NOT kept").count() == len(EDGE_CASE_TEXTS) + 1
    )
    assert normalize_rows(verdicts.filter("kept").select("doc_id").collect()) == [
        (1,),
        (1,),
        (None,),
    ]
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1]


def test_empty_corpus_returns_no_verdicts(spark):
    assert quality.assess_quality(make_corpus(spark, [])).collect() == []
