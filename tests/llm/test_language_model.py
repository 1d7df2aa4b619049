"""Tests for the Bloom filter language model, using a reference model with exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskqueue.llm import bloom, jobs, jobs_sql, language_model
from riskqueue.llm.language_model import fit_language_model
from tests.helpers import assert_same_table, read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    run_corpus_sql,
    split_lowercase_words,
    random_text,
    with_clashing_columns,
)


class ReferenceTrigramModel:
    """Interpolated trigram model with exact in-memory counts and an absolute discount of 1."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            ngram
            for text in texts
            for token_ngrams in self.ngrams(text)
            for ngram in token_ngrams
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.n_tokens = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    @staticmethod
    def ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [None, *split_lowercase_words(text), None]
        return [
            [tuple(tokens[end - size : end]) for size in (1, 2, 3) if size <= end]
            for end in range(2, len(tokens) + 1)
        ]

    def score(self, text: str | None, order: int = 3) -> float:
        log_prob = 0.0
        for unigram, *higher_order_ngrams in self.ngrams(text):
            prob = (self.counts[unigram] + 0.1) / (
                self.n_tokens + 0.1 * (self.followers[()] + 1)
            )
            for ngram in higher_order_ngrams[: order - 1]:
                if n_followers := self.followers[ngram[:-1]]:
                    discounted_count = max(self.counts[ngram] - 1, 0)
                    prob = (discounted_count + n_followers * prob) / self.counts[
                        ngram[:-1]
                    ]
            log_prob += math.log10(prob)
        return log_prob


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, unseen_keys = rng.integers(1 << 64, size=(2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(1.5, len(keys) - 1), 1 << 45)
    segment_ids = bloom.assign_segments(keys, 4)
    segments = {
        n: bloom.build_segment(keys[segment_ids == n], counts[segment_ids == n])
        for n in range(4)
    }
    count_filter = bloom.CountFilter.of(
        ((n, segment.tobytes()) for n, segment in segments.items()), 4
    )
    errors = count_filter.levels(keys) - bloom.quantize(counts)
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (count_filter.levels(unseen_keys) > 0).mean() < 0.02
    assert (
        np.abs(np.log2(bloom.DEQUANTIZED_COUNTS[bloom.quantize(counts)] / counts)).max()
        <= 0.5
    )


def test_job_returns_exact_unigram_scores_and_approximate_trigram_scores(
    spark, tiny_dir
):
    scores_df = jobs.language_model_scores(spark, tiny_dir)
    expected = run_corpus_sql(jobs_sql.WORD_SCORES_SQL, tiny_dir)
    assert_same_table(scores_df.select(*expected.schema.names).toArrow(), expected)

    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    reference = ReferenceTrigramModel(
        [text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 10]
    )
    scores_pdf = scores_df.toPandas()
    errors = (
        scores_pdf.score
        - [reference.score(texts[doc_id]) for doc_id in scores_pdf.doc_id]
    ).abs()
    assert errors.sum() / scores_pdf.n_tokens.sum() < 0.04
    held_out = scores_pdf[scores_pdf.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_scores_depend_on_word_order_and_match_without_broadcast(spark, large_lookups):
    sentences = [random_text(8, seed) for seed in range(40)]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(sentences, k=10)) for _ in range(61)]
    model = fit_language_model(
        make_corpus(spark, enumerate(texts[1:])), segment_bytes=8000
    )
    docs = make_corpus(
        spark, enumerate([texts[0], " ".join(reversed(texts[0].split())), None])
    )
    broadcast_scores = index_by_doc_id(model.score(docs))
    assert broadcast_scores[0].base_score == pytest.approx(
        broadcast_scores[1].base_score
    )
    assert (
        broadcast_scores[0].score > broadcast_scores[0].base_score / 3
        and broadcast_scores[1].score < broadcast_scores[1].base_score
    )
    join_scores = index_by_doc_id(
        model.score(docs, max_broadcast_bytes=0, common_words=5)
    )
    for doc_id, row in broadcast_scores.items():
        assert tuple(join_scores[doc_id]) == pytest.approx(tuple(row))


@pytest.mark.parametrize("share", [0.5, 0.08, 0])
def test_large_filters_give_same_scores_without_exploding_tokens(
    spark, monkeypatch, share
):
    sentences = [random_text(8, seed) for seed in range(200)]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(sentences, k=40)) for _ in range(60)]
    docs = make_corpus(spark, enumerate([*texts, random_text(300, 999), None]))
    model = fit_language_model(docs.where("doc_id < 50"), segment_bytes=40_000)
    broadcast_scores = index_by_doc_id(model.score(docs))
    filter_bytes = sum(
        len(row.words) for filter_df in model.filters for row in filter_df.collect()
    )
    original_map_batches = language_model.map_batches
    row_counts = []

    def map_and_count(*args):
        row_counts.append((mapped_df := original_map_batches(*args)).count())
        return mapped_df

    monkeypatch.setattr(language_model, "map_batches", map_and_count)
    assert (
        index_by_doc_id(
            model.score(docs, max_broadcast_bytes=int(share * filter_bytes))
        )
        == broadcast_scores
    )
    assert max(row_counts) < model.n_tokens / 10
    assert (len(row_counts) == 1) == (share == 0.5)


def test_edge_case_rows_are_each_scored_on_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, "x " * 400_000 + "last", "X x", "X x"]
    rows = [(None if i == 3 else min(i, 8), text) for i, text in enumerate(texts)]
    docs = with_clashing_columns(make_corpus(spark, rows))
    reference = ReferenceTrigramModel(texts)
    scores_pdf = (
        fit_language_model(docs).score(docs).toPandas().sort_values("base_score")
    )
    assert list(scores_pdf.base_score) == pytest.approx(
        sorted(reference.score(text, 1) for text in texts)
    )
    assert (
        scores_pdf.n_known == scores_pdf.n_tokens
    ).all() and scores_pdf.n_tokens.sum() == reference.n_tokens
    assert np.isfinite(scores_pdf.score).all() and (scores_pdf.score <= 0).all()


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).collect() == []
    (row,) = model.score(make_corpus(spark, [(1, "two words")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0))
