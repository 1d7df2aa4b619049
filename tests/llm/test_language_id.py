"""Tests for language identification: held-out accuracy and reference checks of each component."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskqueue.llm import ftrl, jobs, language_id
from riskqueue.llm.language_id import TrainingSettings, fit_language_identifier
from tests.helpers import read_table_rows, settings
from tests.llm.helpers import (
    index_by_doc_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)

ALPHABETS = {"aa": "aeioubcdfg", "bb": "aeioumnprs", "cc": "абвгдежзик"}


def make_labelled_rows() -> list[tuple]:
    langs = list(ALPHABETS) * 40
    return [
        (seed, random_text(30, seed, ALPHABETS[lang]), lang)
        for seed, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled words", None),
    ]
    return fit_language_identifier(
        with_clashing_columns(
            make_corpus(spark, make_labelled_rows() * 2 + edge_case_rows)
        )
    )


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, small_dir):
    predictions = index_by_doc_id(jobs.identify_languages(spark, small_dir))
    rows = [
        row
        for row in read_table_rows(small_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    accuracy = np.mean(
        [predictions[row["doc_id"]].lang_pred == row["lang"] for row in rows]
    )
    assert accuracy > 0.98
    confidence = np.mean([predictions[row["doc_id"]].score for row in rows])
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_edge_case_rows_are_classified_on_full_text(spark, identifier):
    mixed_language_text = f"{random_text(2000, 500, ALPHABETS['aa'])} {random_text(100_000, 501, ALPHABETS['cc'])}"
    texts = [
        None,
        "",
        "12 34 !?",
        mixed_language_text,
        random_text(20, 502, ALPHABETS["bb"]).upper(),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [(None, text, "aa") for text in texts * 2])
    )
    predictions = identifier.identify(docs).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
    ] * 2
    assert [row.score > 0.9 for row in predictions] == [
        False,
        False,
        False,
        True,
        True,
    ] * 2
    confident_df = identifier.keep_confident(docs, languages=["bb"])
    assert (
        confident_df.columns == docs.columns
        and [row.text for row in confident_df.collect()] == texts[-1:] * 2
    )


def test_regularization_produces_sparse_weights(identifier):
    assert identifier.languages == list(ALPHABETS)
    seen_mask = identifier.idf < identifier.idf.max()
    assert 0 < (identifier.weights[:, seen_mask] != 0).mean() < 0.5
    assert not identifier.weights[:, ~seen_mask].any()


def test_fit_is_independent_of_partitioning_and_computes_idf_on_full_corpus(spark):
    training_settings = TrainingSettings(rows_per_language=16)
    docs = make_corpus(spark, make_labelled_rows())
    model, repartitioned_model = (
        fit_language_identifier(df, training_settings)
        for df in (docs, docs.repartition(5))
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-5)
    counts = language_id.term_counts([row[1] for row in make_labelled_rows()])
    doc_frequencies = np.bincount(counts.features, minlength=len(model.idf))
    np.testing.assert_allclose(
        model.idf[1:], 1 + np.log(121 / (1 + doc_frequencies[1:])), rtol=1e-6
    )


def test_fit_is_independent_of_arrow_batch_size(spark):
    docs = make_corpus(spark, make_labelled_rows())
    default_model = fit_language_identifier(docs)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "600"}):
        small_batch_model = fit_language_identifier(docs)
    np.testing.assert_array_equal(default_model.weights, small_batch_model.weights)
    assert default_model.temperature == small_batch_model.temperature


def test_predicts_undetermined_when_trained_without_labels(spark, identifier):
    docs = make_corpus(spark, [(1, "some words")])
    for training_docs in (make_corpus(spark, []), docs.withColumn("lang", lit(None))):
        (row,) = fit_language_identifier(training_docs).identify(docs).collect()
        assert (row.lang_pred, row.score) == ("und", 0)
    assert identifier.identify(make_corpus(spark, [])).collect() == []


def test_term_counts_match_padded_character_ngrams():
    rows = language_id.term_counts(["other", "Abab, ab", ""])
    padded = "   abab  ab   "
    ngram_counts = Counter(
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded) - 3)
    )
    expected = sorted(count for ngram, count in ngram_counts.items() if ngram.strip())
    assert sorted(rows.take(np.array([1])).values) == expected
    assert rows.bounds[2] == rows.bounds[3]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    losses = ftrl.temperature_losses(3 * logits, labels, doubt=0)
    assert losses["temperature"][np.argmin(losses["loss"])] == pytest.approx(
        3, rel=0.06
    )


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(1)
    optimizer = ftrl.FtrlOptimizer(l1=0, l2=0, batch_rows=1)
    inputs = rng.normal(size=(30, 4))
    labels = rng.integers(3, size=30)
    rows = ftrl.SparseRows(np.arange(31) * 4, np.tile(np.arange(4), 30), inputs.ravel())
    state = np.zeros((2, 3, 4))
    weights = np.zeros((3, 4))
    squared_gradient_sum = np.zeros((3, 4))
    optimizer.learn(state, rows, labels)
    for row, label in zip(inputs, labels):
        exp_logits = np.exp(weights @ row)
        gradient = np.outer(exp_logits / exp_logits.sum() - np.eye(3)[label], row)
        squared_gradient_sum += gradient**2
        weights -= (
            optimizer.alpha
            / (optimizer.beta + np.sqrt(squared_gradient_sum))
            * gradient
        )
    np.testing.assert_allclose(optimizer.weights(state), weights, atol=1e-4)
