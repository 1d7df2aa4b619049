"""Tests for the Chosen Path similarity join, using a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from riskqueue.llm import chosen_paths, jobs, shingles
from riskqueue.llm.chosen_paths import JoinSettings
from riskqueue.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.helpers import read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    split_lowercase_words,
    random_text,
    with_clashing_columns,
)


def brute_force_similar_pairs(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[tuple, float]:
    shingle_sets = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, text in sorted(texts.items())
        if (words := split_lowercase_words(text))
    }
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if min(len(left), len(right)) / max(len(left), len(right)) >= threshold:
            n_shared = len(left & right)
            similarities[left_id, right_id] = n_shared / (
                len(left) + len(right) - n_shared
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    pairs = brute_force_similar_pairs(texts)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in pairs:
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(clusters[doc_id]), sum(doc_id in pair for pair in pairs))
        for doc_id in sorted(texts)
    ]


def test_job_matches_brute_force_clusters(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert sorted(
        jobs.near_duplicates(spark, small_dir).collect()
    ) == brute_force_clusters(texts)


def test_tiling_large_buckets_does_not_drop_or_duplicate_pairs(spark, large_lookups):
    rng = random.Random(1)
    original = random_text(120, seed=0)
    texts = [
        replace_words(original, rng.sample(range(120), 1 + n % 2), f"v{n}x")
        for n in range(60)
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                *[original] * 40,
                *(random_text(50, seed) for seed in range(1, 20)),
            ]
        )
    )
    settings = JoinSettings(bucket_sets=40, block_sets=8)
    clusters_df = cluster_near_duplicates(make_corpus(spark, texts.items()), settings)
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts)


def test_runs_extra_repetitions_when_shared_passage_forces_deep_splits(
    spark, monkeypatch
):
    descend_calls = []
    original_descend = chosen_paths._descend
    monkeypatch.setattr(
        chosen_paths,
        "_descend",
        lambda *args: descend_calls.append(args[1]) or original_descend(*args),
    )
    originals = [
        f"{random_text(64, seed=0)} {random_text(40, seed)}" for seed in range(1, 301)
    ]
    texts = dict(
        enumerate([*originals, *(replace_words(text, [75, 90]) for text in originals)])
    )
    settings = JoinSettings(recall=0.95, bucket_sets=20)
    pairs_df, members_df = find_similar_pairs(
        make_corpus(spark, texts.items()), settings
    )
    similarities = {
        (left, right): similarity for left, right, similarity in pairs_df.collect()
    }
    assert (
        similarities.items() <= brute_force_similar_pairs(texts).items()
        and pairs_df.count() == len(similarities) >= 0.95 * 300
    )
    assert members_df.filter("doc_id = set_id").count() == 600
    assert len(descend_calls) > 1


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    base_text = random_text(14, seed=1)
    huge_text = random_text(150_000, seed=2)
    regular_texts = [
        base_text,
        base_text.rsplit(" ", 2)[0],
        huge_text,
        replace_words(huge_text, [7]),
        "Two Words",
        "two\nwords",
    ]
    texts = dict(
        enumerate([*regular_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-3)
    )
    rows = [
        *texts.items(),
        (-3, base_text),
        (-3, base_text, None, None),
        (None, base_text),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    expected = brute_force_clusters(texts)
    assert brute_force_similar_pairs(texts)[-3, -2] == 0.8
    assert sorted(cluster_near_duplicates(docs).collect()) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[1] for row in expected}
    )


def test_duplicate_doc_id_is_treated_as_one_document(spark):
    docs = make_corpus(
        spark,
        [(1, random_text(30, 1)), (1, random_text(30, 2)), (2, random_text(30, 3))],
    )
    assert sorted(cluster_near_duplicates(docs).collect()) == [(1, 1, 0), (2, 2, 0)]


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_minhash_match_rate_estimates_jaccard_similarity():
    originals = [random_text(104, seed) for seed in range(300)]
    shingle_sets = shingles.shingle_sets(
        [*originals, *(replace_words(text, [30, 60]) for text in originals)], 5
    )
    sketches = shingles.minhash_sketches(shingle_sets, seed=1)
    match_rates = (sketches[:300] == sketches[300:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(90 / 110, abs=0.01)
    assert match_rates.std() == pytest.approx(np.sqrt(90 * 20 / 110**2 / 128), rel=0.15)


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)
