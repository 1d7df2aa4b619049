"""Tests for tokenization and sequence packing, against `tokenizers` and exhaustive search."""

import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskqueue.llm import bin_completion, jobs, packing
from riskqueue.llm.bin_completion import best_fit_decreasing, count_bins
from riskqueue.llm.tokenizing import load_encoder
from riskqueue.operators.sizing import create_local_df
from tests.helpers import read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_corpus,
    normalize_rows,
    random_text,
    with_clashing_columns,
)


@cache
def definition(name: str = jobs.TOKENIZER) -> str:
    return Path(packing.resolve_tokenizer_path(name)).read_text("utf-8")


@cache
def tokenizer(name: str) -> Tokenizer:
    reference_tokenizer = Tokenizer.from_str(definition(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


def plain_ids(text: str | None, name: str = jobs.TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_chunks(text: str | None, capacity: int) -> list[bytes]:
    ids = np.array([*plain_ids(text), 2], "<u4")
    ends = reversed(range(len(ids), 0, -capacity))
    return [ids[max(end - capacity, 0) : end].tobytes() for end in ends]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by DP over subsets, breaking ties by lowest last-bin load."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        members = [n for n in range(len(lengths)) if subset >> n & 1]
        candidates = [(*best[subset ^ 1 << n], lengths[n]) for n in members]
        best.append(
            min(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
                for n_bins, load, size in candidates
            )
        )
    return best[-1][0]


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def assert_gapless(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    ends = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        ends == sorted_pdf.offset + sorted_pdf.length
    ).all() and ends.max() <= capacity


@hypothesis_settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab 1's.\n\t  é") | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert [ids.tolist() for ids in load_encoder(definition())(texts)] == [
        *map(plain_ids, texts)
    ]


@pytest.mark.parametrize("repeated", [" ", "\n", "a"])
def test_million_character_run_matches_reference_tokenizer(repeated):
    texts = ["a short one", f"before {repeated * 1_100_000}after it"]
    assert [ids.tolist() for ids in load_encoder(definition())(texts)] == [
        *map(plain_ids, texts)
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_special_tokens_are_encoded_as_plain_text(name):
    texts = ["Some Words <|endoftext|>", ""]
    encoded = load_encoder(definition(name))(texts)
    assert [ids.tolist() for ids in encoded] == [
        plain_ids(text, name) for text in texts
    ]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(300):
        lengths = [
            rng.randint(3, rng.choice([14, 30])) for _ in range(rng.randint(0, 10))
        ]
        counts = np.bincount(np.array(lengths, int), minlength=31)
        solution, greedy_bins = bin_completion.pack(counts), best_fit_decreasing(counts)
        assert solution.is_optimal and count_bins(solution.bins) == optimal_bin_count(
            lengths, 30
        )
        assert bin_completion.lower_bound(counts) <= count_bins(solution.bins)
        assert sorted(
            size for pattern, n in solution.bins for size in pattern * n
        ) == sorted(lengths)
        assert all(sum(pattern) <= 30 for pattern, _ in solution.bins)
        loads = sorted(sum(pattern) for pattern, n in greedy_bins for _ in range(n))
        assert loads == reference_best_fit(lengths, 30)
        n_improved += count_bins(solution.bins) < count_bins(greedy_bins)
    assert n_improved > 0


def test_bin_completion_beats_best_fit_on_trillions_of_pieces():
    counts = np.zeros(257, np.int64)
    counts[50:120] = np.random.default_rng(0).integers(10**10, 10**11, 70)
    bins = bin_completion.pack(counts, max_steps=500).bins
    packed_counts = Counter()
    for pattern, repeats in bins:
        packed_counts.update(
            {length: n * repeats for length, n in Counter(pattern).items()}
        )
    assert [packed_counts[length] for length in range(257)] == counts.tolist()
    assert count_bins(bins) < 0.97 * count_bins(best_fit_decreasing(counts))


def test_job_matches_reference_chunks_and_uses_no_more_sequences_than_best_fit(
    spark, tiny_dir
):
    packed_pdf = jobs.pack_documents(spark, tiny_dir).toPandas()
    expected = []
    for row in read_table_rows(tiny_dir, "documents"):
        start = 0
        for piece_index, ids in enumerate(reference_chunks(row["text"], 1024)):
            expected.append(
                (row["doc_id"], piece_index, start, len(ids) // 4, zlib.crc32(ids))
            )
            start += len(ids) // 4
    assert sorted(packed_pdf.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert_gapless(packed_pdf, 1024)
    assert packed_pdf.sequence_id.nunique() <= len(
        reference_best_fit(list(packed_pdf.length), 1024)
    )


def test_sequences_round_trip_token_ids_of_edge_case_rows(spark, many_tasks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same")] * 40,
        (7, " a" * 63),
        (7, random_text(60_000, 1)),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    pieces_df = packing.tokenize_and_split(
        docs, packing.resolve_tokenizer_path(jobs.TOKENIZER), 64, end_id=2
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    actual = []
    assert_gapless(packed_df.toPandas(), 64)
    for row in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual += [
            (doc_id, chunk.tobytes())
            for doc_id, chunk in zip(row.doc_ids, chunks, strict=True)
        ]
    expected = [
        (doc_id, ids) for doc_id, text in rows for ids in reference_chunks(text, 64)
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_handles_empty_corpus_and_rejects_oversized_pieces(spark):
    assert jobs.packing_manifest(make_corpus(spark, [])).collect() == []
    pieces_df = create_local_df(
        spark, [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_pieces(pieces_df, 8)
