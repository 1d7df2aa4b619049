"""Tests for benchmark decontamination, using a full Smith-Waterman reference and injected copies."""

import random
import re

import numpy as np
import pytest

from riskqueue.llm import alignment, jobs
from riskqueue.llm.alignment import GAP, MATCH, MISMATCH, PassageIndex
from riskqueue.llm.decontamination import (
    MatchSettings,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from riskqueue.llm.words import Words, plain_words
from riskqueue.operators.sizing import create_local_df
from tests.helpers import read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    replace_words,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_text(40, seed=100)


def best_local_alignment_score(left: list[str], right: list[str]) -> int:
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for row, column in np.ndindex(len(left), len(right)):
        diagonal_score = table[row, column] + (
            MATCH if left[row] == right[column] else MISMATCH
        )
        gap_score = max(table[row, column + 1], table[row + 1, column]) + GAP
        table[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return table.max()


def items(spark, rows):
    return create_local_df(spark, rows, jobs.SCHEMAS["benchmark"])


def test_banded_alignment_matches_full_smith_waterman():
    rng = random.Random(0)
    texts = [rng.choices("abcdef", k=rng.randint(1, 16)) for _ in range(40)]
    joined = [" ".join(text) for text in texts]
    passages = Words.of(joined[:8], plain_words())
    documents = Words.of(joined, plain_words())
    alignments = PassageIndex.of(
        passages, 1, np.ones(len(passages.hashes), bool)
    ).align(documents)
    best_scores = np.zeros((8, 40), int)
    all_words = [word for text in texts for word in text]
    np.maximum.at(
        best_scores,
        (alignments.passage, documents.owners[alignments.first]),
        alignments.score,
    )
    assert best_scores.tolist() == [
        [best_local_alignment_score(query, text) for text in texts]
        for query in texts[:8]
    ]
    for passage, start, end, score, _ in zip(*alignments):
        assert best_local_alignment_score(texts[passage], all_words[start:end]) == score


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    item_texts = [
        normalize(row["text"]) for row in read_table_rows(small_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in item_texts)
        for doc_id, text in texts.items()
    }
    report = index_by_doc_id(jobs.benchmark_contamination(spark, small_dir))
    assert {doc_id: row.n_items for doc_id, row in report.items()} == expected and any(
        expected.values()
    )


def test_flags_edited_copies_but_not_incidental_overlaps(spark):
    words = BENCHMARK_ITEM.split()
    copies = [
        BENCHMARK_ITEM.upper().replace(" ", ", “"),
        replace_words(BENCHMARK_ITEM, range(3, 38, 4)),
        " ".join([*words[:12], random_text(6, 1), *words[12:25], *words[30:]]),
        " ".join(words[5:18]),
    ]
    clean = [" ".join(words[:7]), " ".join(sorted(words)), random_text(40, 2)]
    texts = [
        f"\U0001f600 {random_text(50, 3)} {snippet} {random_text(50, 4)}"
        for snippet in (*copies, *clean)
    ]
    report = index_by_doc_id(
        contamination_report(
            make_corpus(spark, enumerate(texts)), items(spark, [(7, BENCHMARK_ITEM)])
        )
    )
    assert [report[doc_id].contaminated for doc_id in range(7)] == [True] * 4 + [
        False
    ] * 3
    assert [
        texts[doc_id][report[doc_id].start : report[doc_id].end] for doc_id in range(4)
    ] == copies
    assert (report[0].item_id, report[0].score, report[1].matched_words) == (7, 1, 31)


def test_finds_edited_item_when_every_document_is_a_copy(spark):
    docs = make_corpus(
        spark,
        [
            (doc_id, replace_words(BENCHMARK_ITEM, range(5, 40, 6)))
            for doc_id in range(300)
        ],
    )
    assert find_overlaps(docs, items(spark, [(1, BENCHMARK_ITEM)])).count() == 300


def test_shared_instruction_alone_is_not_a_match(spark):
    rows = [
        (item_id, f"{random_text(15, 900)} {random_text(30, item_id)}")
        for item_id in range(150)
    ]
    docs = make_corpus(
        spark, [(1, f"{random_text(15, 900)} {random_text(30, 901)}"), (2, rows[70][1])]
    )
    assert [row[:3] for row in find_overlaps(docs, items(spark, rows)).collect()] == [
        (2, 70, 1)
    ]


@pytest.mark.parametrize("n_items", [100, 101])
def test_finds_passage_shared_by_many_items(spark, n_items):
    passage = random_text(200, 900)
    benchmark_df = items(
        spark,
        [
            (item_id, f"{passage} {random_text(10, item_id)}")
            for item_id in range(n_items)
        ],
    )
    excerpt = " ".join(passage.split()[50:70])
    docs = make_corpus(
        spark,
        enumerate(
            [passage, f"{passage} {random_text(10, 70)}", excerpt, random_text(9, 901)]
        ),
    )
    report = index_by_doc_id(contamination_report(docs, benchmark_df))
    assert [
        (report[doc_id].n_items, report[doc_id].item_id, report[doc_id].score)
        for doc_id in range(3)
    ] == [
        (n_items, 0, 200 / 210),
        (n_items, 70, 1),
        (n_items, 0, 20 / 210),
    ]
    assert [row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()] == [
        3
    ]


def test_finds_copy_when_shared_instruction_is_the_only_seed(spark):
    rows = [
        (item_id, f"{random_text(15, 900)} {random_text(30, item_id)}")
        for item_id in range(150)
    ]
    docs = make_corpus(spark, [(1, replace_words(rows[70][1], range(15, 45, 3)))])
    (overlap,) = find_overlaps(docs, items(spark, rows)).collect()
    assert (overlap.item_id, overlap.matched_words) == (70, 35)


def test_detects_shared_instruction_across_blocks(spark):
    rows = [
        (item_id, f"{random_text(15, 900)} {random_text(30, item_id)}")
        for item_id in range(120)
    ]
    docs = make_corpus(
        spark, [(1, f"{random_text(15, 900)} {random_text(30, 901)}"), (2, rows[70][1])]
    )
    overlaps_df = find_overlaps(
        docs, items(spark, rows), MatchSettings(block_bytes=28_000)
    )
    assert [row[:3] for row in overlaps_df.collect()] == [(2, 70, 1)]


def test_batched_alignment_matches_per_passage_alignment(monkeypatch):
    def build_index(passages: list[str]) -> PassageIndex:
        words = Words.of(passages, plain_words())
        return PassageIndex.of(words, 3, np.ones(len(words.ngrams(3)[0]), bool))

    passages = [
        f"{random_text(n % 3, n)} {replace_words(BENCHMARK_ITEM, [n % 5])} {random_text(n, n)}"
        for n in range(20)
    ]
    texts = [
        BENCHMARK_ITEM,
        "",
        f"{passages[7]} {random_text(90, 50)} {passages[12]}",
        BENCHMARK_ITEM[:90],
        BENCHMARK_ITEM[:30],
    ]
    documents = Words.of(texts, plain_words())
    expected = {
        (passage_id, *row[1:])
        for passage_id, passage in enumerate(passages)
        for row in zip(*build_index([passage]).align(documents, 4))
    }
    for n_hits in (7, 100_000):
        monkeypatch.setattr(alignment, "_HITS_AT_ONCE", n_hits)
        assert set(zip(*build_index(passages).align(documents, 4))) == expected
        batches = build_index(passages).align_in_batches(documents, 4, min_score=77)
        high_scoring = {row for batch in batches for row in zip(*batch)}
        assert high_scoring == {row for row in expected if row[3] >= 77} != set()


def test_finds_all_items_across_multiple_blocks(spark):
    rows = [(item_id, random_text(20, item_id)) for item_id in range(12)]
    overlaps_df = find_overlaps(
        make_corpus(spark, rows), items(spark, rows), MatchSettings(block_bytes=900)
    )
    assert sorted(row[:3] for row in overlaps_df.collect()) == [
        (n, n, 1) for n in range(12)
    ]


def test_handles_edge_case_documents_and_items(spark, large_lookups):
    tied_items = [(9, BENCHMARK_ITEM), (8, BENCHMARK_ITEM), (8, BENCHMARK_ITEM)]
    benchmark_df = items(
        spark, [*tied_items, (None, random_text(9, 5)), *enumerate(EDGE_CASE_TEXTS)]
    )
    rows = [
        (20, f"{random_text(150_000, 6)} {BENCHMARK_ITEM}"),
        (21, random_text(9, 5)),
        (21, "clean"),
        (None, BENCHMARK_ITEM),
    ]
    docs = with_clashing_columns(
        make_corpus(spark, [*rows, *enumerate(EDGE_CASE_TEXTS), (0, None)])
    )
    report = index_by_doc_id(
        contamination_report(
            docs, benchmark_df.selectExpr("*", "0 doc_id", "0 shard_id")
        )
    )
    flagged = {
        doc_id: (row.n_items, row.item_id)
        for doc_id, row in report.items()
        if row.contaminated
    }
    assert (
        flagged == {20: (2, 8), 21: (1, None)}
        and len(report) == len(EDGE_CASE_TEXTS) + 2
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        0,
        *range(len(EDGE_CASE_TEXTS)),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            make_corpus(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    for rows in ([], [(1, "?!")]):
        assert (
            drop_contaminated(
                make_corpus(spark, [(1, BENCHMARK_ITEM)]), items(spark, rows)
            ).count()
            == 1
        )
