"""Tests for license detection, using texts with injected license notices."""

import re
import textwrap

import numpy as np
import pytest

from riskqueue.llm import jobs
from riskqueue.llm.alignment import window_minima
from riskqueue.llm.license_templates import TEMPLATES
from riskqueue.llm.licenses import scan_licenses
from tests.helpers import read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    normalize_rows,
    random_text,
    with_clashing_columns,
)


def strip_brackets(template: str) -> str:
    return template.replace("[", "").replace("]", "")


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(n, n)}\n{strip_brackets(template)}\nand so on"
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    matches = sorted(
        row[:3] for row in scan_licenses(make_corpus(spark, enumerate(texts))).collect()
    )
    assert matches == [(doc_id, name, 1) for doc_id, (name, _) in enumerate(TEMPLATES)]


def test_reports_coverage_and_span_of_edited_license_in_comment(spark):
    edited = replace_words(strip_brackets(TEMPLATES[0][1]), range(20, 150, 25))
    edited = edited.replace(
        "copyright holders", "copyright holders (Example Ltd and its staff)"
    )
    comment = textwrap.indent(textwrap.fill(edited.upper(), 60), " * ")
    text = f"\U0001f600 {random_text(80, 1)}\n{comment}\n{random_text(80, 2)}"
    (match,) = scan_licenses(make_corpus(spark, [(1, text)])).collect()
    assert match.license == "MIT" and 0.95 < match.coverage < 0.97
    assert text[match.start : match.end] == comment.strip(" *.")


def get_license_text(license_name: str) -> str:
    return " ".join(
        strip_brackets(
            next(template for name, template in TEMPLATES if name == license_name)
        ).split()
    )


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
def test_license_with_inserted_text_is_a_single_full_match(spark, name):
    def insert_filler(positions: list[int], n_words: int) -> str:
        words = get_license_text(name).split()
        for position in positions:
            words[position] += f" {random_text(n_words, position)}"
        return " ".join(words)

    cases = [([85], 70), ([85], 5000), ([40, 80, 120], 40), ([11, 60, 145], 200)]
    texts = [insert_filler(*case) for case in cases]
    matches = (
        scan_licenses(make_corpus(spark, enumerate(texts)))
        .drop("matched_words")
        .collect()
    )
    assert sorted(matches) == [
        (doc_id, name, 1, 0, len(text) - 1) for doc_id, text in enumerate(texts)
    ]


def test_long_license_excerpt_reports_partial_coverage(spark):
    grant, disclaimer_start, disclaimer_rest = get_license_text("MIT").partition(
        "The software is provided"
    )
    conditions = get_license_text("BSD-2-Clause").partition(
        "This software is provided"
    )[0]
    texts = [
        grant,
        disclaimer_start + disclaimer_rest,
        f"{disclaimer_start}{disclaimer_rest} {random_text(200, 1)} {grant}",
        conditions,
    ]
    matches = sorted(
        row[:4]
        for row in scan_licenses(make_corpus(spark, enumerate(texts), 1)).collect()
    )
    assert matches[:2] == [(0, "MIT", 87 / 163, 87), (2, "MIT", 87 / 163, 87)]
    n_excerpt_words, n_license_words = (
        len(re.findall(r"\w+", text))
        for text in (conditions, get_license_text("BSD-2-Clause"))
    )
    assert matches[2:] == [
        (3, "BSD-2-Clause", n_excerpt_words / n_license_words, n_excerpt_words)
    ]


def test_chaining_does_not_merge_repeated_or_nested_matches(spark):
    mit_text = get_license_text("MIT")
    filler = random_text(100, 1)
    grant, disclaimer_start, disclaimer_rest = mit_text.partition(
        "The software is provided"
    )
    texts = [
        f"{grant} {filler} {grant} {filler} {mit_text} {mit_text}",
        f"{grant} {filler} {get_license_text('ISC')} {filler} {disclaimer_start}{disclaimer_rest}",
    ]
    matches = (
        scan_licenses(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id", "start")
        .collect()
    )
    repeated_matches = [(0, "MIT", coverage) for coverage in (87 / 163, 87 / 163, 1, 1)]
    assert [row[:3] for row in matches] == [
        *repeated_matches,
        (1, "MIT", 1),
        (1, "ISC", 1),
    ]


def test_similar_text_without_key_phrase_does_not_match(spark):
    texts = [
        "Released under the Zlib License.",
        "Licensed under the Apache License, Version 1.0.",
        "Not all the rights were reserved.",
        strip_brackets(TEMPLATES[0][1])[:400],
    ]
    assert scan_licenses(make_corpus(spark, enumerate(texts))).collect() == []


def test_job_finds_every_license_notice(spark, small_dir):
    expected = [
        (row["doc_id"], name, row["text"].index(strip_brackets(template)))
        for row in read_table_rows(small_dir, "documents")
        for name, template in TEMPLATES
        if strip_brackets(template) in row["text"]
    ]
    matches = (
        jobs.license_matches(spark, small_dir)
        .select("doc_id", "license", "start")
        .collect()
    )
    assert sorted(matches) == sorted(expected) != []


def test_handles_edge_case_rows_and_custom_templates(spark):
    notice = "For internal use only"
    filler = random_text(150_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, notice)] * 2,
        (9, f"{notice} {filler} {notice}"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    matches_df = scan_licenses(docs, [("A", notice), ("B", notice)]).select(
        "doc_id", "license", "start"
    )
    expected = [
        (None, "A", 0),
        (None, "A", 0),
        (9, "A", 0),
        (9, "A", len(notice + filler) + 2),
    ]
    assert normalize_rows(matches_df.collect()) == normalize_rows(expected)
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(make_corpus(spark, []), [("Short", "public domain")])


def test_winnowing_selects_minimum_of_each_window():
    values = np.array([5, 3, 4, 6, 7, 1, 9, 8])
    text_indices = np.array([0, 0, 0, 0, 0, 0, 2, 2])
    assert values[window_minima(values, text_indices, 3)].tolist() == [3, 4, 1, 8]
