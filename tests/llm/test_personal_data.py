"""Tests for PII detection, using Python regexes as a reference. All identifiers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from riskqueue.llm import identifiers, jobs
from riskqueue.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from riskqueue.operators.sizing import create_local_df
from tests.helpers import read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_corpus,
    normalize_rows,
    with_clashing_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def make_chained_contexts() -> list[str]:
    """Return texts that require multiple bootstrapping rounds.

    The seed phone numbers yield the "ring me" pattern. Its nonstandard matches then
    yield the "hotline" pattern, which finds one more number.
    """
    return [
        "hotline 700-9999",
        "order 12345678 has shipped",
        *(f"ring me +1 555 010 {n:04d}" for n in range(30)),
        *(f"ring me 555-{n:04d}" for n in range(8)),
        *(f"hotline 555-{n:04d}" for n in range(8)),
        *["order +1 555 777 0000 has shipped"] * 50,
    ]


def test_job_reports_reference_pii_spans(spark, small_dir):
    results = index_by_doc_id(jobs.personal_data_spans(spark, small_dir))
    for row in read_table_rows(small_dir, "documents"):
        expected_spans, actual = plain_spans(row["text"]), results[row["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert actual[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in PII_PATTERNS
        )
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in actual.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_formatted_spans_match_reference_regexes(spark):
    fragments = [
        *"@.+- (_a7\n\U0001f600",
        "a@b.c",
        "0255.",
        "256.",
        "1.2.",
        "4" + "1" * 15,
        "+1 55",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=14)) for _ in range(4000)),
    ]
    spans_df = make_corpus(spark, enumerate(texts)).select(
        identifiers.formatted_spans(col("text"))
    )
    expected = list(map(plain_spans, texts))
    assert [row[0] for row in spans_df.collect()] == expected
    assert {span[0] for spans in expected for span in spans} == set(PII_PATTERNS)


def test_bootstrapping_discovers_unseen_identifiers_from_context(spark, large_lookups):
    docs = make_corpus(spark, enumerate(make_chained_contexts()))
    results = index_by_doc_id(find_personal_data(docs))
    assert (
        results[0].discovered_spans == [("phone", 8, 16)]
        and results[0].formatted_spans == []
    )
    assert results[2].discovered_spans == [] and results[2].formatted_spans == [
        ("phone", 8, 23)
    ]
    # The 50 duplicates of one seed count once, which is too little support for an "order" pattern.
    assert results[1].discovered_spans == []
    first_round_df = learn_patterns(docs, settings=BootstrapSettings(rounds=1))
    assert {row.pattern for row in first_round_df.collect()} == {"me _", "ring me _"}


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    docs = make_corpus(
        spark, [(n, f"Badge: AB-{10_000 + n}, desk 4") for n in range(12)]
    )
    seeds = [("staff", f"ab-{10_000 + n}") for n in range(10)]
    masked_df = mask_personal_data(
        docs, create_local_df(spark, seeds, "kind string, value string")
    )
    assert [row.text for row in masked_df.collect()] == ["Badge: [STAFF], desk 4"] * 12


def test_masking_preserves_edge_case_rows_and_non_pii_text(spark):
    repetitive_text = f"{'7' * 200_000} x {'a.' * 200_000} @ {'1 ' * 100_000}"
    cases = {text: text for text in (*EDGE_CASE_TEXTS, repetitive_text)} | {
        "﻿\U0001f600 a@b.example﻿!": "﻿\U0001f600 [EMAIL]﻿!",
        "x@10.0.0.1 or +1 555 0100.1.2.3@b.example.": "[EMAIL] or [PHONE].",
        "é 10.0.0.1;" * 20_000: "é [IP];" * 20_000,
    }
    docs = with_clashing_columns(
        make_corpus(spark, [(None, text, None) for text in [*cases] * 2])
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    expected = [(text, "extra") for text in cases.values()] * 2
    assert normalize_rows(
        masked_df.select("text", "others").collect()
    ) == normalize_rows(expected)


def test_empty_corpus_returns_no_personal_data(spark):
    assert find_personal_data(make_corpus(spark, [])).collect() == []
