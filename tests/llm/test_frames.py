"""Tests for the helpers shared by all corpus operators."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskqueue.llm import frames, lists, words
from riskqueue.llm.components import connected_components
from riskqueue.operators.sizing import create_local_df
from tests.llm.helpers import normalize_rows, split_lowercase_words, split_words


@hypothesis_settings(deadline=None)
@given(st.lists(st.text("abAB é\n\t\x00 \U0001f600", max_size=12), max_size=5))
def test_word_spans_are_correct_and_hashes_do_not_collide(texts):
    tokenized = words.Words.of(texts, words.spaced_words())
    positions = np.arange(len(tokenized.hashes))
    spans = zip(tokenized.owners, *tokenized.spans(positions, positions + 1))
    assert [texts[text_index][start:end] for text_index, start, end in spans] == [
        w for text in texts for w in split_words(text)
    ]
    expected = [word for text in texts for word in split_lowercase_words(text)]
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )
    assert len(tokenized.ngrams(3)[0]) == sum(
        max(len(split_words(text)) - 2, 0) for text in texts
    )


def test_decoded_blocks_yield_each_text_once_and_respect_row_limit():
    texts = [None] * 9000 + ["long " * 200_000, "short"]
    blocks = list(words.decoded_blocks(pa.array(texts)))
    assert [text for _, block in blocks for text in block] == [
        text or "" for text in texts
    ]
    assert max(len(block) for _, block in blocks) <= words.BLOCK_ROWS


def test_exclusive_scan_carries_prefix_sums_across_chunks(spark):
    arrays = [[], [5], list(range(128)), list(range(1000))]
    df = create_local_df(spark, [(values,) for values in arrays], "numbers array<int>")
    actual = df.select(
        lists.exclusive_scan(col("numbers"), lambda acc, x: acc + x)
    ).collect()
    assert [row[0] for row in actual] == [
        [0, *accumulate(values)][:-1] for values in arrays
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, large_lookups, how):
    skewed_df = create_local_df(
        spark, enumerate([1] * 9 + [None] * 8 + [2, 3, 4]), "id long, key long"
    )
    lookup_df = create_local_df(
        spark, [(1, "hot"), (2, "cold"), (9, "unused")], "key long, note string"
    )
    joined_df = frames.join_skewed(skewed_df, lookup_df, "key", how)
    assert normalize_rows(joined_df.collect()) == normalize_rows(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with frames.Scratch(spark.range(3), "short-lived") as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert list(checkpoint_dir.glob("short-lived-*"))
    assert not list(checkpoint_dir.glob("short-lived-*"))


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    with frames.Scratch(spark.range(3), "components") as scratch:
        roots_df = connected_components(
            create_local_df(spark, edges, "node long, other long"), scratch
        )
        expected = [
            (node, node // 100 * 100) for node in (*range(1, 40), *range(101, 200))
        ]
        assert sorted(roots_df.collect()) == expected
