"""Tests for extendible hashing, against a recursive reference that splits one bucket at a time."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, octet_length, xxhash64

from riskqueue.llm import jobs, sharding
from riskqueue.llm.sharding import plan_shards
from tests.helpers import read_table_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_corpus,
    normalize_rows,
    with_clashing_columns,
)


def split(rows: list[tuple], max_bytes: int, shard_id: int = 1) -> dict[int, int]:
    """Map the ID of each (id, hash, size) row to its shard ID."""
    if sum(row[2] for row in rows) <= max_bytes or len({row[1] for row in rows}) == 1:
        return {row[0]: shard_id for row in rows}
    assignments = {}
    for bit in (0, 1):
        child_rows = [
            row for row in rows if row[1] >> (64 - shard_id.bit_length()) & 1 == bit
        ]
        assignments |= split(child_rows, max_bytes, 2 * shard_id + bit)
    return assignments


def test_splits_only_oversized_buckets_across_multiple_passes(spark, large_lookups):
    docs = make_corpus(spark, [(n, "é" * (n * 7 % 50)) for n in range(3000)])
    rows = docs.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    ).collect()
    plan = plan_shards(docs, 150)
    expected = split(rows, 150)
    assert dict(plan.assign(docs).select("doc_id", "shard_id").collect()) == expected
    shards = plan.shards.toPandas()
    assert sorted(zip(shards.shard_id, shards.n_docs)) == sorted(
        Counter(expected.values()).items()
    )
    assert shards.n_bytes.max() == 150 and shards.depth.min() < 10 < shards.depth.max()


def test_adding_documents_only_splits_existing_shards(spark):
    docs = make_corpus(spark, [(n, "x" * 10) for n in range(400)])
    initial_docs = docs.where("doc_id < 250")
    before, after = (
        dict(
            plan_shards(corpus, 300, ["doc_id"])
            .assign(initial_docs.select("doc_id"))
            .collect()
        )
        for corpus in (initial_docs, docs)
    )
    assert before != after
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )


def test_edge_case_rows_are_written_and_only_unsplittable_shards_are_oversized(
    spark, tmp_path
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, "long " * 100_000), *[(51, "x" * 40)] * 5]
    rows += [(None, f"text number {n}", None, None) for n in range(30)]
    docs = with_clashing_columns(make_corpus(spark, rows))
    plan = plan_shards(docs, 100)
    written_df = sharding.write_shards(
        docs.withColumn("shard_id", lit("old")), plan, f"{tmp_path}/s"
    )
    assert normalize_rows(written_df.drop("shard_id").collect()) == normalize_rows(
        docs.collect()
    )
    oversized = plan.shards.where("oversized").select("n_docs", "n_bytes")
    assert sorted(oversized.collect()) == [(1, 500_000), (5, 200)]


def test_shard_job_writes_one_file_per_shard_within_size_limit(
    spark, small_dir, tmp_path
):
    result = jobs.shard_documents(
        spark, small_dir, str(tmp_path), max_bytes=200_000
    ).toPandas()
    assert sorted(result.doc_id) == sorted(
        row["doc_id"] for row in read_table_rows(small_dir, "documents")
    )
    shard_sizes = result.groupby("shard_id").n_bytes.sum()
    assert shard_sizes.max() <= 200_000
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes) > 10
    assert [int(f"1{prefix}", 2) for prefix in result.hash_prefix] == list(
        result.shard_id
    )


def test_empty_corpus_has_no_shards_and_max_bytes_must_be_positive(spark, tmp_path):
    docs = make_corpus(spark, [])
    assert (
        sharding.write_shards(docs, plan_shards(docs, 10), f"{tmp_path}/s").collect()
        == []
    )
    with pytest.raises(ValueError, match="max_bytes"):
        plan_shards(docs, 0)
