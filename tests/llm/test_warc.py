"""Tests for the WARC data source, using round trips and hand-written archives."""

import base64
import gzip
import hashlib
import io
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource

from riskqueue.llm import jobs, jobs_sql, warc_format, web_archive
from riskqueue.llm.warc_source import WarcReader
from riskqueue.operators.sizing import create_local_df
from tests.helpers import assert_same_table, read_table_rows
from tests.llm.helpers import (
    run_corpus_sql,
    normalize_rows,
    random_text,
    with_clashing_columns,
)

ARROW_SCHEMA = pa.schema({"record_id": pa.string(), "payload": pa.binary()})

# Synthetic test data: a payload that looks like a WARC record, and records as other tools write them.
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 36\r\n\r\n"
    b"HTTP/1.1 404 Not Found\r\nA: b\r\n\r\ngone\r\n\r\n",
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, jobs.SCHEMAS["pages"]).coalesce(2)


def read_directly(
    path: Path, predicates=(), partition_bytes: int = 1 << 20
) -> list[list[dict]]:
    reader = WarcReader(str(path), ARROW_SCHEMA, partition_bytes)
    assert not reader.pushFilters(list(predicates))
    partition_batches = (reader.read(partition) for partition in reader.partitions())
    return [
        [row for batch in batches for row in batch.to_pylist()]
        for batches in partition_batches
    ]


def test_archive_job_round_trips_pages(spark, small_dir, tmp_path):
    actual = jobs.archive_pages(spark, small_dir, tmp_path.as_uri()).toArrow()
    expected = run_corpus_sql(jobs_sql.ARCHIVED_PAGES_SQL, small_dir)
    assert_same_table(actual.select(expected.schema.names), expected)
    digests = {
        row["page_id"]: digest(row["html"])
        for row in read_table_rows(small_dir, "pages")
    }
    assert {
        row["page_id"]: row["payload_digest"] for row in actual.to_pylist()
    } == digests


def test_archives_can_be_written_and_read_from_another_thread(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "u", "same"), (2, "u", "same")])

    def round_trip() -> dict[int, str]:
        web_archive.archive_pages(pages_df, str(tmp_path))
        archived_df = web_archive.read_archived_pages(spark, str(tmp_path))
        return {row.page_id: row.record_type for row in archived_df.collect()}

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(round_trip).result() == {1: "revisit", 2: "response"}


def test_round_trips_edge_case_pages_and_revisit_records(
    spark, tmp_path, large_lookups
):
    large_html = "é" + random_text(400_000, seed=0)
    rows = [
        (-1, "u\r\nWARC-Type: x", EMBEDDED_WARC_HEADER),
        (2, None, EMBEDDED_WARC_HEADER),
        (2, None, EMBEDDED_WARC_HEADER),
        (3, "u", large_html),
    ]
    rows += [(4, "u", None), (5, "u", ""), (None, "u", ""), (None, "u", "alone")]
    web_archive.archive_pages(
        with_clashing_columns(make_pages_df(spark, rows)), str(tmp_path)
    )
    assert normalize_rows(
        web_archive.read_archived_pages(spark, str(tmp_path)).collect()
    ) == normalize_rows(
        [
            (
                -1,
                len(EMBEDDED_WARC_HEADER),
                digest(EMBEDDED_WARC_HEADER),
                "revisit",
                2,
                "u%0D%0AWARC-Type: x",
            ),
            *[
                (
                    2,
                    len(EMBEDDED_WARC_HEADER),
                    digest(EMBEDDED_WARC_HEADER),
                    "response",
                    None,
                    None,
                )
            ]
            * 2,
            (3, len(large_html) + 1, digest(large_html), "response", None, "u"),
            (4, 0, digest(""), "revisit", 5, "u"),
            (5, 0, digest(""), "response", None, "u"),
            (None, 0, digest(""), "revisit", 5, "u"),
            (None, 5, digest("alone"), "response", None, "u"),
        ]
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_each_record_is_read_once_for_any_partition_size(spark, tmp_path, compression):
    rows = [
        (page_id, "u", EMBEDDED_WARC_HEADER + random_text(page_id, page_id % 50))
        for page_id in range(100)
    ] * 2
    write_options = {
        "fileBytes": "40000",
        "splitBytes": "1000",
        "compression": compression,
    }
    web_archive.archive_pages(
        make_pages_df(spark, rows),
        str(tmp_path),
        min_revisit_bytes=9999,
        **write_options,
    )
    n_files = sum(file.suffix != ".offsets" for file in tmp_path.iterdir())
    partitions, (all_rows,) = read_directly(
        tmp_path, partition_bytes=3000
    ), read_directly(tmp_path)
    assert (
        len(partitions) > 4 * n_files > 8
        and [row for partition in partitions for row in partition] == all_rows
    )
    assert sorted(row["payload"].decode() for row in all_rows) == sorted(
        row[2] for row in rows
    )
    for file in tmp_path.glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )


def test_predicate_pushdown_preserves_semantics_on_third_party_archives(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )

    def read_filtered(condition: str):
        records = web_archive.read_archives(spark, str(tmp_path)).filter(condition)
        return records.selectExpr(
            "headers.note", "http_status", "http_headers.a", "payload"
        )

    responses = read_filtered("target_uri <> 'other' AND content_length > 0")
    assert responses.collect() == [(None, 404, "b", b"gone")] * 3
    assert " Filter " not in responses._jdf.queryExecution().executedPlan().toString()
    non_responses = read_filtered(
        "record_type IN ('warcinfo', 'request') AND length(payload) = 2"
    )
    assert non_responses.collect() == [("one two", None, None, b"hi")] * 3


def test_pushed_filters_do_not_leak_into_unfiltered_read(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records = web_archive.read_archives(spark, str(tmp_path))
    assert records.filter("record_type = 'warcinfo'").count() == 1
    assert records.count() == 2


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    request_record, response_record = (
        bytearray(
            warc_format.encode_record(
                {"WARC-Type": record_type}, random_text(9000, 1).encode(), True
            )
        )
        for record_type in ("request", "response")
    )
    # Deliberately corrupt the payload, well past the headers.
    request_record[-2000:-1000] = bytes(1000)
    (tmp_path / "damaged.warc.gz").write_bytes(request_record + response_record)
    (rows,) = read_directly(
        tmp_path, [datasource.EqualTo(("record_type",), "response")]
    )
    assert [row["payload"].decode() for row in rows] == [random_text(9000, 1)]
    with pytest.raises(warc_format.CorruptArchiveError, match="damaged.warc.gz"):
        read_directly(tmp_path)


@pytest.mark.parametrize("compressed", [True, False])
def test_truncated_archive_raises_even_when_blocks_are_skipped(compressed):
    content = warc_format.encode_record({}, random_text(900, 1).encode(), compressed)[
        :-50
    ]
    with pytest.raises(warc_format.CorruptArchiveError, match="cut short"):
        list(warc_format.read_records(io.BytesIO(content), 0, len(content), compressed))


def test_empty_and_failed_writes_leave_no_records(spark, tmp_path):
    web_archive.archive_pages(make_pages_df(spark, []), str(tmp_path))
    failing_df = spark.range(0, 4, 1, 4).selectExpr("string(1 / (id - 3)) AS record_id")
    with pytest.raises(PySparkException):
        failing_df.write.format("warc").mode("append").save(str(tmp_path))
    assert web_archive.read_archives(spark, str(tmp_path)).collect() == []
