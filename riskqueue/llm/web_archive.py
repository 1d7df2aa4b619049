"""Write web pages as WARC records with deduplicated payloads, and read them back.

Among pages with identical payloads, the one with the highest `page_id` is written as a response
record and the rest as revisit records that refer to it. A null `html` becomes an empty payload, and
a null `url` is omitted from the record. Duplicate rows produce duplicate records. A page with a
null ID is a revisit if a page with an ID has the same payload, and a response otherwise. Other
columns are ignored.
"""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    sha1,
    substring,
    substring_index,
    translate,
    when,
)

from riskqueue.llm.frames import join_skewed
from riskqueue.llm.lists import let
from riskqueue.llm.warc_source import METADATA_DDL, RECORDS_DDL, register_warc
from riskqueue.workspace import checkpoint

# Constants defined by the WARC 1.1 standard and RFC 4648.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_DIGEST_PREFIX = "sha1:"
_BASE32_ALPHABET = string.ascii_uppercase + "234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: str,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to the directory `path`.

    Payloads smaller than `min_revisit_bytes` are never deduplicated. `options` are passed to the
    writer.
    """
    register_warc(pages.sparkSession)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    duplicates_df = (
        payloads_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    http_headers = map_from_arrays(
        lit(["Content-Type", "Content-Length"]),
        array(lit("text/html; charset=utf-8"), length("payload").cast("string")),
    )
    records_df = join_skewed(
        payloads_df, checkpoint(duplicates_df), "digest", "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _make_record_id(col("page_id")).alias("record_id"),
        lit(warc_date).alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _make_record_id(col("original"))).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        concat(lit(_DIGEST_PREFIX), "digest").alias("payload_digest"),
        lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        lit(200).alias("http_status"),
        http_headers.alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    records_df.write.format("warc").options(**options).mode("append").save(path)


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, **options: str
) -> DataFrame:
    """Read all WARC records at or under `path`, skipping payloads if `payloads` is False."""
    register_warc(spark)
    schema = RECORDS_DDL if payloads else METADATA_DDL
    records_df = spark.read.format("warc").schema(schema).options(**options).load(path)
    # Always push down a predicate: a query with none would inherit the previous query's predicates.
    return records_df.filter(col("offset") >= 0)


def read_archived_pages(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return the payload size, digest and record type of each page written by `archive_pages`.

    For responses, the size and digest are computed from the stored payload. Revisits have no
    payload, so their values come from the headers.
    """
    record_type = col("record_type")
    responses_df = read_archives(spark, path, **options).filter(
        record_type == "response"
    )
    revisits_df = read_archives(spark, path, payloads=False, **options).filter(
        record_type == "revisit"
    )

    def select_page_metadata(
        records_df: DataFrame, size: Column, digest: Column
    ) -> DataFrame:
        return records_df.select(
            _parse_page_id(col("record_id")).alias("page_id"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            record_type,
            _parse_page_id(col("refers_to")).alias("refers_to"),
            col("target_uri").alias("url"),
        )

    header_digest = substring_index("payload_digest", _DIGEST_PREFIX, -1)
    return select_page_metadata(
        responses_df, length("payload"), payload_digest(col("payload"))
    ).union(
        select_page_metadata(
            revisits_df, col("http_headers")["content-length"], header_digest
        )
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of the payload, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Every 10 hex digits (40 bits) convert to 8 base-32 digits.
        chunks = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return translate(let(sha1(payload), hex_to_base32), conv_alphabet, _BASE32_ALPHABET)


def _make_record_id(page_id: Column) -> Column:
    return concat(lit("<urn:page:"), concat_ws(":", "digest", page_id), lit(">"))


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:\w+:(-?\d+)>$", 1).try_cast("bigint")
