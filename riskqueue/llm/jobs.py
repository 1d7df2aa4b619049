"""Job entry points for the corpus operators; each takes a session and a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
)

from riskqueue.llm import packing, sharding, web_archive
from riskqueue.llm.decontamination import contamination_report
from riskqueue.llm.identifiers import FORMATS
from riskqueue.llm.jaccard_join import cluster_near_duplicates
from riskqueue.llm.language_id import fit_language_identifier
from riskqueue.llm.language_model import fit_language_model
from riskqueue.llm.licenses import scan_licenses
from riskqueue.llm.personal_data import find_personal_data
from riskqueue.llm.quality import assess_quality
from riskqueue.sources.folders import list_folder
from riskqueue.sources.tables import table_path
from riskqueue.workspace import resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
SHARD_BYTES = 16 << 20
ARCHIVE_PARTITION_BYTES = 16 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Two documents are linked if their five-word shingles have a Jaccard similarity of 0.8 or more.
    """
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on the corpus.

    A tenth of the documents are held out from training to measure how well the model generalizes.
    High `perplexity` indicates junk or foreign-language text.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(one_in=10)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability with a classifier trained on the corpus.

    A fifth of the documents are held out from training to measure accuracy.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(one_in=5)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads and return the archived records."""
    path = f"{resolve_output_folder(spark, output_dir)}/archives"
    if list_folder(spark, path):
        raise FileExistsError(
            f"{path} already holds archives, to which the pages would be added"
        )
    web_archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    return web_archive.read_archived_pages(
        spark, path, partitionBytes=str(ARCHIVE_PARTITION_BYTES)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email addresses, IP addresses, card numbers and phone numbers in each document.

    The counts and `base_sha256` cover only well-formed identifiers, so they do not depend on the
    rest of the corpus. `spans` also includes identifiers detected from context alone.
    """
    detections = find_personal_data(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("formatted_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, FORMATS),
        sha2(_format_spans(col("formatted_spans")), 256).alias("base_sha256"),
        _format_spans(concat("formatted_spans", "discovered_spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality thresholds specific to its language and source."""
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to shards of at most `max_bytes` of text and return the shard manifest."""
    docs = read_corpus_table(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/shards"
    sharded_docs = sharding.write_shards(
        docs, sharding.plan_shards(docs, max_bytes), path
    )
    hash_prefix = substr(F.bin("shard_id"), lit(2)).alias("hash_prefix")
    return sharded_docs.select(
        "doc_id", "shard_id", hash_prefix, sharding.text_bytes().alias("n_bytes")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a verbatim or edited benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(read_corpus_table(spark, data_dir), items)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token training sequences and return each chunk's position."""
    return packing_manifest(read_corpus_table(spark, data_dir))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license texts and notices in the documents, with each match's coverage and position."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs`, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    tokenizer_path = packing.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed_chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_chunks, SEQUENCE_TOKENS)


def _is_held_out(one_in: int) -> Column:
    """Flag holdout rows by CRC32 so any engine can reproduce the split; null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(0)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by kind and start."""

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            array_position(lit(list(FORMATS)), span["kind"]), span["start"], text
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")
