"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, so extra columns pass through and an
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from riskqueue.llm.decontamination import drop_contaminated
from riskqueue.llm.frames import Scratch
from riskqueue.llm.jaccard_join import drop_near_duplicates
from riskqueue.llm.jobs import packing_manifest, read_corpus_table
from riskqueue.llm.language_id import fit_language_identifier, has_letter
from riskqueue.llm.personal_data import mask_personal_data
from riskqueue.workspace import checkpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop low-confidence documents.

    Texts that are null or contain no letters are dropped. A document with a null `lang` is kept
    if its prediction is confident. If there are no labels, all texts containing a letter are kept.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(has_letter(col("text")))
    return identifier.keep_confident(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped, and rows that share an id are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, and rows with a null id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`; null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences, treating null text as empty."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with Scratch(docs, "corpus-pipeline") as scratch:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return checkpoint(docs)
