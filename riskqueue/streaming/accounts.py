"""Streaming jobs that keep the account and feature tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskqueue.operators.cleaning import build_feature_table, nan_to_null
from riskqueue.operators.sizing import create_local_df
from riskqueue.schema import ACCOUNT_COLUMNS, ACCOUNT_DDL, DERIVED_FEATURES
from riskqueue.sources import deliveries, stores
from riskqueue.sources.tables import read_table
from riskqueue.sources.versioned import UpsertTable, VersionedTable
from riskqueue.streaming.feeds import foreach_batch_writer
from riskqueue.streaming.replay import replay_deliveries, replay_feed
from riskqueue.workspace import resolve_output_folder

_LINE_DDL = "file_name string, line_no bigint"


def feature_store(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the feature table, which holds the features from each account's latest CSV line."""
    schema = build_feature_table(
        create_local_df(spark, [], f"{ACCOUNT_DDL}, {_LINE_DDL}")
    ).schema
    return UpsertTable(
        spark, f"{folder}/feature_store", schema, ["id"], deliveries.LINE_RECENCY
    )


def open_quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of invalid lines. Valid lines that are superseded are not quarantined."""
    schema = f"{_LINE_DDL}, reason string, line_text string"
    return VersionedTable(spark, f"{folder}/quarantine", schema)


def load_writer(text: DataFrame, folder: str) -> DataStreamWriter:
    """Load a `deliveries.read_text` stream into the feature and quarantine tables.

    Files must appear atomically, for example by being moved into the source folder.
    """
    feature_table = feature_store(text.sparkSession, folder)
    quarantine_table = open_quarantine_table(text.sparkSession, folder)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = deliveries.check_lines(batch_df)
        quarantine_table.append(deliveries.rejected_lines(validated_df), batch_id)
        feature_table.merge(
            build_feature_table(deliveries.accepted_accounts(validated_df))
        )

    return foreach_batch_writer(text, folder, "load", load_batch)


def upsert_writer(updates: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert a stream of account updates into the account store, with no limit on lateness."""
    store = stores.open_account_store(updates.sparkSession, folder)
    return foreach_batch_writer(
        nan_to_null(updates),
        folder,
        "upsert",
        lambda batch_df, _: store.merge(batch_df),
    )


def stream_load_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the feature table by streaming the archived CSV files through `load_writer`.

    The latest line for each account is kept, regardless of file arrival order. Invalid lines are
    quarantined and never fail the stream.
    """
    folder = resolve_output_folder(spark, output_dir)
    replay_deliveries(spark, data_dir, load_writer, folder)
    return (
        feature_store(spark, folder)
        .read()
        .select(
            "id",
            *deliveries.LINE_RECENCY,
            "education",
            "marriage",
            *DERIVED_FEATURES,
            "label",
        )
    )


def stream_upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the account store by streaming the update feed through `upsert_writer`.

    The store is seeded from `accounts`. `update_id` identifies the update currently applied to an
    account; an older update that arrives late never overwrites it.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = stores.open_account_store(spark, folder)
    stores.seed(store, nan_to_null(read_table(spark, data_dir, "accounts")))
    replay_feed(spark, data_dir, "account_updates", upsert_writer, folder)
    return store.read().select(*ACCOUNT_COLUMNS, "update_id")
