"""Streaming jobs that turn account updates into scores, rankings and alerts for collections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.streaming import DataStreamWriter

from riskqueue.functions.predicates import has_valid_score
from riskqueue.models.encoder import Encoder
from riskqueue.models.families import RiskModel
from riskqueue.operators.alerts import current_delays, find_delay_increases
from riskqueue.operators.latest import get_latest_updates
from riskqueue.operators.priority import (
    PRIORITY_DDL,
    DEFAULT_TOP_N,
    get_top_priority,
    priority_order,
)
from riskqueue.operators.scoring import score_priorities
from riskqueue.operators.sizing import create_local_df
from riskqueue.schema import UPDATE_ORDER_COLUMNS
from riskqueue.sources import folders, stores
from riskqueue.sources.model_store import load_encoder_and_model
from riskqueue.sources.tables import read_table
from riskqueue.sources.versioned import BUCKET_COLUMN, VersionedTable
from riskqueue.streaming.feeds import (
    deduplicate_stream,
    foreach_batch_writer,
    checkpointed_writer,
)
from riskqueue.streaming.replay import replay_feed
from riskqueue.workspace import resolve_output_folder

TOP_PRIORITY_TABLE = "top_priority"
SCORE_LOG_TABLE = "score_log"


def read_score_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by `score_writer`."""
    path = f"{folder}/{SCORE_LOG_TABLE}"
    schema = f"update_id bigint, {PRIORITY_DDL}"
    if not folders.list_folder(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def alert_log(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of alerts written by `alert_writer`."""
    schema = "update_id bigint, id bigint, old_delay int, new_delay int"
    return VersionedTable(spark, f"{folder}/alerts", schema)


def score_writer(
    updates: DataFrame, folder: str, encoder: Encoder, model: RiskModel
) -> DataStreamWriter:
    """Append the risk and priority scores of every update to the score log, exactly once."""
    scored_df = score_priorities(
        deduplicate_stream(updates, "update_id"), encoder, model, ["update_id", "id"]
    )
    writer = checkpointed_writer(scored_df, folder, "score")
    return writer.format("parquet").option("path", f"{folder}/{SCORE_LOG_TABLE}")


def top_priority_writer(
    updates: DataFrame, folder: str, encoder: Encoder, model: RiskModel
) -> DataStreamWriter:
    """Upsert scored updates into the priority store and refresh the top ten per micro-batch.

    All priorities are stored, because any account may enter the top ten when another drops out.
    Each bucket's top ten is also stored, so a micro-batch re-ranks only the buckets it changed.
    """
    store = stores.open_priority_store(updates.sparkSession, folder)
    ranking_table = stores.open_ranking_table(
        updates.sparkSession, folder, TOP_PRIORITY_TABLE
    )
    bucket_top_n = VersionedTable(
        updates.sparkSession, f"{folder}/bucket_leaders", PRIORITY_DDL
    )

    def refresh_ranking(batch_df: DataFrame, _: int) -> None:
        latest_df = get_latest_updates(batch_df)
        store.merge(
            score_priorities(latest_df, encoder, model, ["id", *UPDATE_ORDER_COLUMNS])
        )
        changed_filter = store.changed_since(bucket_top_n.next_version())
        bucket_rank = row_number().over(
            Window.partitionBy(store.bucket()).orderBy(*priority_order())
        )
        reranked_df = (
            store.read(where=changed_filter)
            .filter(has_valid_score())
            .withColumn("place", bucket_rank)
        )
        unchanged_df = (
            bucket_top_n.read()
            .withColumn(BUCKET_COLUMN, store.bucket())
            .filter(f"NOT ({changed_filter})")
        )
        top_n_df = reranked_df.filter(col("place") <= DEFAULT_TOP_N).select(
            *bucket_top_n.schema.names
        )
        bucket_top_n.replace(
            top_n_df.union(unchanged_df.drop(BUCKET_COLUMN)), store.next_version() - 1
        )
        ranking_table.replace(get_top_priority(bucket_top_n.read()))

    return foreach_batch_writer(updates, folder, "top_priority", refresh_ranking)


def alert_writer(updates: DataFrame, folder: str) -> DataStreamWriter:
    """Append to `alert_log` whenever an update increases an account's stored payment delay."""
    delay_store = stores.open_delay_store(updates.sparkSession, folder)
    alerts_table = alert_log(updates.sparkSession, folder)

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 of the delay store is reserved for the initial portfolio snapshot.
        version = batch_id + 1
        delays_df = current_delays(batch_df, "received_at", *UPDATE_ORDER_COLUMNS)
        alerts_table.append(
            find_delay_increases(
                delays_df, delay_store.lookup(delays_df, before=version)
            ),
            version,
        )
        delay_store.merge(delays_df, version)

    return foreach_batch_writer(updates, folder, "alerts", emit_alerts)


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "boosted",
) -> DataFrame:
    """Backfill the score log by streaming the update feed through `score_writer`.

    Every update is logged once, even if late or superseded. Incomplete updates get no risk score.
    """
    folder = resolve_output_folder(spark, output_dir)
    encoder, model = load_encoder_and_model(spark, data_dir, family)
    replay_feed(
        spark, data_dir, "account_updates", score_writer, folder, encoder, model
    )
    return read_score_log(spark, folder)


def stream_top_priority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "boosted",
) -> DataFrame:
    """Backfill the live top ten by streaming the update feed through `top_priority_writer`.

    The store is seeded from `accounts`. The final ranking reflects each account's latest state.
    """
    folder = resolve_output_folder(spark, output_dir)
    encoder, model = load_encoder_and_model(spark, data_dir, family)
    portfolio_df = score_priorities(
        read_table(spark, data_dir, "accounts"), encoder, model
    )
    stores.seed(stores.open_priority_store(spark, folder), portfolio_df)
    replay_feed(
        spark, data_dir, "account_updates", top_priority_writer, folder, encoder, model
    )
    return stores.open_ranking_table(spark, folder, TOP_PRIORITY_TABLE).read()


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the alert log by streaming the update feed through `alert_writer`.

    An alert means that the latest month's payment delay rose from `old_delay` to `new_delay`.
    Stale updates do not trigger alerts, and alerts are never retracted.
    """
    folder = resolve_output_folder(spark, output_dir)
    portfolio_df = current_delays(read_table(spark, data_dir, "accounts"))
    stores.seed(stores.open_delay_store(spark, folder), portfolio_df)
    replay_feed(spark, data_dir, "account_updates", alert_writer, folder)
    return alert_log(spark, folder).read()
