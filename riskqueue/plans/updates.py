"""Jobs that process the account update feed: upserts, re-ranking and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskqueue.functions.predicates import has_valid_score, is_labelled
from riskqueue.operators.cleaning import nan_to_null
from riskqueue.operators.drift import compute_psi
from riskqueue.operators.evaluation import evaluate_scores
from riskqueue.operators.latest import get_latest_updates, get_latest_monthly_updates
from riskqueue.operators.priority import rank_by_priority, compute_rank_changes
from riskqueue.operators.scoring import (
    encode_complete,
    score_priorities,
    score_with_models,
)
from riskqueue.schema import ACCOUNT_COLUMNS, UPDATE_ORDER_COLUMNS
from riskqueue.sources import stores
from riskqueue.sources.model_store import (
    load_encoder,
    load_models,
    load_encoder_and_model,
)
from riskqueue.sources.tables import read_table
from riskqueue.workspace import resolve_output_folder


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the account store.

    An account's latest update replaces its entire row, including nulls. `change_kind` is inserted,
    updated or kept. The job is idempotent and safe to restart: the store stays readable after an
    interruption, and replayed updates have no effect.
    """
    accounts_df = read_table(spark, data_dir, "accounts")
    updates_df = read_table(spark, data_dir, "account_updates")
    store = stores.open_account_store(spark, resolve_output_folder(spark, output_dir))
    stores.seed(store, nan_to_null(accounts_df))
    store.merge(nan_to_null(updates_df))
    new_ids_df = updates_df.select("id").distinct().join(accounts_df, "id", "left_anti")
    change_kind = (
        when(col("is_new"), "inserted")
        .when(col("update_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    merged_df = store.read().join(
        new_ids_df.withColumn("is_new", lit(True)), "id", "left"
    )
    return merged_df.select(
        *ACCOUNT_COLUMNS, "update_id", change_kind.alias("change_kind")
    )


def refresh_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "boosted",
) -> DataFrame:
    """Publish a new ranking after account updates and return each account's old and new rank.

    The full portfolio is scored only if `output_dir` has no scores yet; later runs rescore only
    updated accounts. An account that enters or leaves the ranking has a null old or new rank.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    encoder, model = load_encoder_and_model(spark, data_dir, family)
    store = stores.open_priority_store(spark, output_dir)
    ranking_table = stores.open_ranking_table(spark, output_dir, "ranking")
    stores.seed(
        store, score_priorities(read_table(spark, data_dir, "accounts"), encoder, model)
    )
    if not ranking_table.exists():
        ranking_table.replace(rank_by_priority(store.read().filter(has_valid_score())))
    old_ranking_df = ranking_table.read()
    updates_df = get_latest_updates(read_table(spark, data_dir, "account_updates"))
    store.merge(
        score_priorities(updates_df, encoder, model, keep=["id", *UPDATE_ORDER_COLUMNS])
    )
    ranking_table.replace(rank_by_priority(store.read().filter(has_valid_score())))
    return compute_rank_changes(old_ranking_df, ranking_table.read())


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between account updates and the baseline portfolio.

    Returns the population stability index (`psi`) against `accounts` for each update month and raw
    predictor. Updates are deduplicated to the latest per account and month.
    """
    monthly_updates_df = get_latest_monthly_updates(
        read_table(spark, data_dir, "account_updates")
    )
    return compute_psi(
        read_table(spark, data_dir, "accounts"), monthly_updates_df, "month_start"
    )


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved models by month to track performance degradation.

    Scores the latest update per account and month if it is complete and labelled. Returns the AUC,
    mean score and observed default rate for each month and model family.
    """
    labelled_df = get_latest_monthly_updates(
        read_table(spark, data_dir, "account_updates")
    ).filter(is_labelled())
    encoder = load_encoder(spark, data_dir)
    encoded_df = encode_complete(labelled_df, encoder, keep=["month_start", "label"])
    scores_df = score_with_models(
        encoded_df, load_models(spark, data_dir), "model_family"
    )
    return evaluate_scores(scores_df, ["month_start", "model_family"]).selectExpr(
        "month_start",
        "model_family",
        "n_accounts",
        "n_defaults / n_accounts AS default_rate",
        "mean_score",
        "auc",
    )
