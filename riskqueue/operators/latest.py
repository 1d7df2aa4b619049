"""Deduplicate logs and feeds with repeated, revised or late-arriving rows to their latest state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, trunc

from riskqueue.functions.predicates import has_valid_score, is_labelled
from riskqueue.schema import UPDATE_ORDER_COLUMNS

LIVE_MODEL = "live"

# The id comes first because sorting is fastest when the leading key has high cardinality.
SCORE_KEYS = ("id", "model")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` for each key, treating nulls as oldest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each account."""
    return get_latest_records(
        updates_df.drop("received_at"), ["id"], UPDATE_ORDER_COLUMNS
    )


def get_latest_monthly_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each account and calendar month (`month_start`)."""
    with_month_df = updates_df.drop("received_at").withColumn(
        "month_start", trunc(col("updated_at").cast("date"), "month")
    )
    return get_latest_records(
        with_month_df, ["id", "month_start"], UPDATE_ORDER_COLUMNS
    )


def get_latest_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the latest score for each account and model, including invalid scores."""
    scores_df = score_log_df.select(
        *SCORE_KEYS, "score_id", "split", "label", "risk_score"
    )
    return get_latest_records(scores_df, SCORE_KEYS, ["score_id"])


def get_labelled_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the latest scores that are labelled and valid, with no fallback to older scores."""
    return get_latest_scores(score_log_df).filter(is_labelled() & has_valid_score())


def get_latest_model_scores(
    score_log_df: DataFrame, model: str = LIVE_MODEL
) -> DataFrame:
    """Return the latest score from `model` for each account, including invalid scores."""
    scores_df = score_log_df.filter(col("model") == model).select(
        "id", "score_id", "label", "risk_score"
    )
    return get_latest_records(scores_df, ["id"], ["score_id"])
