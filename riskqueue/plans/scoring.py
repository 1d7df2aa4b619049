"""Batch scoring, evaluation, and jobs that reconcile and calibrate stored scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskqueue.functions.metrics import CONFUSION_CELLS, is_flagged
from riskqueue.functions.predicates import has_valid_score
from riskqueue.operators import scoring
from riskqueue.operators.calibration import calibrate
from riskqueue.operators.evaluation import evaluate_scores
from riskqueue.operators.latest import get_latest_model_scores
from riskqueue.operators.neighbors import find_nearest_neighbors
from riskqueue.operators.priority import reconcile_scores
from riskqueue.operators.sizing import create_local_df
from riskqueue.plans.inputs import load_labelled_accounts
from riskqueue.sources.model_store import load_encoder, load_model, load_models
from riskqueue.sources.tables import read_table
from riskqueue.workspace import checkpoint


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account with the saved logistic regression model.

    `predicted` is 1 when `risk_score` >= 0.5. Incomplete accounts are kept with null outputs.
    """
    return _score_all(spark, data_dir, "logistic")


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account with the saved random forest, averaging leaf values across trees.

    `predicted` is 1 when `risk_score` >= 0.5. Incomplete accounts are kept with null outputs.
    """
    return _score_all(spark, data_dir, "forest")


def score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account with the saved neural network.

    `predicted` is 1 when `risk_score` >= 0.5. Incomplete accounts are kept with null outputs.
    """
    return _score_all(spark, data_dir, "network")


def score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account with the saved boosted trees, including the log-odds as `margin`.

    `predicted` is 1 when `risk_score` >= 0.5. Incomplete accounts are kept with null outputs.
    """
    margin = scoring.margin(spark, load_model(spark, data_dir, "boosted"))
    margins_df = _encoded(spark, data_dir).select("id", margin.alias("margin"))
    risk_score = scoring.sigmoid(col("margin"))
    return _with_prediction(margins_df.withColumn("risk_score", risk_score))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four saved models on the portfolio.

    Scores complete, labelled accounts with all four models in a single pass. Returns the exact AUC
    and the confusion matrix at a threshold of 0.5 for each model family.
    """
    labelled_df = load_labelled_accounts(spark, data_dir)
    encoded_df = scoring.encode_complete(
        labelled_df, load_encoder(spark, data_dir), keep=["label"]
    )
    models = load_models(spark, data_dir)
    metrics_df = evaluate_scores(
        scoring.score_with_models(encoded_df, models, "model_family"), ["model_family"]
    )
    zero_fill_columns = [*CONFUSION_CELLS, "accuracy", "f1"]
    return (
        create_local_df(spark, [(family,) for family in models], "model_family string")
        .join(metrics_df, "model_family", "left")
        .select("model_family", "auc", *zero_fill_columns)
        .fillna(0, zero_fill_columns)
    )


def nearest_neighbor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's risk from the labels of its 25 nearest neighbors.

    Uses only complete, labelled accounts and measures distance in the saved encoder's feature
    space. The search is approximate and expands as needed to reach about 94% recall.
    """
    labelled_df = load_labelled_accounts(spark, data_dir)
    encoded_df = scoring.encode_complete(
        labelled_df, load_encoder(spark, data_dir), keep=["id", "label"]
    )
    return find_nearest_neighbors(encoded_df, encoded_df)


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live model's scores with the account table.

    Every id in either table gets a `match_status`: unknown_account, unscored, bad_score or ok. Only
    the latest score is used, so an older result never masks a scoring failure.
    """
    scores_df = get_latest_model_scores(read_table(spark, data_dir, "model_scores"))
    return reconcile_scores(read_table(spark, data_dir, "accounts"), scores_df)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the live model's scores to default probabilities.

    The model was trained on rebalanced classes, so it overestimates risk. `calibrated_score` is
    non-decreasing in the raw score, and its mean equals the observed default rate.
    """
    valid_df = get_latest_model_scores(
        read_table(spark, data_dir, "model_scores")
    ).filter(has_valid_score())
    return calibrate(checkpoint(valid_df.select("id", "label", "risk_score"))).drop(
        "label"
    )


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.encode(
        read_table(spark, data_dir, "accounts"), load_encoder(spark, data_dir)
    )


def _score_all(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    scored = scoring.score(
        _encoded(spark, data_dir), load_model(spark, data_dir, family)
    )
    return _with_prediction(scored.select("id", "risk_score"))


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", is_flagged().cast("int"))
