"""Input table loaders shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskqueue.functions.predicates import is_labelled
from riskqueue.operators.latest import get_labelled_scores, get_latest_model_scores
from riskqueue.operators.lookups import join_lookup
from riskqueue.operators.priority import prioritize_accounts
from riskqueue.operators.trials import chosen_models
from riskqueue.sources.deliveries import restore_files
from riskqueue.sources.tables import read_table
from riskqueue.training.dataset import Dataset, prepare_dataset
from riskqueue.workspace import checkpoint, new_scratch_path


def restore_csv_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore CSV files from the `account_lines` archive table and return their directory."""
    csv_dir = new_scratch_path(spark, "deliveries")
    restore_files(read_table(spark, data_dir, "account_lines"), csv_dir)
    return csv_dir


def load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw accounts that have a valid label."""
    return read_table(spark, data_dir, "accounts").filter(is_labelled())


def load_training_data(spark: SparkSession, data_dir: str) -> Dataset:
    """Split and encode the complete, labelled accounts, checkpointed for reuse during training."""
    return prepare_dataset(read_table(spark, data_dir, "accounts")).checkpointed()


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest scores of all logged models, keeping rows with a valid score and label."""
    return get_labelled_scores(read_table(spark, data_dir, "model_scores"))


def load_selected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the selected candidate for each logged run and model family, checkpointed for reuse."""
    trials_df = read_table(spark, data_dir, "model_trials")
    return checkpoint(chosen_models(load_labelled_scores(spark, data_dir), trials_df))


def load_score_log(
    spark: SparkSession, data_dir: str, models_df: DataFrame
) -> DataFrame:
    """Load the score log, filtered to the models in `models_df` before any shuffle."""
    score_log_df = read_table(spark, data_dir, "model_scores")
    return join_lookup(score_log_df, models_df.select("model"), ["model"], "left_semi")


def load_live_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned accounts whose latest live-model score is valid, with their priority scores."""
    scores_df = get_latest_model_scores(read_table(spark, data_dir, "model_scores"))
    return prioritize_accounts(read_table(spark, data_dir, "accounts"), scores_df)
