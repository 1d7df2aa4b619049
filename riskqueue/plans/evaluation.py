"""Jobs that evaluate the models in the score log and their tuning runs.

Only the latest score per model and account is used, and only if it is in [0, 1] and the label is
known.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, try_divide

from riskqueue.functions.metrics import area_ratio
from riskqueue.operators import baselines, curves, evaluation, trials, uncertainty
from riskqueue.operators.cleaning import clean
from riskqueue.operators.latest import get_labelled_scores
from riskqueue.operators.profiling import explode_segments
from riskqueue.plans.inputs import (
    load_labelled_scores,
    load_score_log,
    load_selected_candidates,
)
from riskqueue.schema import CATEGORICAL_COLUMNS
from riskqueue.sources.reports import write_csv_report, write_json_report
from riskqueue.sources.tables import read_table
from riskqueue.workspace import checkpoint, resolve_output_folder

MODEL_SPLIT_KEYS = ("model", "split")

# Splits whose accounts were not used for training or model selection.
HELD_OUT_SPLITS = ("test", "serve")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC per logged model and split.

    `auc` is exact, and null unless both classes are present. `area_ratio` is the AUC converted to
    the scale used by the published baseline.
    """
    return evaluation.evaluate_scores(
        load_labelled_scores(spark, data_dir), MODEL_SPLIT_KEYS
    ).select(
        *MODEL_SPLIT_KEYS,
        "n_defaults",
        "n_non_defaults",
        "auc",
        area_ratio(col("auc")).alias("area_ratio"),
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each logged model's AUC without sorting its scores.

    The exact AUC is guaranteed to lie between `auc_low` and `auc_high`, at most 0.005 apart.
    """
    return evaluation.compute_approx_auc(
        load_labelled_scores(spark, data_dir), MODEL_SPLIT_KEYS
    )


def auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how far each model's held-out AUC might move on other accounts.

    Test and serving scores count together. `auc_low` and `auc_high` span the middle 95% of at
    least 200 resamples. A model with only one outcome has no row.
    """
    held_out = load_labelled_scores(spark, data_dir).filter(
        col("split").isin(*HELD_OUT_SPLITS)
    )
    return uncertainty.bootstrap_auc(held_out, ["model"])


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics at a threshold of 0.5, per logged model and split.

    Precision, recall and F1 treat defaults as the positive class, and are 0 when undefined.
    """
    return evaluation.compute_confusion_metrics(
        load_labelled_scores(spark, data_dir), MODEL_SPLIT_KEYS
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curve points per logged model and split.

    Each distinct score is a `threshold`; `tp` and `fp` count the defaults and non-defaults at or
    above it.
    """
    return curves.compute_curve_points(
        load_labelled_scores(spark, data_dir), MODEL_SPLIT_KEYS
    ).drop("f1")


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decile lift table per logged model and split.

    `decile` 1 has the highest risk scores. `captured_share` is the cumulative share of defaults,
    and `lift` is the decile's default rate relative to the overall rate.
    """
    return curves.compute_decile_lift(
        load_labelled_scores(spark, data_dir), MODEL_SPLIT_KEYS
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each logged model's decision threshold, since 0.5 is arbitrary.

    The threshold with the highest validation F1 is selected without using the test set.
    `test_f1` and `test_f1_at_half` compare it with the 0.5 threshold on the test set.
    """
    scores = checkpoint(load_labelled_scores(spark, data_dir).drop("id", "score_id"))
    val, test = (scores.filter(col("split") == split) for split in ("val", "test"))
    return curves.tune_thresholds(val, test, ["model"])


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per customer segment to find where a model underperforms.

    Held-out scores are segmented by sex, cleaned education and marriage. Each segment gets its AUC
    and its true and false positive rates at a threshold of 0.5.
    """
    held_out = load_labelled_scores(spark, data_dir).filter(
        col("split").isin(*HELD_OUT_SPLITS)
    )
    demographics = clean(read_table(spark, data_dir, "accounts")).select(
        "id", *CATEGORICAL_COLUMNS
    )
    segmented = explode_segments(
        held_out.join(demographics, "id"),
        {name: col(name) for name in CATEGORICAL_COLUMNS},
        keep=["model", "label", "risk_score"],
    )
    keys = ["model", "dimension", "segment"]
    return evaluation.evaluate_scores(segmented, keys).select(
        *keys,
        "n_accounts",
        "auc",
        try_divide("tp", "n_defaults").alias("true_positive_rate"),
        try_divide("fp", "n_non_defaults").alias("false_positive_rate"),
    )


def select_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the model selection of earlier tuning runs from their logged scores.

    `place` ranks the trials within each run and family by validation AUC, breaking ties by grid
    order. The top trial is marked `chosen` unless its AUC is null.
    """
    logged_trials = read_table(spark, data_dir, "model_trials")
    ranked = trials.rank_candidates(
        load_labelled_scores(spark, data_dir), logged_trials
    )
    return ranked.select(
        "model",
        "run_name",
        "model_family",
        "grid_index",
        "n_val",
        "val_auc",
        "place",
        "chosen",
    )


def metrics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `model_metrics` report: test metrics for each family's selected candidate.

    There is one row per tuning run and family, and `place` ranks a run's rows by test AUC.
    """
    selected = load_selected_candidates(spark, data_dir)
    report = selected.orderBy("run_name", "place")
    write_csv_report(report, resolve_output_folder(spark, output_dir), "model_metrics")
    return selected


def baseline_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `baseline_comparison` report: each selected model's gain over its baseline.

    Only the logistic and neural network families have a published baseline. Other families are
    retained, with an explanation in `note`.
    """
    test_metrics = load_selected_candidates(spark, data_dir).selectExpr(
        "run_name", "model_family", "model", "test_auc_roc AS test_auc"
    )
    comparison = baselines.with_counterpart(test_metrics)
    report = comparison.orderBy("run_name", desc("test_auc"), "model")
    write_csv_report(
        report, resolve_output_folder(spark, output_dir), "baseline_comparison"
    )
    return comparison


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `summary` report: one record per tuning run, with its best model and split sizes.

    The best model has the highest test AUC among the selected candidates. Where `best_on_val`
    differs, the selection depended on the test set.
    """
    split_sizes = trials.split_sizes(
        read_table(spark, data_dir, "model_scores"),
        read_table(spark, data_dir, "model_trials"),
    )
    best_models = trials.winners(load_selected_candidates(spark, data_dir)).selectExpr(
        "run_name",
        "model AS best_model",
        "test_auc_roc AS best_model_test_auc",
        "best_on_val",
    )
    summary = checkpoint(best_models.join(split_sizes, "run_name"))
    write_json_report(summary, resolve_output_folder(spark, output_dir), "summary")
    return summary


def winner_against_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's best model with all published baselines, regardless of model family.

    There is one row per run and published technique; `improvement_pct` is the relative gain in
    AUC.
    """
    best_models = trials.winners(load_selected_candidates(spark, data_dir))
    test_metrics = best_models.withColumnRenamed("test_auc_roc", "test_auc")
    return baselines.against_all_published(test_metrics).select(
        "run_name",
        "technique",
        "model",
        "test_auc",
        "test_accuracy",
        "baseline_auc",
        "baseline_accuracy",
        "improvement_pct",
    )


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DeLong's test on the AUC difference between each pair of a run's selected models.

    Each pair is compared on the test accounts that both models scored. An `auc_difference` within
    about twice its `std_error` is not statistically significant.
    """
    selected = load_selected_candidates(spark, data_dir)
    test_scores = get_labelled_scores(load_score_log(spark, data_dir, selected)).filter(
        col("split") == "test"
    )
    return uncertainty.compare_auc_delong(
        test_scores, trials.rival_pairs(selected)
    ).select(
        "run_name", "model_a", "model_b", "n_accounts", "auc_difference", "std_error"
    )
