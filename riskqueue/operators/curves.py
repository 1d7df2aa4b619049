"""ROC and precision-recall curves, decile lift and decision threshold tuning.

The operators expect rows with a valid `risk_score` and a `label` of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from riskqueue.functions.metrics import DECISION_THRESHOLD
from riskqueue.operators.evaluation import (
    compute_confusion_metrics,
    count_labels_by_score,
)
from riskqueue.operators.lookups import join_lookup
from riskqueue.operators.ordering import with_rank, with_running_totals
from riskqueue.workspace import checkpoint


def compute_curve_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct score as a `threshold`."""
    counts = with_running_totals(
        count_labels_by_score(scores, by),
        [desc("risk_score")],
        ["defaults", "non_defaults"],
        by,
    )
    tp, fp = col("tp"), col("fp")
    return counts.withColumns(
        {
            "tp": col("defaults_before") + col("defaults"),
            "fp": col("non_defaults_before") + col("non_defaults"),
        }
    ).select(
        *by,
        col("risk_score").alias("threshold"),
        tp,
        fp,
        try_divide(tp, "defaults_total").alias("true_positive_rate"),
        try_divide(fp, "non_defaults_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("default_precision"),
        (2 * tp / (tp + fp + col("defaults_total"))).alias("f1"),
    )


def compute_decile_lift(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's defaults, cumulative gain and lift per decile; 1 is the riskiest."""
    projected = scores.select(*by, "id", "label", "risk_score")
    ranked = with_rank(
        projected, [desc("risk_score"), "id"], "rank", by, size="n_ranked"
    )
    decile = expr("int(10 * (rank - 1) div n_ranked) + 1 AS decile")
    deciles = ranked.groupBy(*by, decile).agg(
        count("*").alias("n_accounts"),
        F.sum("label").alias("n_defaults"),
        avg("risk_score").alias("mean_score"),
    )
    group_window = Window.partitionBy(*by)
    total_defaults = F.sum("n_defaults").over(group_window)
    cumulative_defaults = F.sum("n_defaults").over(group_window.orderBy("decile"))
    base_rate = total_defaults / F.sum("n_accounts").over(group_window)
    return deciles.withColumns(
        {
            "captured_share": try_divide(cumulative_defaults, total_defaults),
            "lift": try_divide(col("n_defaults") / col("n_accounts"), base_rate),
        }
    )


def tune_thresholds(
    val_df: DataFrame, test_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Select each group's threshold that maximizes F1 on `val_df` and evaluate it on `test_df`.

    Ties are broken by the highest threshold. Groups with no defaults in `val_df` are omitted.
    """
    best_thresholds = checkpoint(
        compute_curve_points(val_df, by)
        .filter(col("true_positive_rate").isNotNull())
        .groupBy(*by)
        .agg(F.max(struct("f1", "threshold")).alias("best"))
        .select(*by, "best.threshold", col("best.f1").alias("val_f1"))
    )
    exploded = join_lookup(test_df, best_thresholds, by).withColumn(
        "tuned", explode(lit([True, False]))
    )
    threshold = when(col("tuned"), col("threshold")).otherwise(DECISION_THRESHOLD)
    test_metrics = (
        compute_confusion_metrics(exploded, [*by, "tuned"], threshold)
        .groupBy(*by)
        .agg(
            max_by("f1", "tuned").alias("test_f1"),
            min_by("f1", "tuned").alias("test_f1_at_half"),
        )
    )
    return best_thresholds.join(test_metrics, list(by), "left")
