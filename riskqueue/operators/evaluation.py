"""Binary classification metrics for risk scores: confusion matrix and AUC.

The operators expect rows with a valid `risk_score` and a `label` of 0 or 1, and evaluate all
groups of the `by` columns in a single pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, floor, struct

from riskqueue.functions.metrics import (
    CONFUSION_CELLS,
    DECISION_THRESHOLD,
    confusion_cells,
    confusion_measures,
)
from riskqueue.operators.lookups import join_lookup
from riskqueue.operators.ordering import (
    SLICE_COLUMN,
    repartition_by_slice,
    with_range_slice,
    sum_preceding,
)
from riskqueue.workspace import checkpoint

AUC_TOLERANCE = 0.005

# Evenly distributed scores leave about 1 / `n_bins` of the pairs undecided. This factor adds
# headroom for clustered scores.
_STEPS_PER_TOLERANCE = 8


def compute_confusion_metrics(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: Column | float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each group."""
    cells = confusion_cells(col("label"), 1 - col("label"), threshold)
    return scores.groupBy(*by).agg(*cells).withColumns(confusion_measures())


def count_labels_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `defaults` and `non_defaults` per distinct score, collapsing ties into one row."""
    return scores.groupBy(*by, "risk_score").agg(*_label_count_exprs())


def evaluate_scores(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the `compute_confusion_metrics` columns, label counts, `mean_score` and exact `auc`.

    The AUC is the fraction of (default, non-default) pairs in which the default scores higher, with
    ties counting half; it is null unless both classes are present. Pairs are counted without being
    materialized: first within slices of the score range, then across slices. Integer arithmetic
    ensures that equally good models tie exactly.
    """
    defaults = col("defaults")
    non_defaults = col("non_defaults")
    slice_stats = (
        repartition_by_slice(
            with_range_slice(count_labels_by_score(scores, by), ["risk_score"], by)
        )
        .withColumn(
            "lower", sum_preceding("non_defaults", ["risk_score"], [SLICE_COLUMN, *by])
        )
        .groupBy(SLICE_COLUMN, *by)
        .agg(
            F.sum(_pair_count(defaults, 2 * col("lower") + non_defaults)).alias(
                "half_wins"
            ),
            F.sum(col("risk_score") * (defaults + non_defaults)).alias("score_sum"),
            F.sum(defaults).alias("defaults"),
            F.sum(non_defaults).alias("non_defaults"),
            *confusion_cells(defaults, non_defaults, threshold),
        )
    )
    group_stats = (
        slice_stats.withColumn(
            "lower", sum_preceding("non_defaults", [SLICE_COLUMN], by)
        )
        .groupBy(*by)
        .agg(
            F.sum(col("half_wins") + _pair_count(defaults, 2 * col("lower"))).alias(
                "half_wins"
            ),
            F.sum("score_sum").alias("score_sum"),
            *(expr(f"coalesce(sum({cell}), 0) AS {cell}") for cell in CONFUSION_CELLS),
        )
    )
    return group_stats.selectExpr(
        *by,
        "tn + fp + fn + tp AS n_accounts",
        "fn + tp AS n_defaults",
        "tn + fp AS n_non_defaults",
        "score_sum / (tn + fp + fn + tp) AS mean_score",
        "try_divide(double(half_wins), double(2) * (fn + tp) * (tn + fp)) AS auc",
        *CONFUSION_CELLS,
    ).withColumns(confusion_measures())


def compute_approx_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Compute `n_accounts` and an `auc_estimate` bounded by `auc_low` and `auc_high`, per group.

    The bounds contain the exact AUC and are at most `tolerance` apart. Scores are counted in
    fixed-width bins, so very little data is shuffled. The few groups whose scores are concentrated
    in too few bins to meet the tolerance fall back to the exact computation.
    """
    approx = checkpoint(
        _compute_binned_auc(scores, by, math.ceil(_STEPS_PER_TOLERANCE / tolerance))
    )
    exceeds_tolerance = (col("auc_high") - col("auc_low") > tolerance).eqNullSafe(True)
    if approx.filter(exceeds_tolerance).isEmpty():
        return approx
    group_key = struct(*by).alias("group")
    fallback_groups = approx.filter(exceeds_tolerance).select(group_key)
    exact = evaluate_scores(
        join_lookup(
            scores.select("*", group_key), fallback_groups, ["group"], "left_semi"
        ),
        by,
    )
    bounds = [
        col("auc").alias(name) for name in ("auc_estimate", "auc_low", "auc_high")
    ]
    return approx.filter(~exceeds_tolerance).unionByName(
        exact.select(*by, "n_accounts", *bounds)
    )


def _compute_binned_auc(scores: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Estimate the AUC and its bounds from a histogram of the scores.

    Only pairs within a bin that holds several distinct scores are undecided. Scores exactly on a
    bin edge get a bin of their own.
    """
    scaled = col("risk_score") * n_bins
    defaults = col("defaults")
    non_defaults = col("non_defaults")
    bin_counts = scores.groupBy(*by, (floor(scaled) + ceil(scaled)).alias("cell")).agg(
        *_label_count_exprs(),
        (F.min("risk_score") < F.max("risk_score")).alias("mixed"),
    )
    group_stats = (
        bin_counts.withColumn("lower", sum_preceding("non_defaults", ["cell"], by))
        .groupBy(*by)
        .agg(
            F.sum(defaults + non_defaults).alias("n_accounts"),
            F.sum(_pair_count(defaults, 2 * col("lower") + non_defaults)).alias(
                "half_wins"
            ),
            F.sum(_pair_count(defaults, non_defaults * col("mixed").cast("int"))).alias(
                "undecided"
            ),
            (2.0 * F.sum(defaults) * F.sum(non_defaults)).alias("half_pairs"),
        )
    )
    return group_stats.selectExpr(
        *by,
        "n_accounts",
        "try_divide(double(half_wins), half_pairs) AS auc_estimate",
        "try_divide(double(half_wins - undecided), half_pairs) AS auc_low",
        "try_divide(double(half_wins + undecided), half_pairs) AS auc_high",
    )


def _label_count_exprs() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("defaults"),
        count_if(col("label") == 0).alias("non_defaults"),
    ]


def _pair_count(left_count: Column, right_count: Column) -> Column:
    """Multiply two counts as decimals; the product overflows 64 bits at a few billion accounts."""
    return left_count.cast("decimal(18, 0)") * right_count.cast("decimal(18, 0)")
