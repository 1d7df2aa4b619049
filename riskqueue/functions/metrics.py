"""Score thresholding and confusion matrix metrics. Default is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

DECISION_THRESHOLD = 0.5

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def is_flagged(threshold: Column | float = DECISION_THRESHOLD) -> Column:
    """Check whether `risk_score` predicts a default, i.e. is at or above `threshold`."""
    return col("risk_score") >= threshold


def total(value: Column, condition: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def confusion_cells(
    defaults: Column,
    non_defaults: Column,
    threshold: Column | float = DECISION_THRESHOLD,
) -> list[Column]:
    """Build the `CONFUSION_CELLS` aggregates from per-row default and non-default counts."""
    flagged = is_flagged(threshold)
    return [
        total(non_defaults, ~flagged).alias("tn"),
        total(non_defaults, flagged).alias("fp"),
        total(defaults, ~flagged).alias("fn"),
        total(defaults, flagged).alias("tp"),
    ]


def confusion_measures() -> dict[str, Column]:
    """Build metric expressions over the `CONFUSION_CELLS` columns; undefined metrics are 0."""
    ratios = {
        "accuracy": ("tp + tn", "tn + fp + fn + tp"),
        "default_precision": ("tp", "tp + fp"),
        "default_recall": ("tp", "tp + fn"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return {
        name: expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")
        for name, (numerator, denominator) in ratios.items()
    }


def area_ratio(auc: Column) -> Column:
    """Return the lift chart's area ratio (Gini coefficient): the AUC rescaled to [-1, 1]."""
    return 2 * auc - 1
