"""Fit a feature encoder on a training set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from riskqueue.models.encoder import MAX_INPUTS, Encoder, ModelInput
from riskqueue.operators.selection import unpivot_to_series
from riskqueue.operators.sizing import collect_bounded
from riskqueue.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES


def fit_feature_encoder(
    train_df: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
) -> Encoder:
    """One indicator per category value seen in `train`, then each number standardized.

    `train` is a feature table of complete accounts, and is scanned once. Categories that it
    lacks are skipped.
    """
    categorical_cols = [name for name in categorical_cols if name in train_df.columns]
    source_cols = [*categorical_cols, *numeric_cols]
    code = when(col("series") < len(categorical_cols), col("value").cast("int"))
    stats_df = (
        unpivot_to_series(train_df, source_cols)
        .dropna()
        .groupBy("series", code.alias("code"))
        .agg(mean_and_stddev("value").alias("scale"))
    )
    stats = collect_bounded(stats_df, MAX_INPUTS, "numbers and category values")
    indicators, scales = [], {}
    for row in stats.sort_by(
        [("series", "ascending"), ("code", "ascending")]
    ).to_pylist():
        name = source_cols[row["series"]]
        if name in categorical_cols:
            indicators.append(ModelInput.indicator(name, row["code"]))
        else:
            scales[name] = row["scale"]
    standardized = [
        ModelInput.standardized(name, **scales.get(name, {})) for name in numeric_cols
    ]
    return Encoder((*indicators, *standardized))


def mean_and_stddev(column: str) -> Column:
    """Aggregate a column's mean and population stddev; constant columns get a `spread` of 1."""
    # Compare min and max, since a constant column's stddev can be non-zero due to rounding.
    varies = f"min({column}) < max({column})"
    center = f"if({varies}, avg({column}), coalesce(double(min({column})), 0))"
    return expr(
        f"struct({center} AS center, if({varies}, stddev_pop({column}), 1) AS spread)"
    )
