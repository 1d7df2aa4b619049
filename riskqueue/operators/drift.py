"""Detect data drift between incoming accounts and the baseline portfolio."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, when

from riskqueue.operators.cleaning import nan_to_null
from riskqueue.operators.selection import (
    unpivot_to_series,
    find_values_at_ranks,
    compute_series_ranges,
)
from riskqueue.operators.sizing import create_local_df
from riskqueue.schema import AMOUNT_COLUMNS, RAW_PREDICTORS
from riskqueue.workspace import checkpoint

# These predictors are binned by baseline decile; the others get one bin per distinct value.
CONTINUOUS_COLUMNS = ("age", *AMOUNT_COLUMNS)
N_BINS = 10

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty.
MIN_BIN_PROPORTION = 0.0001

_EDGE_INDICES = range(1, N_BINS)
_SERIES_COLUMNS = [
    *CONTINUOUS_COLUMNS,
    *(name for name in RAW_PREDICTORS if name not in CONTINUOUS_COLUMNS),
]


def compute_psi(baseline: DataFrame, current: DataFrame, period_col: str) -> DataFrame:
    """Compute the population stability index (`psi`) per raw predictor and period of `current`.

    Missing values get their own bin. By convention, a PSI below 0.1 is stable, and one above 0.25
    indicates drift that warrants retraining.
    """
    baseline = nan_to_null(baseline)
    current = nan_to_null(current)
    edges = compute_decile_edges(baseline, CONTINUOUS_COLUMNS)
    expected = (
        _compute_bin_proportions(baseline, edges, [])
        .drop("count")
        .withColumnRenamed("share", "expected")
    )
    actual = checkpoint(_compute_bin_proportions(current, edges, [period_col]))
    periods = actual.select(period_col, "series").distinct()
    bins = (
        actual.unionByName(periods.join(expected, "series"), allowMissingColumns=True)
        .groupBy(period_col, "series", "bin")
        .agg(
            F.sum("count").alias("count"),
            greatest(F.sum("share"), lit(MIN_BIN_PROPORTION)).alias("actual"),
            greatest(F.sum("expected"), lit(MIN_BIN_PROPORTION)).alias("expected"),
        )
    )
    return bins.groupBy(
        period_col, lit(_SERIES_COLUMNS)[col("series")].alias("column_name")
    ).agg(
        F.sum("count").alias("n_accounts"),
        expr("sum((actual - expected) * ln(actual / expected)) AS psi"),
    )


def compute_decile_edges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact decile edges of each `series`.

    `edge_<k>` is the smallest value with at least k/10 of the values at or below it.
    """
    values = unpivot_to_series(df, columns)
    ranges = compute_series_ranges(values)
    target_ranks = {
        (series, decile): (
            series,
            math.ceil(Fraction(decile * series_range.size, N_BINS)),
        )
        for series, series_range in ranges.items()
        for decile in _EDGE_INDICES
    }
    value_by_rank = find_values_at_ranks(values, ranges, target_ranks.values())
    edges = [
        (
            series,
            *(
                value_by_rank.get(target_ranks.get((series, decile)))
                for decile in _EDGE_INDICES
            ),
        )
        for series in range(len(columns))
    ]
    edges_ddl = ", ".join(f"edge_{decile} double" for decile in _EDGE_INDICES)
    return create_local_df(df.sparkSession, edges, f"series int, {edges_ddl}")


def _compute_bin_proportions(
    df: DataFrame, edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN value > edge_{decile} THEN {decile}" for decile in _EDGE_INDICES[::-1]
    )
    needs_binning = (col("series") < len(CONTINUOUS_COLUMNS)) & col("value").isNotNull()
    bin_no = when(needs_binning, expr(f"CASE {when_clauses} ELSE 0 END")).otherwise(
        col("value")
    )
    counts = (
        unpivot_to_series(df, _SERIES_COLUMNS, keep=by)
        .join(broadcast(edges), "series", "left")
        .groupBy(*by, "series", bin_no.alias("bin"))
        .count()
    )
    total_count = F.sum("count").over(Window.partitionBy(*by, "series"))
    return counts.withColumn("share", col("count") / total_count)
