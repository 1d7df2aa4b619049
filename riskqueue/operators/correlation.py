"""Pairwise-complete correlations across many nullable columns.

Hundreds of `corr` aggregates exceed Spark's codegen limits. Instead, each task computes partial
sums for all pairs with a few matrix products, and Spark merges one row per pair and task.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskqueue.functions.literals import sql_double
from riskqueue.functions.predicates import all_not_null
from riskqueue.operators.batches import distribute_package
from riskqueue.operators.sizing import create_local_df

_PAIR_DDL = "feature_a string, feature_b string"

# The partial statistics each task emits per pair, and the aggregate that merges them across tasks.
_PAIR_AGGREGATES = {
    **dict.fromkeys(
        ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products"), F.sum
    ),
    **dict.fromkeys(("low_a", "low_b"), F.min),
    **dict.fromkeys(("high_a", "high_b"), F.max),
}


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    Values are mean-centered first to avoid catastrophic cancellation with large amounts. Where
    possible, the mean is taken over rows with no nulls, since those contribute to every pair. The
    result is null if either column is constant over the pair's rows.
    """
    distribute_package(df.sparkSession)
    columns = sorted(columns)
    mean_exprs = [
        f"coalesce(avg({name}) FILTER (WHERE whole), avg({name}), 0)"
        for name in columns
    ]
    means = (
        df.withColumn("whole", all_not_null(columns)).selectExpr(*mean_exprs).first()
    )
    centered_df = df.selectExpr(
        *(
            f"{name} - {sql_double(mean)} AS {name}"
            for name, mean in zip(columns, means)
        )
    )
    stats_ddl = ", ".join(f"{name} double" for name in _PAIR_AGGREGATES)
    pairs = create_local_df(df.sparkSession, combinations(columns, 2), _PAIR_DDL)
    pearson_sql = """try_divide(products - sum_a * sum_b / n,
        sqrt(squares_a - sum_a * sum_a / n) * sqrt(squares_b - sum_b * sum_b / n))"""
    return (
        centered_df.mapInArrow(_compute_pair_stats, f"{_PAIR_DDL}, {stats_ddl}")
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy(*pairs.columns)
        .agg(
            *(agg_func(name).alias(name) for name, agg_func in _PAIR_AGGREGATES.items())
        )
        .withColumn(
            "r", expr(f"if(low_a < high_a AND low_b < high_b, {pearson_sql}, NULL)")
        )
        .selectExpr(
            *pairs.columns,
            "bigint(coalesce(n, 0)) AS n",
            "if(abs(r) > 1, sign(r), r) correlation",
        )
    )


def _compute_pair_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's partial statistics for each column pair.

    Entry (a, b) of each matrix describes column a over the rows where both a and b are non-null.
    """
    names = None
    sums = 0.0
    mins = np.inf
    maxs = -np.inf
    for batch in batches:
        names = np.array(batch.schema.names)
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        mask = not_null.astype(float)
        filled = np.where(not_null, values, 0)
        sums += np.stack(
            [mask @ mask.T, filled @ mask.T, filled**2 @ mask.T, filled @ filled.T]
        )
        mins = np.fmin(mins, _pairwise_min(values, not_null))
        maxs = np.fmax(maxs, -_pairwise_min(-values, not_null))
    if names is None:
        return
    a, b = np.triu_indices(len(names), 1)
    counts, totals, squares, products = sums
    stats = {"n": counts[a, b], "products": products[a, b]}
    for name, matrix in {
        "sum": totals,
        "squares": squares,
        "low": mins,
        "high": maxs,
    }.items():
        stats[f"{name}_a"], stats[f"{name}_b"] = matrix[a, b], matrix[b, a]
    ordered_stats = {name: stats[name] for name in _PAIR_AGGREGATES}
    yield pa.record_batch(
        {"feature_a": names[a], "feature_b": names[b], **ordered_stats}
    )


def _pairwise_min(values: np.ndarray, not_null: np.ndarray) -> np.ndarray:
    """Compute the minimum of column a over the rows where b is non-null, for each pair (a, b).

    Complete rows contribute to every pair, so only rows with nulls are reduced per pair.
    """
    is_complete = not_null.all(axis=0)
    complete_min = values[:, is_complete].min(axis=1, initial=np.inf, keepdims=True)
    incomplete = values[:, ~is_complete]
    pair_mins = [
        np.fmin.reduce(incomplete[:, mask], 1, initial=np.inf)
        for mask in not_null[:, ~is_complete]
    ]
    return np.fmin(complete_min, np.column_stack(pair_mins))
