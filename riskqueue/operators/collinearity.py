"""Multicollinearity analysis of numeric columns: variance inflation factors (VIF) and PCA.

Both are derived from a Gram or covariance matrix. Spark aggregates the accounts into this matrix,
whose size depends only on the number of columns.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from riskqueue.functions.literals import sql_array, sql_double, sql_weighted_sum
from riskqueue.operators.encoding import mean_and_stddev
from riskqueue.operators.sizing import create_local_df

# A VIF above this threshold indicates strong collinearity.
HIGH_VIF_THRESHOLD = 10

# Variance ratios, eigenvalues and loadings this small are treated as floating-point noise.
_EPSILON = 1e-12


class PCAResult(NamedTuple):
    """PCA output: per-account component `scores` and the `loadings` of each component."""

    scores: DataFrame
    loadings: DataFrame


def compute_vif(
    df: DataFrame, columns: Sequence[str], centered: bool = False
) -> DataFrame:
    """Compute the variance inflation factor of each column against the others, highest first.

    Rows with a null in any of the columns are dropped. The regressions include an intercept only
    if `centered`. Perfectly collinear columns get infinity, and all-zero columns get null.
    """
    n_rows, gram = _compute_gram_matrix(df, columns, centered)
    vifs = _vif_from_gram_matrix(gram, range(len(columns)))
    rows = [
        (columns[idx], n_rows, vif, vif is not None and vif > HIGH_VIF_THRESHOLD)
        for idx, vif in sorted(vifs.items(), key=lambda item: -(item[1] or 0))
    ]
    schema = "feature string, n bigint, vif double, strong boolean"
    return create_local_df(df.sparkSession, rows, schema)


def eliminate_collinear(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the highest-VIF column until none exceeds the threshold; return each round's VIFs.

    Ties drop the column whose name sorts last. All rounds share a single scan.
    """
    _, gram = _compute_gram_matrix(df, columns, centered=False)
    remaining, rows = list(range(len(columns))), []
    for round_no in count(1):
        vifs = _vif_from_gram_matrix(gram, remaining)
        max_vif = max(vif or 0 for vif in vifs.values())
        tied = [idx for idx in remaining if math.isclose(vifs[idx] or 0, max_vif)]
        dropped = (
            max(tied, key=columns.__getitem__) if max_vif > HIGH_VIF_THRESHOLD else None
        )
        rows += [
            (round_no, columns[idx], vifs[idx], idx == dropped) for idx in remaining
        ]
        if dropped is None:
            break
        remaining.remove(dropped)
    schema = "round_no int, feature string, vif double, dropped boolean"
    return create_local_df(df.sparkSession, rows, schema)


def compute_pca(
    df: DataFrame, columns: Sequence[str], n_components: int = 2
) -> PCAResult:
    """Project the standardized columns onto their principal components, skipping rows with nulls.

    Each component's sign is chosen so that its first non-zero loading is positive.
    """
    complete_df = df.dropna(subset=list(columns))
    scales, covariances = complete_df.agg(
        array(*(mean_and_stddev(name) for name in columns)),
        expr(_upper_triangle_sql("covar_pop({}, {})", columns)),
    ).first()
    stddevs = np.array([scale.spread for scale in scales])
    eigvals, eigvecs = np.linalg.eigh(
        _to_symmetric_matrix(covariances) / np.outer(stddevs, stddevs)
    )
    centered = [
        f"{name} - {sql_double(scale.center)}" for name, scale in zip(columns, scales)
    ]
    projections, loadings = [], []
    for component_no in range(1, n_components + 1):
        eigvec = eigvecs[:, -component_no]
        eigvec = eigvec * np.sign(eigvec[np.abs(eigvec) > _EPSILON][0])
        projection = sql_weighted_sum(centered, eigvec / stddevs)
        projections.append(f"{projection} AS component_{component_no}")
        variance_ratio = (
            eigvals[-component_no] / eigvals.sum() if eigvals.sum() > _EPSILON else None
        )
        loadings += [
            (component_no, name, loading, variance_ratio)
            for name, loading in zip(columns, eigvec)
        ]
    schema = "component_no int, feature string, loading double, variance_share double"
    return PCAResult(
        complete_df.selectExpr("id", *projections),
        create_local_df(df.sparkSession, loadings, schema),
    )


def _upper_triangle_sql(agg_template: str, columns: Sequence[str]) -> str:
    pairs = combinations_with_replacement(columns, 2)
    return sql_array(f"coalesce({agg_template.format(*pair)}, 0)" for pair in pairs)


def _to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    size = math.isqrt(2 * len(upper_triangle))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _compute_gram_matrix(
    df: DataFrame, columns: Sequence[str], centered: bool
) -> tuple[int, np.ndarray]:
    agg_template = "covar_pop({}, {})" if centered else "sum(double({}) * {})"
    complete_df = df.dropna(subset=list(columns))
    n_rows, upper_triangle = complete_df.selectExpr(
        "count(*)", _upper_triangle_sql(agg_template, columns)
    ).first()
    return n_rows, _to_symmetric_matrix(upper_triangle)


def _vif_from_gram_matrix(
    gram: np.ndarray, indices: Sequence[int]
) -> dict[int, float | None]:
    """Compute the VIF of each column in `indices` against the other columns in `indices`."""
    norms = np.sqrt(np.diag(gram))
    vifs: dict[int, float | None] = dict.fromkeys(indices)
    non_zero = [idx for idx in indices if norms[idx] > 0]
    for idx in non_zero:
        order = [idx, *(other for other in non_zero if other != idx)]
        cosines = gram[np.ix_(order, order)] / np.outer(norms[order], norms[order])
        weights, *_ = np.linalg.lstsq(
            cosines[1:, 1:], cosines[1:, 0], rcond=_EPSILON / 100
        )
        unexplained = float(1 - weights @ cosines[1:, 0])
        vifs[idx] = 1 / min(unexplained, 1.0) if unexplained > _EPSILON else math.inf
    return vifs
