"""Filter predicates that select valid rows for a job."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, expr

from riskqueue.schema import DERIVED_FEATURES, PREDICTORS


def is_labelled() -> Column:
    """Check that `label` is a non-null 0 or 1."""
    return col("label").isNotNull() & col("label").isin(0, 1)


def has_all_predictors(extra_columns: Iterable[str] = ()) -> Column:
    """Check a cleaned account has no null predictors or `extra_columns`, skipping derived ones."""
    return all_not_null(
        dict.fromkeys(
            name
            for name in (*PREDICTORS, *extra_columns)
            if name not in DERIVED_FEATURES
        )
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all `columns` are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def has_valid_score() -> Column:
    """Check that `risk_score` is in [0, 1]; NaN fails as Spark orders it above every number."""
    return col("risk_score").isNotNull() & col("risk_score").between(0, 1)


def has_no_missing_elements(column: str) -> Column:
    """Check that the array `column` is non-null and contains no null or NaN elements."""
    # array_contains is true for a NaN, null for a null element or array, and false otherwise.
    return array_contains(column, float("nan")).eqNullSafe(False)
