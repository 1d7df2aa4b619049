"""Helpers for embedding fitted parameters in SQL expressions."""

from collections.abc import Iterable


def sql_double(value: float) -> str:
    """Format `value`, which must be finite, as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def sql_array(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def sql_weighted_sum(terms: Iterable[str], weights: Iterable[float]) -> str:
    """Build a SQL expression for the weighted sum of `terms`."""
    pairs = zip(terms, weights, strict=True)
    return " + ".join(f"{sql_double(weight)} * ({term})" for term, weight in pairs)
