"""Features derived from an account's six months of bills, payments and repayment statuses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, try_divide, when

from riskqueue.schema import STATUS_COLUMNS

# The payment-to-bill ratio is clipped to plus or minus this value.
RATIO_LIMIT = 10.0

# Weight of each month's delay, most recent month first.
RECENCY_WEIGHTS = (6, 5, 4, 3, 2, 1)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of `columns`, ignoring nulls; null if all values are null."""
    sum_sql = " + ".join(f"coalesce(double({name}), 0)" for name in columns)
    count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    return expr(f"try_divide({sum_sql}, {count_sql})")


def pay_to_bill_ratio(paid: Column, billed: Column) -> Column:
    """Return `paid / billed` clipped to +/-`RATIO_LIMIT`, or 0 if the ratio is undefined."""
    ratio = coalesce(try_divide(paid, billed), lit(0.0))
    return least(greatest(ratio, lit(-RATIO_LIMIT)), lit(RATIO_LIMIT))


def months_late(status: Column) -> Column:
    """Convert a repayment status to a delay: "not late" codes map to 0 and null stays null."""
    return when(status < 0, 0).otherwise(status)


def max_delay() -> Column:
    """Return a cleaned account's maximum delay, or null if all its statuses are null."""
    return months_late(greatest(*STATUS_COLUMNS))


def weighted_delay(weights: Sequence[float] = RECENCY_WEIGHTS) -> Column:
    """Return a cleaned account's weighted mean delay, ignoring months with a null status."""
    pairs = list(zip(STATUS_COLUMNS, weights, strict=True))
    sum_sql = " + ".join(
        f"double({weight}) * greatest({name}, 0)" for name, weight in pairs
    )
    weight_sql = " + ".join(
        f"double({weight}) * int({name} IS NOT NULL)" for name, weight in pairs
    )
    return expr(f"try_divide({sum_sql}, {weight_sql})")
