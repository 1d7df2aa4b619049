"""Detect updates that increase an account's payment delay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from riskqueue.functions.history import months_late
from riskqueue.operators.ordering import with_running_max
from riskqueue.schema import UPDATE_ORDER_COLUMNS


def current_delays(accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `id`, `extra_cols` and the latest month's `delay` from raw rows with a `pay_0`."""
    with_status = accounts.filter(col("pay_0").isNotNull())
    return with_status.select(
        "id", *extra_cols, months_late(col("pay_0")).alias("delay")
    )


def find_delay_increases(updates: DataFrame, prior_delays: DataFrame) -> DataFrame:
    """Return the `updates` that increase their account's delay when applied in arrival order.

    `prior_delays` holds each account's delay before these updates; missing accounts start at 0.
    An update is stale if a newer one arrived before it, so each update is compared with the newest
    earlier arrival. That is a running maximum, which can be parallelized even when the updates
    are heavily skewed towards one account.
    """
    history = updates.distinct().unionByName(prior_delays, allowMissingColumns=True)
    states = history.withColumn("state", struct(*UPDATE_ORDER_COLUMNS, "delay"))
    # Prior delays have a null `received_at`, so they sort before all of the account's updates.
    with_previous = with_running_max(
        states, ["received_at", "update_id"], "state", by=["id"]
    )
    return (
        with_previous.filter(
            "received_at IS NOT NULL AND (state_before IS NULL OR state > state_before)"
        )
        .withColumn("old_delay", coalesce("state_before.delay", lit(0)))
        .selectExpr("update_id", "id", "old_delay", "delay AS new_delay")
        .filter("new_delay > old_delay")
    )
