"""Skew-aware join of a large table with a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct

from riskqueue.workspace import checkpoint

MAX_BROADCAST_ROWS = 200_000
HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` with a narrow `lookup_df` that has few rows per key (inner, left or left_semi).

    A lookup of up to `max_broadcast_rows` rows is broadcast to avoid shuffling `df`. For a larger
    one, only the entries for the `HOT_KEYS` most frequent keys are broadcast. The remaining rows
    use a shuffle join, in which no key can account for more than 1 / `HOT_KEYS` of all rows.
    """
    keys = list(keys)
    lookup_table = lookup_df.limit(max_broadcast_rows + 1).toArrow()
    if lookup_table.num_rows <= max_broadcast_rows:
        local_lookup_df = df.sparkSession.createDataFrame(
            lookup_table, lookup_df.schema
        )
        return df.join(broadcast(local_lookup_df), keys, how)
    lookup_df = checkpoint(lookup_df)
    # Wrap the keys in a struct for null-safe matching, since null may be the most frequent key.
    join_key = struct(*keys)
    top_keys_df = (
        df.groupBy(join_key.alias("_hot"))
        .count()
        .orderBy(desc("count"))
        .limit(HOT_KEYS)
    )
    hot_keys_df = broadcast(checkpoint(top_keys_df.select("_hot")))
    is_hot = join_key == col("_hot")
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, keys, how
    )
    return (
        df.join(hot_keys_df, is_hot, "left_anti")
        .join(lookup_df, keys, how)
        .unionByName(hot_joined_df)
    )
