"""Exact ranks and running totals over groups of any size.

A standard window function processes a whole group in one task. Here the rows are range partitioned
into slices of similar size, so a large group spans many tasks. Each slice is processed independently
and then offset by the aggregates of the preceding slices, which take one small row per slice and group.

Range partitioning samples its input first, so checkpoint any input that is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from riskqueue.functions.literals import sql_array
from riskqueue.operators.lookups import join_lookup
from riskqueue.operators.sizing import get_shuffle_partitions
from riskqueue.workspace import checkpoint

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def with_range_slice(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition id that is non-decreasing in `order` per `by` group.

    Partition boundaries vary between evaluations, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice id for a window, whose hash partitioning would make slices collide."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), SLICE_COLUMN)


def preceding_rows_window(order: SortOrder, by: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(col_name: str, order: SortOrder, by: Sequence[str]) -> Column:
    """Sum `col_name` over the preceding rows (0 if none); only for groups of bounded size."""
    return coalesce(F.sum(col_name).over(preceding_rows_window(order, by)), lit(0))


def with_rank(
    df: DataFrame,
    order: SortOrder,
    rank_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add the 1-based rank within each group as `rank_col`; `order` must have no ties.

    If `size` is given, a column of that name holds the group's row count. If `by` is empty,
    the rows are also returned in rank order.
    """
    sorted_df = checkpoint(
        with_range_slice(df, order, by)
        .sortWithinPartitions(*by, *order)
        .withColumn("_position", monotonically_increasing_id())
    )
    slice_stats_df = sorted_df.groupBy(SLICE_COLUMN, *by).agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    with_offsets_df = (
        _with_group_offsets(sorted_df, slice_stats_df, by)
        if by
        else _with_global_offsets(sorted_df, slice_stats_df)
    )
    rank = (col("_position") + col("_offset")).alias(rank_col)
    return with_offsets_df.select(
        rank, *df.columns, *([col("_size").alias(size)] if size else [])
    )


def top_n_with_rank(
    df: DataFrame, order: SortOrder, rank_col: str, n: int
) -> DataFrame:
    """Return the first `n` rows of `with_rank`; each task emits only its local top `n`."""
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(rank.alias(rank_col), *df.columns)


def with_running_totals(
    df: DataFrame, order: SortOrder, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each column's exclusive running sum, `<name>_before`, and group sum, `<name>_total`."""
    sliced_df = checkpoint(with_range_slice(df, order, by))
    slice_sums_df = sliced_df.groupBy(SLICE_COLUMN, *by).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = slice_sums_df.select(
        SLICE_COLUMN,
        *by,
        *(
            sum_preceding(name, [SLICE_COLUMN], by).alias(f"{name}_before")
            for name in columns
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in columns
        ),
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + sum_preceding(name, order, [SLICE_COLUMN, *by])
        for name in columns
    }
    return (
        repartition_by_slice(_join_slice_stats(sliced_df, offsets_df, by))
        .withColumns(running_totals)
        .drop(SLICE_COLUMN)
    )


def with_running_max(
    df: DataFrame, order: SortOrder, col_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `<col_name>_before`, the maximum over the group's preceding rows (null if none)."""
    output_col = f"{col_name}_before"
    sliced_df = checkpoint(with_range_slice(df, order, by))
    preceding_max_df = (
        sliced_df.groupBy(SLICE_COLUMN, *by)
        .agg(F.max(col_name).alias(col_name))
        .select(
            SLICE_COLUMN,
            *by,
            F.max(col_name)
            .over(preceding_rows_window([SLICE_COLUMN], by))
            .alias(output_col),
        )
        .filter(col(output_col).isNotNull())
    )
    running_max = greatest(
        output_col,
        F.max(col_name).over(preceding_rows_window(order, [SLICE_COLUMN, *by])),
    )
    return (
        repartition_by_slice(_join_slice_stats(sliced_df, preceding_max_df, by))
        .withColumn(output_col, running_max)
        .drop(SLICE_COLUMN)
    )


def _with_global_offsets(sorted_df: DataFrame, slice_stats_df: DataFrame) -> DataFrame:
    """Add rank offsets as literals; without groups there is only one offset per partition."""
    stats_by_slice = {row[SLICE_COLUMN]: row for row in slice_stats_df.collect()}
    offsets = [0] * (max(stats_by_slice, default=0) + 1)
    total_rows = 0
    for slice_id, (_, n_rows, first_position) in sorted(stats_by_slice.items()):
        offsets[slice_id] = total_rows + 1 - first_position
        total_rows += n_rows
    offsets_sql = sql_array(f"{offset}L" for offset in offsets)
    return sorted_df.selectExpr(
        "*", f"{offsets_sql}[{SLICE_COLUMN}] AS _offset", f"{total_rows}L AS _size"
    )


def _with_group_offsets(
    sorted_df: DataFrame, slice_stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    offsets_df = slice_stats_df.select(
        SLICE_COLUMN,
        *by,
        (sum_preceding("_rows", [SLICE_COLUMN], by) + 1 - col("_first")).alias(
            "_offset"
        ),
        F.sum("_rows").over(Window.partitionBy(*by)).alias("_size"),
    )
    return _join_slice_stats(sorted_df, offsets_df, by)


def _join_slice_stats(
    df: DataFrame, slice_stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to the statistics of its slice and group, using a null-safe join key."""
    join_key = struct(SLICE_COLUMN, *by).alias("_group")
    lookup_df = slice_stats_df.select(
        join_key, *slice_stats_df.drop(SLICE_COLUMN, *by).columns
    )
    return join_lookup(df.select("*", join_key), lookup_df, ["_group"], "left").drop(
        "_group"
    )
