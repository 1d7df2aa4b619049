"""Approximate nearest neighbour search by Euclidean distance, without an all-pairs comparison.

The reference accounts are recursively partitioned into cells around centres until all cells are
small. Each query account first searches its own cell, which gives an upper bound on the distance
to its k-th neighbour. A closer neighbour can only be in a cell whose boundary lies within that
radius, and is less likely the more distant the boundary is. An exact search for a random sample of
probe accounts calibrates the fraction of the radius needed to reach the target recall on this data.

Accounts are shuffled only down to the level of a region (a cell that fits in one task), and finer
cells are built and searched within that task. An account is therefore shuffled once per region,
however many of its cells it searches. Nothing that grows with the data is broadcast or collected.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskqueue.functions.draws import random_uniform
from riskqueue.models import cells
from riskqueue.operators.batches import broadcast_model, distribute_package
from riskqueue.operators.lookups import join_lookup
from riskqueue.operators.sampling import sample_fixed_size
from riskqueue.operators.sizing import group_without_coalescing
from riskqueue.workspace import checkpoint

N_NEIGHBORS = 25
TARGET_RECALL = 0.94
N_PROBES = 500
MAX_CELL_ROWS = 4096

_CELLS_PER_REGION = 48
_VISITORS_PER_TASK = 196_608
_MAX_BROADCAST_CENTERS = 16_384
_SEARCH_RESULT_DDL = (
    "found array<struct<distance: double, id: bigint, label: int>>, borders array<double>, "
    "farthest double"
)

# Reassigns rows from their current `cell` to its child cells.
type Descent = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _SpatialIndex:
    """Reference accounts with their region as `cell`, and the cell assigner for each level."""

    members: DataFrame
    levels: Sequence[Descent]
    max_cell_rows: int

    def search(self, accounts: DataFrame, count: int, keep: Sequence[str]) -> DataFrame:
        """Search each region within an account's `reach`, returning a row per account and region.

        `keep` selects the output columns from those of `accounts` and `_SEARCH_RESULT_DDL`.
        """
        queries_df = accounts
        max_rows = self.max_cell_rows
        for assign_cells in self.levels:
            queries_df = assign_cells(queries_df)

        def search_group(rows: pa.Table, members: pa.Table) -> pa.Table:
            results = cells.search_region(rows, members, count, max_rows)
            return pa.concat_tables(result.select(keep) for result in results)

        fields = StructType(
            [*queries_df.schema, *StructType.fromDDL(_SEARCH_RESULT_DDL)]
        )
        schema = StructType([fields[name] for name in keep])
        return _cogroup_by_cell(
            queries_df, _with_sampling_key(self.members), search_group, schema
        )

    def search_around(
        self,
        queries_df: DataFrame,
        count: int,
        radius_fraction: float,
        keep: Sequence[str],
    ) -> DataFrame:
        """Search each account's cell and those with a boundary within `radius_fraction * radius`."""
        radius = col("radius")
        search_radius = when(radius < math.inf, radius_fraction * radius).otherwise(
            radius
        )
        return self.search(queries_df.withColumn("reach", search_radius), count, keep)


def find_nearest_neighbors(
    accounts: DataFrame,
    reference_df: DataFrame,
    count: int = N_NEIGHBORS,
    recall: float = TARGET_RECALL,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return each account's `neighbor_ids` in `reference_df`, nearest first, and their default rate.

    Both inputs need `id`, `label` and `features`. An account is never its own neighbour. `recall`
    is the target fraction of returned neighbours that are true ones; 1 gives an exact search.
    """
    if max_cell_rows < 8 * (count + 1):
        raise ValueError(
            "Cells must be able to hold eight times the number of neighbours"
        )
    distribute_package(accounts.sparkSession)
    columns = ["id", "label", "features"]
    members_df = checkpoint(_assign_root_cell(reference_df.select(*columns)))
    queries_df = (
        members_df
        if accounts is reference_df
        else checkpoint(_assign_root_cell(accounts.select(*columns)))
    )
    index = _build_spatial_index(
        _drop_excess_duplicates(members_df, count + 1), count + 1, max_cell_rows
    )

    unbounded_df = queries_df.selectExpr("*", "double('inf') AS radius", "0D AS reach")
    bounded_df = index.search(unbounded_df, count, [*columns, "farthest"])
    bounded_df = checkpoint(
        _assign_root_cell(bounded_df.withColumnRenamed("farthest", "radius"))
    )
    radius_fraction = 1.0
    if index.levels and recall < 1:
        radius_fraction = _estimate_radius_fraction(
            recall, checkpoint(sample_fixed_size(bounded_df, N_PROBES)), index, count
        )

    nearest = F.slice(sort_array(flatten(collect_list("found"))), 1, count)
    return (
        index.search_around(
            bounded_df, count, radius_fraction, ["id", "label", "border", "found"]
        )
        .filter("border = 0 OR size(found) > 0")
        .groupBy("id", "label")
        .agg(nearest.alias("found"))
        .selectExpr(
            "id",
            "label",
            "found.id AS neighbor_ids",
            "try_divide(size(array_remove(found.label, 0)), size(found)) AS risk_score",
        )
    )


def _estimate_radius_fraction(
    recall: float, probes_df: DataFrame, index: _SpatialIndex, count: int
) -> float:
    """Estimate the radius fraction needed to reach `recall` from an exact search of the probes."""
    candidates = expr(
        "zip_with(found, borders, (own, border) -> struct(own.distance, border))"
    )
    nearest = F.slice(sort_array(flatten(collect_list(candidates))), 1, count)
    exact_df = index.search_around(
        probes_df, count, 1.0, ["id", "radius", "found", "borders"]
    )
    required_fractions = [
        boundary_distance / radius if boundary_distance else 0.0
        for _, radius, neighbors in exact_df.groupBy("id", "radius")
        .agg(nearest)
        .collect()
        for _, boundary_distance in neighbors
    ]
    radius_fraction = float(
        np.quantile(required_fractions or [1.0], recall, method="higher")
    )
    logger.info(
        "A recall of %s needs %.3f of the search radius", recall, radius_fraction
    )
    return radius_fraction


def _drop_excess_duplicates(reference_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most `max_copies` accounts with the same feature vector.

    Identical vectors cannot be split across cells, and `max_copies` fill any neighbour list.
    """
    hashed_df = reference_df.withColumn("hash", xxhash64("features"))
    frequent_hashes_df = (
        hashed_df.groupBy("hash").count().filter(col("count") > max_copies)
    )
    counted_df = join_lookup(hashed_df, frequent_hashes_df, ["hash"], "left")
    row_number = F.row_number().over(Window.partitionBy("hash").orderBy("id"))
    numbered_df = counted_df.filter("count IS NOT NULL").withColumn(
        "copy_no", row_number
    )
    capped_df = checkpoint(
        numbered_df.filter(col("copy_no") <= max_copies).select(*reference_df.columns)
    )
    return (
        counted_df.filter("count IS NULL")
        .select(*reference_df.columns)
        .union(capped_df)
    )


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"cell": lit(0).cast("bigint"), "border": lit(0.0)})


def _with_sampling_key(members_df: DataFrame) -> DataFrame:
    return members_df.withColumn("lot", random_uniform("centers", "cell", "id"))


def _build_spatial_index(
    reference_df: DataFrame, min_rows: int, max_rows: int
) -> _SpatialIndex:
    """Split the root cell, then every cell too large for a region, with centres fit on a sample."""
    members_df = reference_df.withColumn("reach", lit(0.0))
    levels = []
    while True:
        split_threshold = max_rows * _CELLS_PER_REGION if levels else max_rows
        oversized_df = checkpoint(
            members_df.groupBy("cell").count().filter(col("count") > split_threshold)
        )
        if oversized_df.isEmpty():
            return _SpatialIndex(members_df, levels, max_rows)
        samples_df = _with_sampling_key(
            join_lookup(members_df, oversized_df, ["cell"])
        ).filter(col("lot") * col("count") < cells.CENTER_SAMPLE_SIZE)
        centers = group_without_coalescing(samples_df, "cell").applyInArrow(
            lambda sample: cells.fit_centers(sample, min_rows, max_rows),
            "cell bigint, part_no bigint, center array<double>",
        )
        centers = checkpoint(centers.withColumn("part", xxhash64("cell", "part_no")))
        levels.append(_make_cell_assigner(centers))
        members_df = checkpoint(levels[-1](members_df))


def _make_cell_assigner(centers: DataFrame) -> Descent:
    """Build a cell assigner that broadcasts the centres, or cogroups if there are too many."""
    if centers.count() > _MAX_BROADCAST_CENTERS:
        return lambda rows: checkpoint(
            _cogroup_by_cell(rows, centers, cells.descend, rows.schema)
        )
    centers_bc = broadcast_model(centers.sparkSession, centers.toArrow())
    return lambda rows: rows.mapInArrow(
        partial(_assign_cells_broadcast, centers_bc), rows.schema
    )


def _assign_cells_broadcast(
    centers: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from cells.descend_by_cell(pa.table(batch), centers.value).to_batches()


def _cogroup_by_cell(
    queries_df: DataFrame,
    cell_data_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to the queries and data of each `cell`, salting hot cells across tasks."""
    n_shards = ceil(F.count("*") / _VISITORS_PER_TASK).alias("n_shards")
    shard_counts_df = checkpoint(queries_df.groupBy("cell").agg(n_shards))

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        sharded_df = join_lookup(df, shard_counts_df, ["cell"]).select(
            *df.columns, shard.alias("shard")
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        return group_without_coalescing(
            sharded_df.toDF(*sharded_df.columns), "cell", "shard"
        )

    left = group_by_shard(queries_df, pmod(xxhash64("id"), col("n_shards")))
    right = group_by_shard(cell_data_df, explode(expr("sequence(0L, n_shards - 1)")))
    return left.cogroup(right).applyInArrow(
        lambda queries, cell_data: func(queries.drop_columns("shard"), cell_data),
        schema,
    )
