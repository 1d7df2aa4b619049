"""Pack training rows into dense blocks for iterative model fitting.

Blocks are cached as matrices to avoid converting rows on every pass. Each pass maps every block to
a fixed-length vector and sums the vectors. Partitioning depends on the row count and the constants
below, not on the cluster, so the same data and seed produce the same model on any cluster.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

from riskqueue.functions.draws import random_hash
from riskqueue.operators.batches import distribute_package, to_list_array, to_matrix
from riskqueue.operators.sizing import choose_partition_count
from riskqueue.training.dataset import TrainingSet
from riskqueue.workspace import cached

# Blocks hold about BLOCK_ROWS rows. Beyond N_TASKS blocks, each task gets up to BLOCKS_PER_TASK.
BLOCK_ROWS = 8192
N_TASKS = 64
BLOCKS_PER_TASK = 32

# Maximum number of vectors that any task, or the driver, receives during tree aggregation.
FAN_IN = 64


class Block(NamedTuple):
    """A random subset of accounts. `held_out` blocks are used for evaluation, not training."""

    number: int
    held_out: bool
    inputs: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class CachedBlocks:
    """The cached blocks of a training set."""

    packed: DataFrame
    n_partitions: int

    def total(self, map_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply `map_fn` to every block and sum the flattened results using tree aggregation."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_vectors(
                map_fn(block).ravel()
                for batch in batches
                for block in _unpack_blocks(batch)
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_vectors(
                vector for batch in batches for vector in to_matrix(batch["total"])
            )

        sums_df = self.packed.mapInArrow(aggregate_partition, "total array<double>")
        n_partitions = self.n_partitions
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            keyed_df = sums_df.withColumn("source", spark_partition_id())
            sums_df = keyed_df.repartitionById(n_partitions, "source").mapInArrow(
                merge_partial_sums, sums_df.schema
            )
        return to_matrix(sums_df.toArrow()["total"]).sum(axis=0)


@contextmanager
def blocks_of(
    train: TrainingSet, held_out: DataFrame | None = None
) -> Iterator[CachedBlocks]:
    """Pack `train` and any `held_out` rows into blocks, cached until the context exits."""
    spark = train.rows.sparkSession
    distribute_package(spark)
    n_blocks = max(math.ceil(train.counts.total / BLOCK_ROWS), 1)
    n_tasks = choose_partition_count(n_blocks, N_TASKS, 1, BLOCKS_PER_TASK)
    df = train.rows.withColumn("held_out", lit(False))
    if held_out is not None:
        df = df.unionByName(held_out.withColumn("held_out", lit(True)))
    block_id = pmod(random_hash("block", "id", seed=train.seed), n_blocks).cast("int")
    packed_df = (
        df.withColumn("number", block_id)
        .repartitionById(n_tasks, "number")
        .groupBy("number", "held_out")
        .applyInArrow(
            _pack_block, "number int, held_out boolean, inputs binary, labels binary"
        )
    )
    with cached(packed_df):
        yield CachedBlocks(packed_df, n_tasks)


def _pack_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    return pa.table(
        {
            "number": rows["number"][:1],
            "held_out": rows["held_out"][:1],
            "inputs": [to_matrix(rows["features"]).tobytes()],
            "labels": [rows["label"].to_numpy().astype(np.int8).tobytes()],
        }
    )


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    for row, packed_features in zip(
        batch.drop_columns("inputs").to_pylist(), batch["inputs"]
    ):
        labels = np.frombuffer(row["labels"], np.int8)
        features = np.frombuffer(packed_features.as_buffer()).reshape(len(labels), -1)
        yield Block(row["number"], row["held_out"], features, labels)


def _sum_vectors(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(vectors, None)
    if first is not None:
        yield pa.record_batch(
            {"total": to_list_array(sum(vectors, first.astype(float))[None])}
        )
