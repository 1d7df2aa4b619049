"""Temporary tables and size- and skew-aware join helpers, using only DataFrame operations."""

import itertools
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskqueue.sources.folders import delete_temp_folder
from riskqueue.workspace import checkpoint, new_scratch_path

MAX_BROADCAST_ROWS = 200_000
HOT_KEYS = 10_000

_SOURCE_BYTES_PER_FILE = 16 << 20
_MAX_FILES = 1 << 30


class Scratch:
    """Context manager for temporary Parquet tables in shared storage, deleted on exit.

    Unlike checkpoints, these tables support column pruning and give the optimizer accurate size
    statistics. They are much smaller than `source`, so their file count is capped based on its size
    or the number of cores. Results derived from them must be checkpointed before the context exits.
    """

    def __init__(self, source: DataFrame, prefix: str) -> None:
        self._spark = source.sparkSession
        self._folder = new_scratch_path(self._spark, prefix)
        source_bytes = (
            source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        n_files_by_size = min(source_bytes // _SOURCE_BYTES_PER_FILE, _MAX_FILES)
        self._n_files = max(
            n_files_by_size, self._spark.sparkContext.defaultParallelism
        )
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        delete_temp_folder(self._spark, self._folder)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a temporary Parquet table and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        rows.coalesce(self._n_files).write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and eagerly clean up the upstream shuffle files."""
    checkpointed = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that every operator expects."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most `MAX_BROADCAST_ROWS` rows."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a narrow, materialized `lookup` with one row per key.

    A small `lookup` is broadcast in full. Otherwise only its entries for hot keys are broadcast,
    and the remaining rows use a shuffle join. A key is hot if it accounts for over 1 / `HOT_KEYS`
    of the rows, so there are at most `HOT_KEYS` of them. `how` must be inner, left, left_semi or
    left_anti.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    key_counts = rows.groupBy(key).count()
    hot_key_counts = key_counts.filter(
        col("count") * HOT_KEYS > key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = broadcast(checkpoint(hot_key_counts.select(key)))
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    hot_joined = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
    return (
        rows.join(hot_keys, key, "left_anti")
        .join(lookup, key, how)
        .unionByName(hot_joined)
    )
