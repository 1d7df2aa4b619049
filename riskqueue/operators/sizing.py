"""Size-aware helpers for creating, collecting and repartitioning DataFrames."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan as a local relation."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table. Raise ValueError rather than truncate beyond `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return table


def spread(accounts: DataFrame) -> DataFrame:
    """Repartition to use every core for expensive per-row work, if there are too few partitions."""
    parallelism = accounts.sparkSession.sparkContext.defaultParallelism
    if accounts.rdd.getNumPartitions() >= parallelism:
        return accounts
    return accounts.repartition(parallelism, "id")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` for compute-heavy work, preventing AQE from coalescing the partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def choose_partition_count(
    n_rows: int, target_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the partition count closest to `target_count` within the rows-per-partition limits."""
    return max(min(target_count, n_rows // min_rows), math.ceil(n_rows / max_rows), 1)
