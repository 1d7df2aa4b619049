"""Split a corpus into size-limited shards by extendible hashing, using only DataFrame operations.

A bucket holds the documents whose hash starts with its prefix. Only buckets over the size limit are
split, on the next hash bit (Fagin et al., 1979). As the corpus grows, a shard is therefore either
retained or replaced by its descendants. A shard's id is its prefix with a leading 1 bit: the root
is 1, and shard n splits into 2n and 2n + 1.

A document's size is the UTF-8 byte length of its text, or 0 for a null text. The limit is
inclusive. Rows with identical hashes cannot be split, so a single text or a set of duplicate rows
over the limit gets its own shard, flagged `oversized`. Null keys hash like any other value. An
empty corpus has no shards. Other columns are passed through; an existing `shard_id` is overwritten.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskqueue.llm.frames import broadcast_if_small
from riskqueue.llm.lists import let
from riskqueue.workspace import checkpoint

HASH_BITS = 60

_BITS_PER_PASS = 10


@dataclass(frozen=True)
class ShardPlan:
    """The `shards` (`shard_id`, `depth`, `n_docs`, `n_bytes`, `oversized`) and the `keys` to hash."""

    shards: DataFrame
    keys: Sequence[str]

    def directory(self, bits: int) -> DataFrame:
        """Build a lookup table from each hash prefix of `bits` bits (`slot`) to candidate `shards`.

        A shallower shard is listed in every slot it covers. The rare deeper shards share a slot,
        so that one deep split does not double the directory size.
        """
        shard_id = col("shard_id")
        extra_bits = bits - col("depth")
        slot_range = sequence(
            _shift_left(shard_id, extra_bits), _shift_left(shard_id + 1, extra_bits) - 1
        )
        slots = when(extra_bits >= 0, slot_range).otherwise(
            array(_shift_right(shard_id, -extra_bits))
        )
        exploded = self.shards.select(explode(slots).alias("slot"), "shard_id", "depth")
        entries = collect_list(struct("shard_id", "depth"))
        return exploded.groupBy("slot").agg(entries.alias("shards"))

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a `shard_id` column, which is null for new rows whose bucket was empty when planned."""
        bits = self.shards.count().bit_length()
        directory = checkpoint(self.directory(bits))
        input_df = docs.drop("shard_id")
        hash_path = _row_hash_path([input_df[key] for key in self.keys])

        def find_shard_id(full_path: Column) -> Column:
            def matches_prefix(entry: Column) -> Column:
                return (
                    _shift_right(full_path, HASH_BITS - entry["depth"])
                    == entry["shard_id"]
                )

            return get(F.filter(directory["shards"], matches_prefix), 0)["shard_id"]

        join_condition = shiftright(hash_path, HASH_BITS - bits) == directory["slot"]
        joined = input_df.join(broadcast_if_small(directory), join_condition, "left")
        return joined.select(
            input_df["*"], let(hash_path, find_shard_id).alias("shard_id")
        )


def text_bytes() -> Column:
    """Return the size of `text` in bytes, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def plan_shards(
    docs: DataFrame, max_bytes: int, keys: Sequence[str] = ("doc_id", "text")
) -> ShardPlan:
    """Build a shard plan by splitting buckets until each fits within `max_bytes`.

    Including the text in the hash distributes rows with duplicate or null ids. Use
    `keys=["doc_id"]` instead to look up a document's shard by id alone.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_path = _row_hash_path([col(key) for key in keys])
    rows = checkpoint(
        docs.select(hash_path.alias("address"), text_bytes().alias("n_bytes"))
    )
    pending_rows, leaf_buckets = rows, []
    for min_depth in range(0, HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        buckets = checkpoint(
            _expand_buckets(pending_rows, min_depth, max_depth, max_bytes)
        )
        leaf_buckets.append(buckets.filter(~col("splits")))
        buckets_to_split = buckets.filter(
            col("splits") & (col("depth") == max_depth)
        ).select("shard_id")
        if buckets_to_split.count() == 0:
            break
        join_condition = shiftright("address", HASH_BITS - max_depth) == col("shard_id")
        pending_rows = rows.join(
            broadcast_if_small(buckets_to_split), join_condition, "left_semi"
        )
    shards = reduce(DataFrame.unionByName, leaf_buckets).drop("splits")
    return ShardPlan(shards.withColumn("oversized", col("n_bytes") > max_bytes), keys)


def write_shards(docs: DataFrame, plan: ShardPlan, path: str) -> DataFrame:
    """Write one Parquet file per shard to the new directory `path` and read the result back."""
    assigned = plan.assign(docs)
    repartitioned = assigned.repartition(max(plan.shards.count(), 1), "shard_id")
    repartitioned.write.partitionBy("shard_id").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _expand_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets reachable by splitting between two depths, and whether each `splits` again.

    A single pass over the rows aggregates the buckets at `max_depth`; their ancestors are rollups.
    """
    range_aggs = (F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    aggs = (
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        *range_aggs,
    )
    row_stats = {"n_docs": lit(1), "lowest": col("address"), "highest": col("address")}
    prefix = shiftright("address", HASH_BITS - max_depth).alias("cell")
    deepest_buckets = rows.withColumns(row_stats).groupBy(prefix).agg(*aggs)
    ancestor_id = _shift_right(col("cell"), max_depth - col("depth")).alias("shard_id")
    exploded = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = exploded.groupBy(ancestor_id, "depth").agg(*aggs)

    sibling_window = Window.partitionBy(shiftright("shard_id", 1))
    parent_splits = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    should_split = (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))
    reachable = buckets.withColumn(
        "reached", parent_splits | (col("depth") == 0)
    ).filter("reached")
    return reachable.select(
        "shard_id", "depth", "n_docs", "n_bytes", should_split.alias("splits")
    )


def _row_hash_path(keys: Sequence[Column]) -> Column:
    """Return the row hash with a leading 1 bit, so that each of its prefixes is a bucket id."""
    hashed = shiftrightunsigned(xxhash64(*keys), 64 - HASH_BITS)
    return hashed.bitwiseOR(lit(1 << HASH_BITS))


def _shift_left(number: Column, bits: Column) -> Column:
    return call_function("shiftleft", number, bits)


def _shift_right(number: Column, bits: Column) -> Column:
    return call_function("shiftright", number, bits)
