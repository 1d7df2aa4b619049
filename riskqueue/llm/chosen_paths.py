"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket hashes its path to sample a sketch position,
then splits into one bucket per token at that position. Splitting stops when a bucket is small, or
when its sets are so similar that splitting would mostly separate true matches.

A pair at the threshold survives each split with a known probability, so the depths of a set's leaf
buckets determine its probability of missing a match. Additional runs are made for the sets whose
miss probability is still higher than the target recall allows.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    min_by,
    pmod,
    sequence,
    size,
    substring,
    xxhash64,
)

from riskqueue.functions.draws import SEED, random_hash
from riskqueue.llm.frames import Scratch, broadcast_if_small, join_skewed
from riskqueue.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES

_MAX_DEPTH = 24
_SAMPLED_SETS = 6
# Stop splitting a bucket once its mean similarity reaches this fraction of the join threshold.
_DENSE_SIMILARITY_THRESHOLD = 0.75


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, recall target and sizing parameters for the join.

    `recall` is the probability of finding a pair exactly at `threshold`, and is higher for more
    similar pairs. Buckets of up to `bucket_sets` sets are compared by brute force. All buckets are
    processed in blocks of about `block_sets` sets and `block_shingles` shingles to bound task
    memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_sets: int = 1024
    block_sets: int = 256
    block_shingles: int = 500_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in [0.1, 1] and the recall in (0, 1)"
            )

    @property
    def survival(self) -> float:
        """Conservative probability that a pair survives a split, allowing for sketch error."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / SKETCH_TOKENS)
        return min(self.threshold - std_error, 0.99)


def build_candidate_buckets(
    sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Assign (`set_id`, `n_shingles`, `sketch`) rows to candidate buckets shared with other sets.

    Returns `set_id`, `run`, `path` (the bucket key) and the bucket's `n_blocks`.
    """
    max_log_miss = math.log(1 - settings.recall)
    run_log_miss = math.log(1 - settings.survival)
    depth_penalty = log1p(-F.pow(lit(settings.survival), "depth")) - run_log_miss
    # Include extra runs in the first pass so that most inputs do not need a second pass.
    runs = range(math.ceil(2 * max_log_miss / run_log_miss))
    active_df = sets
    leaf_dfs = []
    while True:
        leaf_dfs += _descend(active_df, runs, settings, scratch)
        leaves_df = reduce(DataFrame.unionByName, leaf_dfs)
        log_miss = (F.sum(depth_penalty) + runs.stop * run_log_miss).alias("log_miss")
        log_miss_df = leaves_df.filter(col("depth") > 1).groupBy("set_id").agg(log_miss)
        retry_df = scratch.table(
            log_miss_df.filter(col("log_miss") > max_log_miss).select("set_id")
        )
        if retry_df.count() < 2:
            return leaves_df.filter(col("n_blocks").isNotNull()).drop("depth")
        active_df = sets.join(broadcast_if_small(retry_df), "set_id", "left_semi")
        runs = range(runs.stop, 2 * runs.stop)


def _descend(
    sets: DataFrame, runs: range, settings: JoinSettings, scratch: Scratch
) -> Iterator[DataFrame]:
    """Split buckets for all `runs` at once, yielding the sets that reach a leaf at each depth."""
    run = explode(sequence(lit(runs.start), lit(runs.stop - 1))).alias("run")
    root = random_hash("path", "run", seed=settings.seed)
    # Most sets end up in singleton buckets after the first split, so omit sketches from it.
    paths_df = sets.select("set_id", "n_shingles", "sketch", run)
    paths_df = paths_df.withColumn("path", _extend_path(root)).drop("sketch")
    for depth in itertools.count(1):
        buckets_df = scratch.table(_plan_bucket_splits(paths_df, depth, settings))
        join_type = "left" if depth > 1 else "inner"
        assigned_df = scratch.table(
            join_skewed(paths_df, buckets_df, "path", join_type)
        )
        leaves_df = assigned_df.filter(~col("splits").eqNullSafe(True))
        yield leaves_df.select(
            "set_id", "run", "path", "n_blocks", lit(depth).alias("depth")
        )
        if buckets_df.filter("splits").count() == 0:
            return
        paths_df = assigned_df.filter("splits").drop("splits", "n_blocks")
        if depth == 1:
            paths_df = sets.select("set_id", "sketch").join(
                broadcast_if_small(paths_df), "set_id"
            )
        paths_df = paths_df.withColumn("path", _extend_path(col("path")))


def _sketch_token_at(sketch: Column, place: Column) -> Column:
    return substring(sketch, (place * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES)


def _extend_path(path: Column) -> Column:
    """Hash `path` with the row's sketch token at the position that the path samples."""
    return xxhash64(
        path, _sketch_token_at(col("sketch"), pmod(path, lit(SKETCH_TOKENS)))
    )


def _plan_bucket_splits(
    paths_df: DataFrame, depth: int, settings: JoinSettings
) -> DataFrame:
    """Return whether each non-singleton bucket `splits`, and the `n_blocks` to use if not."""
    n_sets = count("*")
    should_split = (n_sets > settings.bucket_sets) & lit(depth < _MAX_DEPTH)
    if depth > 1:
        should_split &= (
            _sampled_similarity() < _DENSE_SIMILARITY_THRESHOLD * settings.threshold
        )
    load = greatest(
        n_sets / settings.block_sets, F.sum("n_shingles") / settings.block_shingles
    )
    buckets_df = paths_df.groupBy("path").agg(
        n_sets.alias("n_sets"),
        should_split.alias("splits"),
        ceil(load).cast("int").alias("n_blocks"),
    )
    return buckets_df.filter(col("n_sets") > 1).drop("n_sets")


def _sampled_similarity() -> Column:
    """Build an aggregate that estimates a group's mean similarity from a few random set pairs."""
    sample = [
        min_by("sketch", random_hash(f"pair {k}", "set_id", "path"))
        for k in range(_SAMPLED_SETS)
    ]
    positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))

    def count_matching_tokens(left: Column, right: Column) -> Column:
        return size(
            F.filter(
                positions,
                lambda place: _sketch_token_at(left, place)
                == _sketch_token_at(right, place),
            )
        )

    match_counts = list(
        itertools.starmap(count_matching_tokens, itertools.pairwise(sample))
    )
    return sum(match_counts) / (SKETCH_TOKENS * len(match_counts))
