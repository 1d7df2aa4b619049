"""Deterministic splitting, cross-validation folds, sampling and oversampling with exact sizes.

Account ids must be unique. Which accounts are sampled depends only on their ids and the seed.
"""

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, when

from riskqueue.functions.draws import SEED, random_hash
from riskqueue.functions.predicates import is_labelled
from riskqueue.operators.lookups import MAX_BROADCAST_ROWS
from riskqueue.operators.ordering import top_n_with_rank, with_rank
from riskqueue.operators.selection import find_values_at_ranks, compute_series_ranges
from riskqueue.operators.sizing import group_without_coalescing
from riskqueue.workspace import cached

# Fraction of the labelled accounts assigned to each split.
SPLIT_FRACTIONS = {"train": 0.6, "val": 0.2, "test": 0.2}

ClassWeights = tuple[float, float]
EQUAL_WEIGHTS: ClassWeights = (1.0, 1.0)


class LabelCounts(NamedTuple):
    """Account counts per class, indexable by label."""

    non_defaults: int
    defaults: int

    @property
    def total(self) -> int:
        """The total number of accounts across both classes."""
        return self.non_defaults + self.defaults

    def balanced_weights(self) -> ClassWeights:
        """Return class weights that give each class half of the total weight."""
        half = self.total / 2
        return half / max(self.non_defaults, 1), half / max(self.defaults, 1)

    def boosting_weights(self) -> ClassWeights:
        """Return class weights that scale the defaults to the total weight of the non-defaults."""
        return 1.0, self.non_defaults / max(self.defaults, 1)


SplitCounts = dict[Hashable, LabelCounts]


class SplitAssignment(NamedTuple):
    """Labelled accounts with a split assignment column, and the label counts of each split."""

    rows: DataFrame
    sizes: SplitCounts


def count_labels(accounts: DataFrame) -> LabelCounts:
    """Count the accounts in each class."""
    counts = accounts.agg(*(count_if(col("label") == label) for label in (0, 1)))
    return LabelCounts(*counts.first())


def weight_by_label(weights: ClassWeights) -> Column:
    """Return an expression for the class weight of a labelled account."""
    return when(col("label") == 1, weights[1]).otherwise(weights[0])


def validate_fractions(fractions: Mapping[str, float]) -> None:
    """Raise ValueError unless the split fractions are positive and sum to 1."""
    if not math.isclose(sum(fractions.values()), 1) or min(fractions.values()) <= 0:
        raise ValueError(
            f"Split fractions must be positive and sum to 1, got {dict(fractions)}"
        )


def compute_split_counts(
    counts: LabelCounts, fractions: Mapping[str, float]
) -> SplitCounts:
    """Compute the label counts of each split in order, rounding each split size down.

    Each split is allocated between the classes in proportion to their unassigned accounts. The
    leftover account goes to the class with the larger remainder, or to the non-defaults on a tie.
    """
    ratios = {
        name: Fraction(value).limit_denominator() for name, value in fractions.items()
    }
    split_counts = {}
    remaining = counts
    remaining_ratio = sum(ratios.values())
    for name, ratio in ratios.items():
        size = math.floor(remaining.total * ratio / remaining_ratio)
        expected_non_defaults = Fraction(
            size * remaining.non_defaults, max(remaining.total, 1)
        )
        non_defaults = math.floor(expected_non_defaults + Fraction(1, 2))
        split_counts[name] = allocated = LabelCounts(non_defaults, size - non_defaults)
        remaining = LabelCounts(
            remaining.non_defaults - allocated.non_defaults,
            remaining.defaults - allocated.defaults,
        )
        remaining_ratio -= ratio
    return split_counts


def compute_fold_counts(counts: LabelCounts, n_folds: int) -> SplitCounts:
    """Compute label counts per fold, numbered from 1. Per class, sizes differ by at most one."""
    return {
        fold: LabelCounts(*((count + n_folds - fold) // n_folds for count in counts))
        for fold in range(1, n_folds + 1)
    }


def stratified_split(
    accounts: DataFrame,
    fractions: Mapping[str, float] = SPLIT_FRACTIONS,
    name: str = "split",
    seed: int = SEED,
) -> SplitAssignment:
    """Assign the labelled accounts to splits that preserve the overall default rate."""
    validate_fractions(fractions)
    return _assign_stratified(
        accounts, lambda counts: compute_split_counts(counts, fractions), name, seed
    )


def stratified_folds(
    accounts: DataFrame, n_folds: int, seed: int = SEED
) -> SplitAssignment:
    """Assign the labelled accounts a `fold_no` for cross-validation."""
    return _assign_stratified(
        accounts, lambda counts: compute_fold_counts(counts, n_folds), "fold_no", seed
    )


def _assign_stratified(
    accounts: DataFrame,
    allocate_counts: Callable[[LabelCounts], SplitCounts],
    name: str,
    seed: int,
) -> SplitAssignment:
    """Assign accounts to splits in random hash order, matching the target counts per class.

    Only the hash values at the split boundaries are looked up. Each account is then assigned by
    comparing its hash with these thresholds, which avoids sorting or shuffling the accounts.
    """
    labelled = accounts.filter(is_labelled())
    row_hash = random_hash(name, "id", seed=seed)
    with cached(
        labelled.select(col("label").alias("series"), row_hash.alias("value"))
    ) as hashes:
        ranges = compute_series_ranges(hashes)
        split_counts = allocate_counts(
            LabelCounts(*(ranges[n].size if n in ranges else 0 for n in (0, 1)))
        )
        *leading_splits, last_split = split_counts
        boundaries = {
            (label, end_rank): split
            for label in ranges
            for split, end_rank in zip(
                leading_splits,
                accumulate(counts[label] for counts in split_counts.values()),
            )
            if split_counts[split][label]
        }
        thresholds = find_values_at_ranks(hashes, ranges, boundaries)
    split_expr = lit(last_split)
    for (label, end_rank), split in reversed(boundaries.items()):
        within_threshold = (col("label") == label) & (
            row_hash <= thresholds[label, end_rank]
        )
        split_expr = when(within_threshold, split).otherwise(split_expr)
    return SplitAssignment(labelled.withColumn(name, split_expr), split_counts)


def oversample_defaults(
    accounts: DataFrame, counts: LabelCounts, seed: int = SEED
) -> DataFrame:
    """Keep all non-defaults and sample an equal number of defaults with replacement.

    `copy_no` distinguishes copies of the same account. `counts` must be the label counts of
    `accounts`. The join key is only skewed when there are few defaults, in which case they are
    broadcast.
    """
    non_defaults = accounts.filter(col("label") == 0).withColumn(
        "copy_no", lit(0).cast("bigint")
    )
    if not counts.defaults:
        return non_defaults
    defaults = with_rank(accounts.filter(col("label") == 1), ["id"], "_pick")
    if counts.defaults <= MAX_BROADCAST_ROWS:
        defaults = broadcast(defaults)
    sampled_ranks = accounts.sparkSession.range(counts.non_defaults).select(
        col("id").alias("copy_no"),
        (pmod(random_hash("oversample", "id", seed=seed), counts.defaults) + 1).alias(
            "_pick"
        ),
    )
    return non_defaults.unionByName(defaults.join(sampled_ranks, "_pick").drop("_pick"))


def shuffle_rows(oversampled: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign oversampled rows a 1-based `row_no` in random order, mixing the classes."""
    order = [random_hash("shuffle", "id", "copy_no", seed=seed), "id", "copy_no"]
    return with_rank(oversampled, order, "row_no").drop("copy_no")


def group_randomly(accounts: DataFrame, n_groups: int, seed: int = SEED) -> GroupedData:
    """Group accounts by a random bucket, `deck`, and add a random sort key, `place`."""
    group_id = pmod(random_hash("deck", "id", seed=seed), n_groups)
    sort_key = random_hash("place", "id", seed=seed)
    return group_without_coalescing(
        accounts.withColumns({"deck": group_id, "place": sort_key}), "deck"
    )


def sample_fixed_size(accounts: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` accounts without replacement, or all if fewer, with a 1-based `sample_no`."""
    sample = top_n_with_rank(
        accounts, [random_hash("sample", "id", seed=seed)], "sample_no", size
    )
    return sample.withColumn("sample_no", col("sample_no").cast("int"))
