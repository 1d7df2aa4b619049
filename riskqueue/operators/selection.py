"""Exact order statistics without sorting or shuffling the values.

Each pass builds an equal-width histogram over every range with an unresolved target rank, and the
bin containing that rank becomes the next range. Ranges shrink by a factor of about
`N_HISTOGRAM_BINS` per pass, so even a trillion values need only a few scans, and only per-bin
aggregates are shuffled.

The functions take a DataFrame with `series` and `value` columns. The caller defines the series,
such as one per column or class, so their number does not depend on the data.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, posexplode

from riskqueue.functions.literals import sql_array
from riskqueue.operators.sizing import collect_bounded, create_local_df

N_HISTOGRAM_BINS = 1024
MAX_SERIES = 1000

Number = int | float
RankTarget = tuple[Hashable, int]


class ValueRange(NamedTuple):
    """`size` consecutive values of a sorted series, from `low` to `high`, at offset `before`."""

    series: Hashable
    before: int
    size: int
    low: Number
    high: Number

    def value_at(self, rank: int) -> Number | None:
        """Return the value at `rank` in the series if the range bounds determine it, else None."""
        if rank == self.before + 1 or self.low == self.high:
            return self.low
        return self.high if rank == self.before + self.size else None


def unpivot_to_series(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into a double `value` column, with the column index as `series`."""
    values = expr(sql_array(f"double({name})" for name in columns))
    return df.select(*keep, posexplode(values).alias("series", "value"))


def compute_series_ranges(values: DataFrame) -> dict[Hashable, ValueRange]:
    """Compute the count, minimum and maximum of each series that has non-null values."""
    summary = (
        values.filter(col("value").isNotNull())
        .groupBy("series")
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    rows = collect_bounded(summary, MAX_SERIES, "series").to_pylist()
    return {row["series"]: ValueRange(before=0, **row) for row in rows}


def find_values_at_ranks(
    values: DataFrame,
    ranges: Mapping[Hashable, ValueRange],
    targets: Iterable[RankTarget],
) -> dict[RankTarget, Number]:
    """Return the value at each (series, rank) target. Ranks are 1-based and ascending."""
    target_ranges = {(series, rank): ranges[series] for series, rank in targets}
    while True:
        results = {
            target: value_range.value_at(target[1])
            for target, value_range in target_ranges.items()
        }
        pending = {
            target: target_ranges[target]
            for target, value in results.items()
            if value is None
        }
        if not pending:
            return results
        target_ranges.update(_narrow_ranges(values, pending))


def compute_exact_quantiles(
    values: DataFrame,
    ranges: Mapping[Hashable, ValueRange],
    probabilities: Sequence[float],
) -> dict[Hashable, list[float | None]]:
    """Compute the exact quantiles of each series at the given `probabilities`.

    Interpolates linearly between adjacent values. The quantiles of an empty series are None.
    """
    fractional_ranks = {
        (series, prob): 1 + prob * (value_range.size - 1)
        for series, value_range in ranges.items()
        for prob in probabilities
        if value_range.size
    }
    targets = [
        (series, round_fn(rank))
        for (series, _), rank in fractional_ranks.items()
        for round_fn in (math.floor, math.ceil)
    ]
    rank_values = find_values_at_ranks(values, ranges, targets)
    quantiles = {}
    for (series, prob), rank in fractional_ranks.items():
        lower = rank_values[series, math.floor(rank)]
        upper = rank_values[series, math.ceil(rank)]
        quantiles[series, prob] = lower + (upper - lower) * (rank % 1)
    return {
        series: [quantiles.get((series, prob)) for prob in probabilities]
        for series in ranges
    }


def _narrow_ranges(
    values: DataFrame, pending: Mapping[RankTarget, ValueRange]
) -> dict[RankTarget, ValueRange]:
    ranges = list(dict.fromkeys(pending.values()))
    dtypes = dict(values.dtypes)
    bin_specs = create_local_df(
        values.sparkSession,
        [
            (i, r.series, r.low, r.high, *_midpoint_and_bin_width(r))
            for i, r in enumerate(ranges)
        ],
        "span_no int, series {series}, low {value}, high {value}, middle {value}, "
        "width double".format(**dtypes),
    )
    histogram = (
        values.join(broadcast(bin_specs), "series")
        .filter("value BETWEEN low AND high")
        .groupBy("span_no", expr("floor((value - middle) / width) AS bin"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by([("span_no", "ascending"), ("bin", "ascending")])
    )
    range_ids, _, sizes, lows, highs = (
        column.to_numpy() for column in histogram.columns
    )
    narrowed = {}
    for (series, rank), value_range in pending.items():
        bin_indices = np.flatnonzero(range_ids == ranges.index(value_range))
        end_ranks = value_range.before + np.cumsum(sizes[bin_indices])
        target_bin = np.searchsorted(end_ranks, rank)
        size, low, high = (
            column[bin_indices[target_bin]].item() for column in (sizes, lows, highs)
        )
        narrowed[series, rank] = ValueRange(
            series, int(end_ranks[target_bin]) - size, size, low, high
        )
    return narrowed


def _midpoint_and_bin_width(bounds: ValueRange) -> tuple[Number, float]:
    """Return a range's midpoint and bin width. Offsets from the midpoint cannot overflow."""
    if not (math.isfinite(bounds.low) and math.isfinite(bounds.high)):
        raise ValueError(f"{bounds.series} holds values that are not finite")
    if isinstance(bounds.low, int):
        return (bounds.low + bounds.high + 1) // 2, (
            bounds.high - bounds.low
        ) / N_HISTOGRAM_BINS
    return bounds.low / 2 + bounds.high / 2, max(
        bounds.high / N_HISTOGRAM_BINS - bounds.low / N_HISTOGRAM_BINS, math.ulp(0.0)
    )
