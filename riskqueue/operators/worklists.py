"""Evaluate and tune collections worklists built from the top-ranked accounts."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from riskqueue.functions.history import RECENCY_WEIGHTS, weighted_delay
from riskqueue.functions.literals import sql_double
from riskqueue.functions.predicates import is_labelled
from riskqueue.operators.ordering import with_rank
from riskqueue.operators.priority import priority_order
from riskqueue.operators.sampling import stratified_split
from riskqueue.operators.selection import find_values_at_ranks, compute_series_ranges
from riskqueue.operators.sizing import create_local_df
from riskqueue.schema import STATUS_COLUMNS
from riskqueue.workspace import checkpoint

CUTOFFS = tuple(step / 4 for step in range(21))
CAPACITY_PCTS = (1, 5, 10, 20, 50)
WORKLIST_PCT = 10

# Primary and secondary sort columns for each strategy, both descending.
STRATEGIES = {
    "priority": ("priority_score", "risk_score"),
    "risk": ("risk_score", "risk_score"),
    "delay": ("delay_severity", "delay_severity"),
}

# Candidate month weights, latest month first; None uses the maximum delay across all months.
DELAY_WEIGHT_SCHEMES = {
    "worst_month": None,
    "equal": (1, 1, 1, 1, 1, 1),
    "linear": RECENCY_WEIGHTS,
    "halving": (32, 16, 8, 4, 2, 1),
    "last_quarter": (1, 1, 1, 0, 0, 0),
    "last_month": (1, 0, 0, 0, 0, 0),
}


def compute_workload_by_cutoff(
    priorities: DataFrame, cutoffs: Sequence[float] = CUTOFFS
) -> DataFrame:
    """Aggregate account count, balance and defaults for priorities strictly above each cutoff.

    Each account is bucketed by the highest cutoff it exceeds, and the buckets are accumulated in
    descending cutoff order. Accounts that exceed no cutoff go into a null bucket.
    """
    descending_cutoffs = map(sql_double, sorted(cutoffs, reverse=True))
    when_clauses = " ".join(
        f"WHEN priority_score > {cutoff} THEN {cutoff}" for cutoff in descending_cutoffs
    )
    buckets = priorities.groupBy(expr(f"CASE {when_clauses} END AS cutoff")).agg(
        count("*").alias("accounts"),
        F.sum(greatest("bill_amt1", lit(0.0))).alias("owed"),
        count_if(is_labelled()).alias("labelled"),
        count_if(col("label") == 1).alias("defaults"),
    )
    empty_buckets = create_local_df(
        priorities.sparkSession,
        [(cutoff, 0, 0, 0, 0) for cutoff in cutoffs],
        buckets.schema,
    )
    cumulative_window = Window.orderBy(desc("cutoff"))
    n_defaults = F.sum("defaults").over(cumulative_window)
    return (
        buckets.unionByName(empty_buckets)
        .select(
            "cutoff",
            F.sum("accounts").over(cumulative_window).alias("n_selected"),
            F.sum("owed").over(cumulative_window).alias("balance"),
            n_defaults.alias("n_defaults"),
            try_divide(n_defaults, F.sum("labelled").over(cumulative_window)).alias(
                "hit_rate"
            ),
            try_divide(n_defaults, expr("sum(defaults) OVER ()")).alias(
                "captured_share"
            ),
        )
        .filter(col("cutoff").isNotNull())
        .distinct()
    )


def backtest_strategies(
    priorities: DataFrame, capacity_pcts: Sequence[int] = CAPACITY_PCTS
) -> DataFrame:
    """Count the defaults each of `STRATEGIES` captures among labelled accounts, per capacity."""
    stack_args = ", ".join(
        f"'{strategy}', double({first_key}), double({second_key})"
        for strategy, (first_key, second_key) in STRATEGIES.items()
    )
    stacked = priorities.filter(is_labelled()).selectExpr(
        "id",
        "label",
        f"stack({len(STRATEGIES)}, {stack_args}) AS (strategy, first_key, second_key)",
    )
    order = [desc("first_key"), desc("second_key"), "id"]
    ranked = with_rank(stacked, order, "rank", ["strategy"], size="n_ranked")
    contacted = _is_within_capacity(col("capacity_pct"))
    defaulted = col("label") == 1
    metrics = (
        ranked.withColumn("capacity_pct", explode(lit(list(capacity_pcts))))
        .groupBy("strategy", "capacity_pct")
        .agg(
            count_if(contacted).alias("n_contacted"),
            count_if(contacted & defaulted).alias("n_defaults"),
            avg(when(defaulted, contacted.cast("int"))).alias("captured_share"),
        )
    )
    scenarios = create_local_df(
        priorities.sparkSession,
        [(strategy, pct) for strategy in STRATEGIES for pct in capacity_pcts],
        "strategy string, capacity_pct int",
    )
    return scenarios.join(metrics, scenarios.columns, "left").fillna(
        0, ["n_contacted", "n_defaults"]
    )


def compute_worklist_overlap(
    priorities: DataFrame, families: Sequence[str], capacity_pct: int = WORKLIST_PCT
) -> DataFrame:
    """Count the accounts that appear on both worklists for each pair of `families`.

    `priorities` must contain the same accounts for every `model_family`, one row each.
    """
    projected = priorities.select("model_family", "id", "risk_score", "priority_score")
    ranked = with_rank(
        projected, priority_order(), "rank", ["model_family"], size="n_ranked"
    )
    membership = (
        ranked.filter(_is_within_capacity(lit(capacity_pct)))
        .groupBy("id")
        .agg(
            *(
                bool_or(col("model_family") == family).alias(family)
                for family in families
            )
        )
    )
    pairs = [
        struct(
            lit(family_a).alias("family_a"),
            lit(family_b).alias("family_b"),
            count_if(family_a).alias("list_size"),
            count_if(col(family_a) & col(family_b)).alias("n_shared"),
        )
        for family_a, family_b in combinations(sorted(families), 2)
    ]
    return (
        membership.agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
        .withColumn("overlap", try_divide("n_shared", "list_size"))
    )


def tune_priority_formula(
    priorities: DataFrame,
    capacity_pct: int = WORKLIST_PCT,
    formulas: Mapping[str, Sequence[float] | None] = DELAY_WEIGHT_SCHEMES,
) -> DataFrame:
    """Find the month weights and cutoff that capture the most defaults within a team's capacity.

    The labelled accounts are split in half. On the "tune" half, each formula gets the lowest
    `cutoff` that at most `capacity_pct` percent of accounts exceed. The formula that captures the
    most defaults is marked `chosen`, with ties going to the earlier one. The "check" half is a
    holdout that evaluates each formula and cutoff without selection bias.
    """
    projected = priorities.select(
        "id", "label", "risk_score", "delay_severity", *STATUS_COLUMNS
    )
    split_df = stratified_split(
        checkpoint(projected), {"tune": 0.5, "check": 0.5}, "half"
    ).rows
    candidates = array(*map(_weighted_priority, formulas.values()))
    values = split_df.select(
        "half", "label", posexplode(candidates).alias("series", "value")
    )
    cutoffs = _compute_capacity_cutoffs(
        values.filter(col("half") == "tune"), capacity_pct
    )
    settings = create_local_df(
        priorities.sparkSession,
        [
            (series, name, weights and str(list(weights)), cutoffs.get(series, 0.0))
            for series, (name, weights) in enumerate(formulas.items())
        ],
        "series int, formula string, month_weights string, cutoff double",
    )
    metrics = (
        values.join(broadcast(settings), "series")
        .groupBy(*settings.columns)
        .agg(*_selection_metric_exprs("tune"), *_selection_metric_exprs("check"))
    )
    rank_window = Window.orderBy(desc("tune_captured_share"), "series")
    return metrics.withColumn("chosen", row_number().over(rank_window) == 1).drop(
        "series"
    )


def _is_within_capacity(capacity_pct: Column) -> Column:
    """Check whether `rank` is in the top `capacity_pct` percent of `n_ranked`, rounded up."""
    return 100 * (col("rank") - 1) < col("n_ranked") * capacity_pct


def _weighted_priority(weights: Sequence[float] | None) -> Column:
    delay = col("delay_severity") if weights is None else weighted_delay(weights)
    return coalesce(col("risk_score") * delay, lit(0.0))


def _compute_capacity_cutoffs(values: DataFrame, capacity_pct: int) -> dict[int, float]:
    ranges = compute_series_ranges(values)
    targets = [
        (series, value_range.size - math.floor(value_range.size * capacity_pct / 100))
        for series, value_range in ranges.items()
        if capacity_pct < 100
    ]
    return {
        series: value
        for (series, _), value in find_values_at_ranks(values, ranges, targets).items()
    }


def _selection_metric_exprs(split: str) -> list[Column]:
    in_split = col("half") == split
    defaulted = col("label") == 1
    selected = in_split & (col("value") > col("cutoff"))
    true_positives = count_if(selected & defaulted)
    return [
        count_if(selected).alias(f"{split}_selected"),
        try_divide(true_positives, count_if(selected)).alias(f"{split}_hit_rate"),
        try_divide(true_positives, count_if(in_split & defaulted)).alias(
            f"{split}_captured_share"
        ),
    ]
