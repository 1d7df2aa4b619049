"""Standard errors and confidence intervals for AUCs and AUC differences."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from riskqueue.functions.draws import SEED, random_hash
from riskqueue.operators.batches import distribute_package
from riskqueue.operators.evaluation import count_labels_by_score
from riskqueue.operators.lookups import join_lookup
from riskqueue.operators.ordering import sum_preceding, with_running_totals
from riskqueue.operators.sizing import group_without_coalescing

N_RESAMPLES = 200
ACCOUNTS_PER_CHUNK = 32_768

# Below this class size, a resample may miss the class entirely and be discarded. Even with one
# account per class, 40% of resamples are usable, so drawing four times as many leaves enough.
_RARE_CLASS_THRESHOLD = 30
_RARE_CLASS_FACTOR = 4


def compare_auc_delong(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run DeLong's paired AUC comparison for each (`model_a`, `model_b`) row of `pairs`.

    `scores` has one row per `model` and `id`. Each pair is compared on the accounts that both
    models scored with the same label, returning `n_accounts`, `auc_difference` and `std_error`.

    An account's placement value is the fraction of opposite-class accounts that it is correctly
    ranked against. Ties count as half, so it is computed as the mean of two running counts: one
    with tied defaults sorted first and one with them last. This avoids skew by splitting tied rows
    across tasks, even when most accounts have the same score.
    """
    pair_keys = ["model_a", "model_b"]
    pair_models = pairs.select(*pair_keys, explode(array(*pair_keys)).alias("model"))
    paired_scores = (
        join_lookup(scores, pair_models, ["model"])
        .groupBy("id", *pair_keys, "label")
        .agg(
            expr("max(if(model = model_a, risk_score, NULL)) AS score_a"),
            expr("max(if(model = model_b, risk_score, NULL)) AS score_b"),
        )
        .dropna()
    )
    stacked_scores = paired_scores.selectExpr(
        *pair_keys,
        "id",
        "label",
        "1 - label AS other",
        "stack(2, 1, score_a, -1, score_b) AS (sign, risk_score)",
    ).withColumn("ties", explode(lit([1, -1])))
    order = ["risk_score", col("label") * col("ties"), "id"]
    placement = """CASE label
        WHEN 1 THEN try_divide(other_before, other_total)
        ELSE try_divide(label_total - label_before, label_total) END"""
    placement_diffs = (
        with_running_totals(
            stacked_scores, order, ["label", "other"], [*pair_keys, "sign", "ties"]
        )
        .groupBy("id", *pair_keys, "label")
        .agg(expr(f"sum(sign * {placement}) / 2 AS gap"))
    )
    non_default_diff, default_diff = (
        when(col("label") == label, col("gap")) for label in (0, 1)
    )
    variance = sum(
        try_divide(var_samp(diff), count(diff))
        for diff in (non_default_diff, default_diff)
    )
    results = placement_diffs.groupBy(*pair_keys).agg(
        count("*").alias("n_accounts"),
        avg(default_diff).alias("auc_difference"),
        sqrt(variance).alias("std_error"),
    )
    return pairs.join(results, pair_keys, "left").fillna({"n_accounts": 0})


def bootstrap_auc(
    scores: DataFrame,
    by: Sequence[str],
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact `auc`, `std_error` and a 95% confidence interval per group with both classes.

    Uses the Poisson bootstrap: each account gets an independent Poisson(1) weight in each resample.
    The scores are sorted once and split into chunks, and each task draws all resamples for its
    chunk, so the data is never replicated. Resample 0 is the original data.
    """
    distribute_package(scores.sparkSession)
    counts = with_running_totals(
        count_labels_by_score(scores, by),
        ["risk_score"],
        ["defaults", "non_defaults"],
        by,
    )
    minority_count = least("defaults_total", "non_defaults_total")
    chunk = expr(f"(defaults_before + non_defaults_before) div {ACCOUNTS_PER_CHUNK}")
    factor = when(minority_count < _RARE_CLASS_THRESHOLD, _RARE_CLASS_FACTOR).otherwise(
        1
    )
    chunks = counts.filter(minority_count > 0).select(
        struct(*by, chunk.alias("chunk")).alias("part"),
        random_hash("bootstrap", *by, chunk, seed=seed).alias("seed"),
        (factor * n_resamples).alias("resamples"),
        "risk_score",
        "defaults",
        "non_defaults",
    )
    part_type = dict(chunks.dtypes)["part"]
    chunk_stats = group_without_coalescing(chunks, "part").applyInArrow(
        _resample_chunk,
        f"part {part_type}, resample int, defaults double, non_defaults double, wins double",
    )
    u_statistic = expr("sum(wins + defaults * lower)")
    aucs = (
        chunk_stats.select("part.*", "resample", "defaults", "non_defaults", "wins")
        .withColumn(
            "lower", sum_preceding("non_defaults", ["chunk"], [*by, "resample"])
        )
        .groupBy(*by, "resample")
        .agg(
            try_divide(u_statistic, F.sum("defaults") * F.sum("non_defaults")).alias(
                "auc"
            )
        )
    )
    resampled_auc = when(col("resample") > 0, col("auc"))
    return aucs.groupBy(*by).agg(
        min_by("auc", "resample").alias("auc"),
        stddev_samp(resampled_auc).alias("std_error"),
        percentile(resampled_auc, 0.025).alias("auc_low"),
        percentile(resampled_auc, 0.975).alias("auc_high"),
    )


def _resample_chunk(chunk: pa.Table) -> pa.Table:
    """Compute the chunk's class counts and Mann-Whitney U statistic (`wins`) per resample."""
    chunk = chunk.sort_by("risk_score")
    rng = np.random.default_rng(chunk["seed"][0].as_py() % 2**64)
    observed = np.stack(
        [chunk["defaults"].to_numpy(), chunk["non_defaults"].to_numpy()]
    )
    nonzero_indices = np.flatnonzero(observed)
    counts = observed.astype(float)
    totals = np.empty((chunk["resamples"][0].as_py() + 1, 3))
    for resample in range(len(totals)):
        if resample:
            counts.put(nonzero_indices, rng.poisson(observed.take(nonzero_indices)))
        defaults, non_defaults = counts
        totals[resample] = (
            defaults.sum(),
            non_defaults.sum(),
            defaults @ (non_defaults.cumsum() - non_defaults / 2),
        )
    return pa.table(
        {
            "part": pa.repeat(chunk["part"][0], len(totals)),
            "resample": np.arange(len(totals), dtype=np.int32),
            **dict(zip(("defaults", "non_defaults", "wins"), totals.T)),
        }
    )
