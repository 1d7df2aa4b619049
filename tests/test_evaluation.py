"""Tests for metrics, uncertainty estimates, calibration and the evaluation reports."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from riskqueue.operators import uncertainty
from riskqueue.operators.calibration import calibrate
from riskqueue.operators.evaluation import compute_approx_auc, evaluate_scores
from riskqueue.operators.sizing import create_local_df
from riskqueue.plans import evaluation, evaluation_sql, scoring
from tests.helpers import assert_same_table, pairwise_auc, run_sql

pytestmark = pytest.mark.usefixtures("many_tasks")

SCORE_SCHEMA = "model string, id bigint, label int, risk_score double"


@pytest.fixture(scope="module")
def made_up() -> pd.DataFrame:
    """Return synthetic scores for four models: continuous, heavily tied, narrow-range and constant."""
    rng = np.random.default_rng(0)
    labels = (rng.random(900) < 0.3).astype(np.int32)
    smooth = np.clip(rng.normal(0.4 + 0.15 * labels, 0.2), 0, 1)
    scores_by_model = dict(
        smooth=smooth, tied=smooth.round(1), crowded=0.3001 + smooth / 1e7, same=0.3
    )
    return pd.concat(
        pd.DataFrame(
            {"model": model, "id": range(900), "label": labels, "risk_score": scores}
        )
        for model, scores in scores_by_model.items()
    )


def delong_standard_error(
    labels: pd.Series, *signed_scores: tuple[int, pd.Series]
) -> float:
    """Compute the standard error of an AUC or AUC difference from all positive-negative pairs."""
    comparisons = sum(
        sign
        * np.sign(
            np.subtract.outer(*(scores[labels == label].to_numpy() for label in (1, 0)))
        )
        / 2
        for sign, scores in signed_scores
    )
    return math.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (comparisons.mean(0), comparisons.mean(1))
        )
    )


def test_metrics_match_hand_computed_example(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.25), (1, 0.125), (0, 0.0625)]
    scores = create_local_df(spark, rows, "label int, risk_score double")
    metrics = evaluate_scores(scores).first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp, metrics.auc) == (
        2,
        1,
        1,
        2,
        13 / 18,
    )
    assert {
        metrics.accuracy,
        metrics.default_precision,
        metrics.default_recall,
        metrics.f1,
    } == {2 / 3}
    strict_metrics = evaluate_scores(scores, threshold=0.95).first()
    assert (
        strict_metrics.default_precision,
        strict_metrics.default_recall,
        strict_metrics.f1,
    ) == (0, 0, 0)
    assert evaluate_scores(scores.where("label = 1")).first().auc is None
    assert evaluate_scores(scores.limit(0)).first().n_accounts == 0


def test_exact_and_approx_auc_match_pairwise_auc(spark, made_up):
    scores = spark.createDataFrame(made_up, SCORE_SCHEMA)
    exact = dict(evaluate_scores(scores, ["model"]).select("model", "auc").collect())
    bounds = {row.model: row for row in compute_approx_auc(scores, ["model"]).collect()}
    for model, model_scores in made_up.groupby("model"):
        low = bounds[model].auc_low
        high = bounds[model].auc_high
        assert exact[model] == pytest.approx(
            pairwise_auc(model_scores.label, model_scores.risk_score), abs=1e-12
        )
        assert low <= exact[model] <= high <= low + 0.005
        assert low <= bounds[model].auc_estimate <= high


def test_approx_auc_bounds_contain_exact_auc_for_every_logged_model(spark, small_dir):
    exact = run_sql(evaluation_sql.ROC_AUC, small_dir).to_pandas()
    merged = (
        evaluation.roc_auc_approx(spark, small_dir).toPandas().merge(exact, how="outer")
    )
    assert (merged.n_accounts == merged.n_defaults + merged.n_non_defaults).all()
    assert merged.auc.isna().equals(merged.auc_estimate.isna())
    assert merged.dropna().eval("auc_low <= auc <= auc_high <= auc_low + 0.005").all()


def test_bootstrap_matches_delong_standard_error_regardless_of_partitioning(
    spark, made_up, monkeypatch
):
    monkeypatch.setattr(uncertainty, "ACCOUNTS_PER_CHUNK", 128)
    scores = spark.createDataFrame(made_up, SCORE_SCHEMA)
    result = uncertainty.bootstrap_auc(scores, ["model"]).toArrow()
    assert_same_table(
        result, uncertainty.bootstrap_auc(scores.repartition(3), ["model"]).toArrow()
    )
    for row in result.to_pandas().itertuples():
        model_scores = made_up[made_up.model == row.model]
        std_error = delong_standard_error(
            model_scores.label, (1, model_scores.risk_score)
        )
        assert row.auc == pytest.approx(
            pairwise_auc(model_scores.label, model_scores.risk_score)
        )
        assert row.std_error == pytest.approx(std_error, rel=0.25)
        assert row.auc_low == pytest.approx(row.auc - 1.96 * std_error, abs=std_error)
        assert row.auc_high == pytest.approx(row.auc + 1.96 * std_error, abs=std_error)


def test_bootstrap_requires_only_one_account_per_class(spark, tiny_dir):
    rows = [("pair", 1, 0, 0.2), ("pair", 2, 1, 0.7), ("one_sided", 1, 1, 0.5)]
    result = uncertainty.bootstrap_auc(
        create_local_df(spark, rows, SCORE_SCHEMA), ["model"]
    )
    assert result.collect() == [("pair", 1, 0, 1, 1)]
    report = evaluation.auc_bootstrap(spark, tiny_dir).toPandas()
    assert (
        "live" in set(report.model) and report.eval("auc_low <= auc <= auc_high").all()
    )


def test_auc_differences_match_pairwise_reference(spark, made_up):
    model_pairs = [("smooth", "tied"), ("smooth", "unscored")]
    result = uncertainty.compare_auc_delong(
        spark.createDataFrame(made_up, SCORE_SCHEMA),
        create_local_df(spark, model_pairs, "model_a string, model_b string"),
    )
    a, b = (made_up[made_up.model == model] for model in model_pairs[0])
    difference = pairwise_auc(a.label, a.risk_score) - pairwise_auc(
        b.label, b.risk_score
    )
    std_error = delong_standard_error(a.label, (1, a.risk_score), (-1, b.risk_score))
    assert sorted(result.collect()) == [
        (*model_pairs[0], 900, pytest.approx(difference), pytest.approx(std_error)),
        (*model_pairs[1], 0, None, None),
    ]


def test_calibration_matches_isotonic_regression(spark):
    rng = np.random.default_rng(3)
    grid = [0.0, *np.linspace(0.1, 0.9, 30), 0.95, math.nextafter(0.95, 1)]
    rows = [(float(s), int(rng.random() < s)) for s in rng.choice(grid[1:-2], 400)]
    rows += [
        (grid[-2], 0),
        (grid[-1], 1),
        *((s, None) for s in (0.0, 0.333, 1.0)),
        (0.5, -1),
    ]
    result = calibrate(
        create_local_df(spark, rows, "risk_score double, label int")
    ).toPandas()
    score_stats = (
        result[result.label >= 0].groupby("risk_score").label.agg(["sum", "count"])
    )
    cum_defaults, cum_counts = (
        np.append(0, score_stats[name].cumsum()) for name in score_stats
    )

    def compute_isotonic_rate(index: int) -> float:
        return max(
            (
                (cum_defaults[index + 1 :] - cum_defaults[start])
                / (cum_counts[index + 1 :] - cum_counts[start])
            ).min()
            for start in range(index + 1)
        )

    steps = np.maximum(
        score_stats.index.searchsorted(result.risk_score, "right") - 1, 0
    )
    assert list(result.calibrated_score) == pytest.approx(
        [compute_isotonic_rate(step) for step in steps]
    )


def test_calibration_is_monotonic_and_returns_null_without_labels(spark, small_dir):
    result = (
        scoring.calibrate_scores(spark, small_dir).toPandas().sort_values("risk_score")
    )
    assert result.id.is_unique and result.calibrated_score.is_monotonic_increasing
    assert result.calibrated_score.mean() < result.risk_score.mean()
    unlabelled = create_local_df(spark, [(0.4, None)], "risk_score double, label int")
    assert calibrate(unlabelled).collect() == [(0.4, None, None)]
