"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from riskqueue.plans import evaluation, explanation, preparation, profiling, scoring
from tests.helpers import settings

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job, mode: str = "simple") -> str:
        no_truncation_conf = {"spark.sql.maxMetadataStringLength": "10000"}
        with settings(
            spark, {**no_truncation_conf, "spark.sql.adaptive.enabled": "false"}
        ):
            job(spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain_job


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(
    preparation.clean_accounts,
    preparation.stratified_split,
    preparation.class_weights,
    preparation.design_matrix,
    profiling.bill_components,
    scoring.score_logistic,
)
def test_row_wise_jobs_have_no_shuffle_or_python_udf(plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job))


@parametrize_jobs(
    scoring.score_boosted,
    scoring.score_network,
    scoring.evaluate_saved_models,
    explanation.shap_forest,
)
def test_model_udf_is_evaluated_once(plan_of, job):
    assert plan_of(job).count("ArrowEvalPython") == 1


@parametrize_jobs(
    evaluation.roc_auc,
    evaluation.threshold_curve,
    evaluation.lift_table,
    evaluation.segment_metrics,
    evaluation.auc_difference_test,
    scoring.nearest_neighbor_risk,
)
def test_plan_has_no_single_partition_exchange_or_cross_join(
    spark, plan_of, monkeypatch, job
):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    # Most of the work happens in plans that end in a checkpoint, so print those plans too.
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan_of(job))


@parametrize_jobs(
    preparation.design_matrix,
    preparation.encode_updated_accounts,
    scoring.score_logistic,
    scoring.evaluate_saved_models,
    explanation.attribution_audit,
)
def test_codegen_method_size_is_within_jit_limit(plan_of, job):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_COMPILED_BYTES
