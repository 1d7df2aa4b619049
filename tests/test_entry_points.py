"""Tests for the end-to-end run, the exploratory study and the CLI."""

import json
from itertools import groupby
from pathlib import Path

import pytest
from riskqueue.plans import loading_sql, study
from riskqueue.training.dataset import Design
from tests.helpers import QUICK_GRIDS, run_sql


@pytest.mark.parametrize(
    "choices", [{"fractions": (0.6, 0.2, 0.3)}, {"predictors": ["label"]}]
)
def test_invalid_designs_are_rejected(choices):
    with pytest.raises(ValueError, match="sum to 1|other than id, label"):
        Design(**choices)


def test_study_reports_all_sections_and_cleans_up_checkpoints(spark, tiny_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    findings = study.exploratory_study(spark, tiny_dir, QUICK_GRIDS).toPandas()
    assert set(checkpoint_dir.rglob("part-*")) <= existing_files
    indexed = findings.set_index(["section", "subject", "measure"]).sort_index()
    assert indexed.index.is_unique and sorted(findings.section_no.unique()) == list(
        range(1, 14)
    )
    n_loaded = run_sql(loading_sql.LOADED_ACCOUNTS, tiny_dir).num_rows
    assert indexed.value["overview", "portfolio", "n_rows"] == n_loaded
    best_model = indexed.text["winner", "portfolio", "best_model"]
    test_aucs = indexed.value["model_metrics", :, "test_auc_roc"]
    assert test_aucs[best_model] == test_aucs.max()
