"""Test jobs against hand-computed results on small synthetic datasets."""

import math
from datetime import date, datetime

import pytest

from riskqueue.plans import evaluation, explanation, profiling, scoring, updates
from tests.helpers import make_account, write_tables

ACCOUNTS = [
    make_account(1, [2, 1, 0, 0, 0, 0], bills=500.0, label=1, age=25, limit_bal=1000.0),
    make_account(2, [1, 1, 0, 0, 0, 0], bills=-20.0, label=0, age=29, limit_bal=3000.0),
    make_account(
        3, [0, 0, 0, 0, 0, 0], bills=70.0, label=1, age=60, limit_bal=-5.0, sex=2
    ),
    make_account(
        4, [3, 1, 0, 0, 0, 0], bills=40.0, label=0, age=41, limit_bal=1000.0, sex=2
    ),
    make_account(5, [None, 0, 0, 0, 0, 0], label=None, age=None, limit_bal=math.nan),
    make_account(6, label=0, age=30, limit_bal=None),
]

# Columns: score_id, model, account id, split, label, risk_score. Account 1 was scored twice.
SCORES = [
    (1, "live", 1, "serve", 1, 0.1),
    (2, "live", 1, "serve", 1, 0.6),
    (3, "live", 2, "serve", 0, 0.6),
    (4, "live", 3, "serve", 1, 0.9),
    (5, "live", 4, "serve", 0, 0.25),
    (6, "live", 5, "serve", None, 55.0),
    (7, "live", 99, "serve", None, 0.5),
    (8, "trial", 11, "val", 1, 0.4),
    (9, "trial", 12, "val", 0, 0.35),
    (10, "trial", 13, "val", 1, 0.3),
    (11, "trial", 14, "val", 0, 0.1),
    (12, "trial", 15, "test", 1, 0.3),
    (13, "trial", 16, "test", 0, 0.7),
]

# Columns: account id, feature_values, shap_values. Includes one duplicate row, one that
# violates SHAP additivity, and two malformed rows (a NaN value and a wrong array length).
EXPLANATIONS = [
    (1, [1.0, 0.0, 2.0, -1.5], [0.25, 0.25, 1.0, -0.5]),
    (1, [1.0, 0.0, 2.0, -1.5], [0.25, 0.25, 1.0, -0.5]),
    (2, [1.0, 0.0, 1.0, -1.1], [-0.25, 0.0, 0.0, 1.5]),
    (3, [0.0, 1.0, 0.0, 2.0], [0.0, math.nan, 0.0, 1.0]),
    (4, [0.0], [1.0]),
]


def make_stump_rows(
    family: str,
    feature_no: int,
    threshold: float,
    left_value: float,
    right_value: float,
) -> list[dict]:
    nodes = [
        (1, feature_no, threshold, 0.0, 2.0),
        (2, -1, 0.0, left_value, 1.0),
        (3, -1, 0.0, right_value, 1.0),
    ]
    columns = "model_family tree_no node_no feature_no threshold leaf_value cover"
    return rows_to_dicts(columns, [(family, 0, *node) for node in nodes])


def rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def rounded(value: object) -> object:
    return round(value, 4) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    """Return a function that runs a job on the test data and collects its sorted rows.

    The forest and logistic models use only max delay; the other models use only age.
    """
    encoder_rows = [
        ("cat__SEX_1", 0, "sex", "cat", 1, 0.0, 1.0),
        ("cat__SEX_2", 1, "sex", "cat", 2, 0.0, 1.0),
        ("num__MAX_DELAY", 2, "max_delay", "num", 0, 0.0, 1.0),
        ("num__AGE", 3, "age", "num", 0, 40.0, 10.0),
    ]
    weight_rows = [
        ("logistic", 1, 0, 0.0, [0, 0, 1.0, 0]),
        ("network", 1, 0, 0.0, [0, 0, 0, -2.0]),
    ]
    update_rows = [(0, 1, 5, 0), (1, 1, 9, 1), (1, 1, 9, 1), (2, 4, 9, 0), (3, 5, 9, 1)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        accounts=ACCOUNTS,
        account_updates=[
            dict(
                ACCOUNTS[account_id - 1],
                update_id=update_id,
                updated_at=datetime(2025, 2, day),
                label=label,
            )
            for update_id, account_id, day, label in update_rows
        ],
        model_scores=rows_to_dicts("score_id model id split label risk_score", SCORES),
        attributions=rows_to_dicts(
            "model base_value model_output id feature_values shap_values",
            [("live", 0.0, 1.0, *row) for row in EXPLANATIONS],
        ),
        saved_encoder=rows_to_dicts(
            "feature feature_no source_column kind category center spread", encoder_rows
        ),
        saved_trees=[
            *make_stump_rows("forest", 2, 2.5, 0.1, 0.9),
            *make_stump_rows("boosted", 3, 0.0, 2.0, -2.0),
        ],
        saved_weights=rows_to_dicts(
            "model_family layer_no unit_no bias weights", weight_rows
        ),
    )

    def run_job(job, condition: str = "true") -> list[tuple]:
        rows = job(spark, data_dir).filter(condition).collect()
        return sorted(tuple(map(rounded, row)) for row in rows)

    return run_job


def test_column_profile(result_of):
    assert result_of(profiling.column_profile, "column_name = 'limit_bal'") == [
        ("limit_bal", 4, 2, 3, 1, -5, 3000, 4995 / 4)
    ]


def test_default_rate_by_segment(result_of):
    assert result_of(profiling.default_rate_by_segment, "dimension = 'age_band'") == [
        ("age_band", "20", 2, 2, 1, 0.5, 2000),
        ("age_band", "30", 1, 1, 0, 0, None),
        ("age_band", "40", 1, 1, 0, 0, 1000),
        ("age_band", "60", 1, 1, 1, 1, -5),
        ("age_band", "missing", 1, 0, 0, None, None),
    ]


def test_status_roll_rates(result_of):
    assert result_of(profiling.status_roll_rates, "to_month <= 2") == [
        (1, 0, 0, 2, 1),
        *((1, 1, status, 1, 0.3333) for status in (1, 2, 3)),
        *((2, 0, status, 3, 0.5) for status in (0, 1)),
    ]


def test_threshold_curve(result_of):
    assert result_of(evaluation.threshold_curve, "model = 'live'") == [
        ("live", "serve", 0.25, 2, 2, 1, 1, 0.5),
        ("live", "serve", 0.6, 2, 1, 1, 0.5, 0.6667),
        ("live", "serve", 0.9, 1, 0, 0.5, 0, 1),
    ]


def test_lift_table(result_of):
    assert result_of(evaluation.lift_table, "model = 'live'") == [
        ("live", "serve", 1, 1, 1, 0.9, 0.5, 2),
        ("live", "serve", 3, 1, 1, 0.6, 1, 2),
        ("live", "serve", 6, 1, 0, 0.6, 1, 0),
        ("live", "serve", 8, 1, 0, 0.25, 1, 0),
    ]


def test_tune_threshold(result_of):
    assert result_of(evaluation.tune_threshold) == [("trial", 0.3, 0.8, 0.6667, 0)]


def test_segment_metrics(result_of):
    assert result_of(evaluation.segment_metrics, "dimension <> 'marriage'") == [
        ("live", "education", "2", 4, 0.875, 1, 0.5),
        ("live", "sex", "1", 2, 0.5, 1, 1),
        ("live", "sex", "2", 2, 1, 1, 0),
    ]


def test_impurity_importance(result_of):
    assert result_of(explanation.impurity_importance, "feature LIKE 'num%'") == [
        ("num__AGE", 0, 0, 0),
        ("num__MAX_DELAY", 1, 0.6667, 1),
    ]


def test_shap_top_features(result_of):
    assert result_of(explanation.shap_top_features) == [
        ("live", 1, "num__AGE", 1, 2),
        ("live", 2, "num__MAX_DELAY", 0.5, 2),
        ("live", 3, "cat__SEX_1", 0.25, 2),
        ("live", 4, "cat__SEX_2", 0.125, 2),
    ]


def test_shap_summary_table(result_of):
    assert result_of(explanation.shap_summary_table, "place = 1") == [
        ("live", 1, "num__AGE", 1, -1.5, -0.5),
        ("live", 2, "num__AGE", 1, -1.1, 1.5),
    ]


def test_priority_reason_codes(result_of):
    assert result_of(explanation.priority_reason_codes) == [
        (1, 1, 1, "max_delay", 1),
        (1, 1, 2, "sex", 0.5),
        (2, 3, 1, "age", 1.5),
        (4, 2, 0, None, None),
    ]


def test_attribution_audit(result_of):
    assert result_of(explanation.attribution_audit) == [
        ("live", 2, "not_additive", 0.25),
        ("live", 3, "missing_value", None),
        ("live", 4, "wrong_length", None),
    ]


def test_monthly_model_backtest(result_of):
    assert result_of(
        updates.monthly_model_backtest, "model_family IN ('boosted', 'forest')"
    ) == [
        (date(2025, 2, 1), "boosted", 2, 0.5, 0.5, 1),
        (date(2025, 2, 1), "forest", 2, 0.5, 0.5, 0),
    ]


def test_attach_scores(result_of):
    assert result_of(scoring.attach_scores, "id NOT IN (2, 3, 4)") == [
        (1, "ok", 2, 0.6, 2),
        (5, "bad_score", 6, None, 0),
        (6, "unscored", None, None, 0),
        (99, "unknown_account", 7, None, None),
    ]
