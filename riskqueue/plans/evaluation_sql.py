"""DuckDB reference queries for the jobs in `evaluation`."""

from riskqueue.operators.baselines import PUBLISHED
from riskqueue.plans.shared_sql import (
    CURRENT_SCORES_CTE,
    auc_sql,
    confusion_metrics_sql,
    features_cte,
    unpivot_sql,
    mean_rank_sql,
)
from riskqueue.schema import CATEGORICAL_COLUMNS

_BASELINE_VALUES = ", ".join(
    f"('{technique}', {error_rate}::DOUBLE, {area_ratio}::DOUBLE)"
    for technique, (error_rate, area_ratio) in PUBLISHED.items()
)

TUNING_RESULTS_CTE = f"""{CURRENT_SCORES_CTE},
aucs AS {auc_sql("labelled_scores", "model, split")},
matrices AS {confusion_metrics_sql("labelled_scores", "model, split")},
candidates AS (
    SELECT model, run_name, model_family, grid_index, params,
        coalesce(n_accounts, 0) AS n_val, auc AS val_auc,
        row_number() OVER (
            PARTITION BY run_name, model_family ORDER BY auc DESC NULLS LAST, grid_index
        )::INT AS place
    FROM model_trials LEFT JOIN (FROM aucs WHERE split = 'val') USING (model)
),
chosen AS (
    SELECT run_name, model_family,
        row_number() OVER (PARTITION BY run_name ORDER BY auc DESC NULLS LAST, model)::INT AS place,
        model, params AS best_params, val_auc, auc AS test_auc_roc, accuracy AS test_accuracy,
        default_precision AS test_precision, default_recall AS test_recall, f1 AS test_f1
    FROM candidates
    LEFT JOIN (FROM aucs JOIN matrices USING (model, split) WHERE split = 'test') USING (model)
    WHERE candidates.place = 1 AND val_auc IS NOT NULL
),
winners AS (SELECT * FROM chosen WHERE place = 1 AND test_auc_roc IS NOT NULL),
published AS (
    SELECT technique, (area_ratio + 1) / 2 AS baseline_auc, 1 - error_rate AS baseline_accuracy
    FROM (VALUES {_BASELINE_VALUES}) results(technique, error_rate, area_ratio)
)"""

_CURVE_CTE = f"""{CURRENT_SCORES_CTE},
curve AS (
    SELECT DISTINCT model, split, risk_score AS threshold,
        count(*) FILTER (label = 1) OVER downwards AS tp,
        count(*) FILTER (label = 0) OVER downwards AS fp,
        count(*) FILTER (label = 1) OVER whole AS n_defaults,
        count(*) FILTER (label = 0) OVER whole AS n_non_defaults
    FROM labelled_scores
    WINDOW whole AS (PARTITION BY model, split),
        downwards AS (PARTITION BY model, split ORDER BY risk_score DESC)
)"""

ROC_AUC = f"""
WITH {TUNING_RESULTS_CTE}
SELECT model, split, n_defaults, n_non_defaults, auc, 2 * auc - 1 AS area_ratio FROM aucs
"""

CONFUSION_METRICS = f"WITH {TUNING_RESULTS_CTE} SELECT * FROM matrices"

THRESHOLD_CURVE = f"""
WITH {_CURVE_CTE}
SELECT model, split, threshold, tp, fp, tp / nullif(n_defaults, 0) AS true_positive_rate,
    fp / nullif(n_non_defaults, 0) AS false_positive_rate, tp / (tp + fp) AS default_precision
FROM curve
"""

LIFT_TABLE = f"""
WITH {CURRENT_SCORES_CTE},
placed AS (
    SELECT *, sum(label) OVER whole AS all_defaults, avg(label) OVER whole AS default_rate,
        10 * (row_number() OVER (PARTITION BY model, split ORDER BY risk_score DESC, id) - 1)
            // count(*) OVER whole + 1 AS decile
    FROM labelled_scores WINDOW whole AS (PARTITION BY model, split)
)
SELECT model, split, decile::INT AS decile, count(*) AS n_accounts,
    sum(label)::BIGINT AS n_defaults, avg(risk_score) AS mean_score,
    sum(sum(label)) OVER (PARTITION BY model, split ORDER BY decile) / nullif(all_defaults, 0)
        AS captured_share,
    avg(label) / nullif(default_rate, 0) AS lift
FROM placed GROUP BY model, split, decile, all_defaults, default_rate
"""

TUNED_THRESHOLDS = f"""
WITH {_CURVE_CTE},
best AS (
    SELECT model, threshold, 2 * tp / (tp + fp + n_defaults) AS val_f1
    FROM curve WHERE split = 'val' AND n_defaults > 0
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY val_f1 DESC, threshold DESC) = 1
),
tested AS (
    SELECT best.*, label, (risk_score >= threshold)::INT AS tuned, (risk_score >= 0.5)::INT AS half
    FROM best LEFT JOIN (FROM labelled_scores WHERE split = 'test') USING (model)
)
SELECT model, threshold, val_f1,
    2 * sum(label * tuned) / greatest(sum(label + tuned), 1) AS test_f1,
    2 * sum(label * half) / greatest(sum(label + half), 1) AS test_f1_at_half
FROM tested GROUP BY model, threshold, val_f1
"""

SEGMENT_METRICS = f"""
WITH {CURRENT_SCORES_CTE}, {features_cte("accounts")},
segmented AS (
    SELECT model, name AS dimension, coalesce(value::INT::VARCHAR, 'missing') AS segment,
        label, risk_score
    FROM labelled_scores JOIN {unpivot_sql("cleaned", CATEGORICAL_COLUMNS)} USING (id)
    WHERE split IN ('test', 'serve')
)
SELECT model, dimension, segment, n_accounts, auc, tp / nullif(tp + fn, 0) AS true_positive_rate,
    fp / nullif(fp + tn, 0) AS false_positive_rate
FROM {auc_sql("segmented", "model, dimension, segment")}
JOIN {confusion_metrics_sql("segmented", "model, dimension, segment")} USING (model, dimension, segment)
"""

RANKED_CANDIDATES = f"""
WITH {TUNING_RESULTS_CTE}
SELECT * EXCLUDE (params), place = 1 AND val_auc IS NOT NULL AS chosen FROM candidates
"""

CHOSEN_MODEL_METRICS = f"WITH {TUNING_RESULTS_CTE} SELECT * FROM chosen"

BASELINE_COMPARISON = f"""
WITH {TUNING_RESULTS_CTE}
SELECT run_name, model_family, model, test_auc_roc AS test_auc, baseline_auc,
    (test_auc_roc - baseline_auc) / baseline_auc * 100 AS improvement_pct,
    if(baseline_auc IS NULL, 'There is no published baseline for this family',
        'Baseline converted from the published area ratio') AS note
FROM chosen LEFT JOIN published ON technique = model_family
"""

RUN_SUMMARY = f"""
WITH {TUNING_RESULTS_CTE},
sizes AS (
    SELECT run_name, count(DISTINCT id) FILTER (split = 'train') AS n_train,
        count(DISTINCT id) FILTER (split = 'val') AS n_val,
        count(DISTINCT id) FILTER (split = 'test') AS n_test
    FROM model_scores JOIN model_trials USING (model) GROUP BY run_name
),
by_validation AS (
    SELECT run_name, first(model ORDER BY val_auc DESC, model) AS best_on_val
    FROM chosen GROUP BY run_name
)
SELECT run_name, model AS best_model, test_auc_roc AS best_model_test_auc, best_on_val,
    n_train, n_val, n_test
FROM winners JOIN by_validation USING (run_name) JOIN sizes USING (run_name)
"""

WINNER_AGAINST_BASELINES = f"""
WITH {TUNING_RESULTS_CTE}
SELECT run_name, technique, model, test_auc_roc AS test_auc, test_accuracy, baseline_auc,
    baseline_accuracy, (test_auc_roc - baseline_auc) / baseline_auc * 100 AS improvement_pct
FROM (SELECT *, unnest({list(PUBLISHED)}) AS technique FROM winners)
JOIN published USING (technique)
"""


def _opposite_class_below_sql(score_col: str) -> str:
    """Build SQL that counts the opposite-class rows scoring below each row; ties count as 0.5."""
    pair_keys = "model_a, model_b"
    return f"({mean_rank_sql(pair_keys, score_col)} - {mean_rank_sql(f'{pair_keys}, label', score_col)})"


AUC_DIFFERENCES = f"""
WITH {TUNING_RESULTS_CTE},
rivals AS (
    SELECT a.run_name, a.model AS model_a, b.model AS model_b
    FROM chosen a JOIN chosen b ON a.run_name = b.run_name AND a.model < b.model
),
tested AS (SELECT * FROM labelled_scores WHERE split = 'test'),
shared AS (
    SELECT model_a, model_b, a.label, a.risk_score AS score_a, b.risk_score AS score_b
    FROM rivals
    JOIN tested a ON a.model = model_a
    JOIN tested b ON b.model = model_b AND b.id = a.id AND b.label = a.label
),
gaps AS (
    SELECT model_a, model_b, label,
        (2 * label - 1) * ({_opposite_class_below_sql("score_a")} - {_opposite_class_below_sql("score_b")}) / nullif(
            count(*) OVER (PARTITION BY model_a, model_b)
                - count(*) OVER (PARTITION BY model_a, model_b, label), 0
        ) AS gap
    FROM shared
)
SELECT run_name, model_a, model_b, count(label) AS n_accounts,
    avg(gap) FILTER (label = 1) AS auc_difference,
    sqrt(var_samp(gap) FILTER (label = 1) / sum(label)
        + var_samp(gap) FILTER (label = 0) / sum(1 - label)) AS std_error
FROM rivals LEFT JOIN gaps USING (model_a, model_b) GROUP BY run_name, model_a, model_b
"""
