"""DuckDB reference queries for the jobs in `explanation` that can be expressed in SQL."""

from riskqueue.plans.ranking_sql import LIVE_RANKING_CTE
from riskqueue.plans.shared_sql import with_saved_scores

_SHAP_ENTRIES_CTE = """
logged AS (
    SELECT *,
        coalesce(len(feature_values) = len(shap_values)
            AND len(shap_values) = (SELECT count(*) FROM saved_encoder), false) AS has_width,
        len([x FOR x IN feature_values || shap_values IF isfinite(x) IS NOT TRUE]) > 0 AS has_gaps
    FROM attributions QUALIFY row_number() OVER (PARTITION BY model, id) = 1
),
entries AS (
    SELECT * FROM (
        SELECT model, id, unnest(range(len(shap_values))) AS feature_no,
            unnest(feature_values) AS feature_value, unnest(shap_values) AS shap_value
        FROM logged WHERE has_width AND NOT has_gaps
    ) JOIN saved_encoder USING (feature_no)
),
strongest AS (
    SELECT model,
        row_number() OVER (
            PARTITION BY model ORDER BY mean_abs_shap DESC, feature_no
        )::INT AS place,
        feature, mean_abs_shap, n_accounts
    FROM (
        SELECT model, feature, feature_no, avg(abs(shap_value) ORDER BY id) AS mean_abs_shap,
            count(*) AS n_accounts
        FROM entries GROUP BY model, feature, feature_no
    )
    QUALIFY place <= 15
)"""

TOP_FEATURES = f"WITH {_SHAP_ENTRIES_CTE} SELECT * FROM strongest"

SUMMARY_POINTS = f"""
WITH {_SHAP_ENTRIES_CTE}
SELECT model, id, feature, place, feature_value, shap_value
FROM entries JOIN strongest USING (model, feature)
"""

REASON_CODES = f"""
WITH {LIVE_RANKING_CTE}, {_SHAP_ENTRIES_CTE},
contributions AS (
    SELECT id, source_column, round(sum(shap_value ORDER BY feature_no), 9) AS contribution
    FROM entries WHERE model = 'live' GROUP BY id, source_column
),
reasons AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY contribution DESC, source_column) AS place
    FROM contributions WHERE contribution > 0 QUALIFY place <= 3
)
SELECT id, priority_rank, coalesce(place, 0)::INT AS reason_no, source_column, contribution
FROM ranking LEFT JOIN reasons USING (id) WHERE priority_score > 0
"""

INVALID_EXPLANATIONS = f"""
WITH {_SHAP_ENTRIES_CTE},
summed AS (SELECT *, base_value + list_sum(shap_values) - model_output AS difference FROM logged)
SELECT model, id,
    CASE
        WHEN NOT has_width THEN 'wrong_length'
        WHEN has_gaps OR isfinite(base_value + model_output) IS NOT TRUE THEN 'missing_value'
        WHEN abs(difference) > 0.0001 THEN 'not_additive'
    END AS fault,
    if(fault = 'not_additive', difference, NULL) AS gap
FROM summed WHERE fault IS NOT NULL
"""

IMPURITY_IMPORTANCE = f"""{with_saved_scores("accounts", "forest")},
impurities AS (
    SELECT tree_no, node_no, 2 * sum(label) * sum(1 - label) / count(*) AS impurity
    FROM walks JOIN complete USING (id) WHERE label IN (0, 1) GROUP BY tree_no, node_no
),
children AS (
    SELECT tree_no, node_no // 2 AS node_no, sum(impurity) AS remaining FROM impurities GROUP BY ALL
),
gains AS (
    SELECT feature, count(node_no) AS n_nodes, coalesce(sum(impurity - remaining), 0) AS gain
    FROM saved_encoder
    LEFT JOIN (FROM saved_trees WHERE model_family = 'forest') USING (feature_no)
    LEFT JOIN impurities USING (tree_no, node_no)
    LEFT JOIN children USING (tree_no, node_no)
    GROUP BY feature
)
SELECT *, coalesce(gain / nullif(sum(gain) OVER (), 0), 0) AS importance FROM gains
"""
