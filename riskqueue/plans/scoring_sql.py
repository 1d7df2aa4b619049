"""DuckDB SQL equivalents of the jobs in `scoring`."""

from riskqueue.models.families import FAMILIES
from riskqueue.plans.shared_sql import (
    CURRENT_SCORES_CTE,
    MAX_DELAY_EXPR,
    auc_sql,
    confusion_metrics_sql,
    features_cte,
    with_saved_scores,
)


def _scores_sql(family: str, columns: str = "risk_score") -> str:
    return f"""{with_saved_scores("accounts", family)}
SELECT id, {columns}, (risk_score >= 0.5)::INT AS predicted
FROM accounts LEFT JOIN saved_scores USING (id)
"""


LOGISTIC_SCORES = _scores_sql("logistic")
FOREST_SCORES = _scores_sql("forest")
BOOSTED_SCORES = _scores_sql("boosted", "margin, risk_score")
NETWORK_SCORES = _scores_sql("network")

SAVED_MODEL_METRICS = f"""{with_saved_scores("accounts", *FAMILIES)},
labelled AS (SELECT * FROM saved_priorities WHERE label IN (0, 1))
SELECT model_family, auc, tn, fp, fn, tp, accuracy, f1
FROM {auc_sql("labelled", "model_family")}
JOIN {confusion_metrics_sql("labelled", "model_family")} USING (model_family)
"""

RECONCILED_SCORES = f"""
WITH {features_cte("accounts")}, {CURRENT_SCORES_CTE}
SELECT id,
    CASE
        WHEN cleaned.id IS NULL THEN 'unknown_account'
        WHEN live.id IS NULL THEN 'unscored'
        WHEN live.risk_score BETWEEN 0 AND 1 THEN 'ok'
        ELSE 'bad_score'
    END AS match_status,
    score_id, if(match_status = 'ok', live.risk_score, NULL) AS risk_score,
    {MAX_DELAY_EXPR} AS delay_severity
FROM cleaned FULL JOIN (SELECT * FROM current_scores WHERE model = 'live') live USING (id)
"""
