"""DuckDB SQL for the expected output of each streaming job after a full archive replay."""

from riskqueue.plans.evaluation_sql import CONFUSION_METRICS
from riskqueue.plans.loading_sql import LOADED_ACCOUNTS
from riskqueue.plans.shared_sql import (
    SCORES_SUBQUERY,
    MAX_DELAY_EXPR,
    format_each,
    features_cte,
    with_saved_scores,
)
from riskqueue.plans.updates_sql import MERGED_ACCOUNTS, UPDATED_RANKING
from riskqueue.schema import DERIVED_FEATURES

LOADED_FEATURES = f"""
WITH loaded AS ({LOADED_ACCOUNTS}), {features_cte("loaded")}
SELECT id, file_name, line_no, education, marriage, {format_each("{0}", DERIVED_FEATURES)}, label
FROM features JOIN (SELECT id, file_name, line_no FROM loaded) USING (id)
"""

STORED_ACCOUNTS = f"SELECT * EXCLUDE (change_kind) FROM ({MERGED_ACCOUNTS})"

_DISTINCT_UPDATES = "(SELECT DISTINCT * REPLACE (update_id AS id) FROM account_updates)"

SCORE_LOG = f"""{with_saved_scores(_DISTINCT_UPDATES, "boosted")}
SELECT update_id, owners.id, risk_score, {MAX_DELAY_EXPR} AS delay_severity,
    risk_score * delay_severity AS priority_score
FROM (SELECT DISTINCT update_id, id FROM account_updates) owners
JOIN cleaned ON cleaned.id = update_id
LEFT JOIN saved_scores ON saved_scores.id = update_id
"""

TOP_PRIORITY = f"SELECT * FROM ({UPDATED_RANKING}) WHERE priority_rank <= 10"

DELAY_ALERTS = """
WITH stated AS (
    SELECT DISTINCT update_id, id, updated_at, received_at, greatest(pay_0, 0) AS delay
    FROM account_updates WHERE pay_0 IS NOT NULL
),
fresh AS (
    SELECT * FROM stated ANTI JOIN stated earlier ON earlier.id = stated.id
        AND (earlier.received_at, earlier.update_id) < (stated.received_at, stated.update_id)
        AND (earlier.updated_at, earlier.update_id) > (stated.updated_at, stated.update_id)
)
SELECT update_id, id,
    coalesce(lag(delay) OVER (PARTITION BY id ORDER BY received_at, update_id), greatest(pay_0, 0))
        AS old_delay,
    delay AS new_delay
FROM fresh LEFT JOIN accounts USING (id) QUALIFY new_delay > old_delay
"""

DAILY_ACTIVITY = f"""
WITH events AS (
    SELECT DISTINCT score_id, model, scored_at::DATE AS score_day,
        if(risk_score BETWEEN 0 AND 1, risk_score, NULL) AS valid_score
    FROM {SCORES_SUBQUERY} WHERE epoch_us(received_at) - epoch_us(scored_at) <= 168 * 3600e6
)
SELECT model, score_day, count(*) AS n_scores, count(*) - count(valid_score) AS n_failed,
    count(*) FILTER (valid_score >= 0.5) AS n_flagged, avg(valid_score) AS mean_score
FROM events GROUP BY model, score_day
"""

CURRENT_CONFUSION = (
    f"SELECT model, split, tn, fp, fn, tp, f1 FROM ({CONFUSION_METRICS})"
)
