"""DuckDB SQL equivalents of the jobs in `updates`."""

from riskqueue.models.families import FAMILIES
from riskqueue.plans.ranking_sql import boosted_ranking_sql
from riskqueue.plans.shared_sql import (
    LATEST_UPDATES_CTE,
    RAW_PREDICTOR_EXPRS,
    auc_sql,
    unpivot_sql,
    with_saved_scores,
)
from riskqueue.schema import CATEGORICAL_COLUMNS, RAW_PREDICTORS, RAW_STATUS_COLUMNS

_MONTHLY_UPDATES = """(
    SELECT *, date_trunc('month', updated_at)::DATE AS month_start FROM account_updates
    QUALIFY row_number() OVER (
        PARTITION BY id, month_start ORDER BY updated_at DESC, update_id DESC
    ) = 1
)"""

MERGED_ACCOUNTS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT id, {RAW_PREDICTOR_EXPRS}, label, update_id,
    if(id IN (SELECT id FROM accounts), 'updated', 'inserted') AS change_kind
FROM latest_updates
UNION ALL
SELECT id, {RAW_PREDICTOR_EXPRS}, label, NULL, 'kept' FROM accounts ANTI JOIN latest_updates USING (id)
"""

UPDATED_RANKING = boosted_ranking_sql(f"({MERGED_ACCOUNTS})")

RANK_CHANGES = f"""
SELECT id, earlier.priority_rank AS old_rank, later.priority_rank AS new_rank,
    old_rank - new_rank AS places_gained, later.priority_score
FROM ({boosted_ranking_sql("accounts")}) earlier FULL JOIN ({UPDATED_RANKING}) later USING (id)
"""

PREDICTOR_DRIFT = f"""
WITH populations AS (
    SELECT NULL::DATE AS month_start, {RAW_PREDICTOR_EXPRS} FROM accounts
    UNION ALL
    SELECT month_start, {RAW_PREDICTOR_EXPRS} FROM {_MONTHLY_UPDATES}
),
entries AS {unpivot_sql("populations", RAW_PREDICTORS, keep="month_start")},
sorted AS (
    SELECT name, list(value ORDER BY value) AS baseline FROM entries
    WHERE month_start IS NULL AND value IS NOT NULL GROUP BY name
),
deciles AS (
    SELECT name, [baseline[ceil(k * len(baseline) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM sorted
),
shares AS (
    SELECT month_start, name, bin, count(*) AS n,
        n / sum(count(*)) OVER (PARTITION BY month_start, name) AS share
    FROM (
        SELECT month_start, name, CASE
            WHEN value IS NULL OR name IN {(*CATEGORICAL_COLUMNS, *RAW_STATUS_COLUMNS)} THEN value
            ELSE coalesce(len([edge FOR edge IN edges IF edge < value]), 0)
        END AS bin
        FROM entries LEFT JOIN deciles USING (name)
    )
    GROUP BY month_start, name, bin
),
actual AS (SELECT * FROM shares WHERE month_start IS NOT NULL),
expected AS (
    SELECT months.month_start, name, bin, share
    FROM (SELECT DISTINCT month_start, name FROM actual) months JOIN shares USING (name)
    WHERE shares.month_start IS NULL
),
bins AS (
    SELECT coalesce(actual.month_start, expected.month_start) AS month_start,
        coalesce(actual.name, expected.name) AS column_name, n,
        greatest(actual.share, 0.0001) AS a, greatest(expected.share, 0.0001) AS b
    FROM actual FULL JOIN expected ON actual.month_start = expected.month_start
        AND actual.name = expected.name AND actual.bin IS NOT DISTINCT FROM expected.bin
)
SELECT month_start, column_name, sum(n)::BIGINT AS n_accounts, sum((a - b) * ln(a / b)) AS psi
FROM bins GROUP BY month_start, column_name
"""

_UPDATES_AS_ACCOUNTS = f"(SELECT * REPLACE (update_id AS id) FROM {_MONTHLY_UPDATES})"

MONTHLY_BACKTEST = f"""{with_saved_scores(_UPDATES_AS_ACCOUNTS, *FAMILIES)},
dated AS (
    SELECT month_start, model_family, saved_priorities.label, risk_score
    FROM saved_priorities JOIN {_UPDATES_AS_ACCOUNTS} USING (id)
    WHERE saved_priorities.label IN (0, 1)
)
SELECT month_start, model_family, n_accounts, n_defaults / n_accounts AS default_rate,
    mean_score, auc
FROM {auc_sql("dated", "month_start, model_family")}
"""
