"""DuckDB reference queries for the jobs in `ranking`."""

from riskqueue.models.families import FAMILIES
from riskqueue.plans.evaluation_sql import TUNING_RESULTS_CTE
from riskqueue.plans.shared_sql import (
    CURRENT_SCORES_CTE,
    PRIORITY_ORDER,
    MAX_DELAY_EXPR,
    format_each,
    features_cte,
    with_saved_scores,
)
from riskqueue.schema import STATUS_COLUMNS

_RANKING_COLUMNS = "id, risk_score, delay_severity, priority_score"

LIVE_RANKING_CTE = f"""{features_cte("accounts")}, {CURRENT_SCORES_CTE},
priorities AS (
    SELECT cleaned.*, risk_score, {MAX_DELAY_EXPR} AS delay_severity,
        risk_score * delay_severity AS priority_score
    FROM cleaned JOIN current_scores USING (id)
    WHERE model = 'live' AND risk_score BETWEEN 0 AND 1
),
ranking AS (
    SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS priority_rank, {_RANKING_COLUMNS}
    FROM priorities
)"""


def boosted_ranking_sql(source: str) -> str:
    """Build the query that ranks the raw accounts in `source` using the saved boosted model."""
    return f"""{with_saved_scores(source, "boosted")}
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS priority_rank, {_RANKING_COLUMNS}
FROM saved_priorities
"""


PORTFOLIO_RANKING = boosted_ranking_sql("accounts")

PRIORITY_RANKING = f"WITH {LIVE_RANKING_CTE} SELECT * FROM ranking"

TOP_PRIORITY = (
    f"WITH {LIVE_RANKING_CTE} SELECT * FROM ranking WHERE priority_rank <= 10"
)

WINNER_RANKINGS = f"""
WITH {features_cte("accounts")}, {TUNING_RESULTS_CTE},
priorities AS (
    SELECT run_name, model, id, risk_score, {MAX_DELAY_EXPR} AS delay_severity,
        risk_score * delay_severity AS priority_score
    FROM winners JOIN current_scores USING (model) JOIN cleaned USING (id)
    WHERE split = 'test' AND risk_score BETWEEN 0 AND 1
)
SELECT run_name, model,
    row_number() OVER (PARTITION BY run_name ORDER BY {PRIORITY_ORDER}) AS priority_rank,
    {_RANKING_COLUMNS}
FROM priorities
"""

CASE_STUDY = f"""
WITH {LIVE_RANKING_CTE}
SELECT 'top_priority' AS case_group, priority_rank::INT AS place, * FROM ranking WHERE place <= 3
UNION ALL
SELECT 'high_risk_no_delay', row_number() OVER (ORDER BY risk_score DESC, id)::INT AS place, *
FROM ranking WHERE delay_severity = 0 QUALIFY place <= 3
"""

RECENCY_WEIGHTED_RANKING = f"""
WITH {LIVE_RANKING_CTE},
months AS (
    SELECT id, risk_score, unnest([{format_each("{0}", STATUS_COLUMNS)}]) AS status,
        unnest([6, 5, 4, 3, 2, 1]) AS weight
    FROM priorities
),
weighted AS (
    SELECT id, risk_score,
        sum(weight * greatest(status, 0)::BIGINT) / sum(weight) FILTER (status IS NOT NULL)
            AS weighted_delay,
        risk_score * weighted_delay AS priority_score
    FROM months GROUP BY id, risk_score
)
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS priority_rank, *
FROM weighted JOIN (SELECT id, priority_rank AS worst_delay_rank FROM ranking) USING (id)
"""

WORKLOAD_BY_CUTOFF = f"""
WITH {LIVE_RANKING_CTE},
cutoffs AS (SELECT unnest(range(21)) / 4 AS cutoff)
SELECT cutoff, count(id) AS n_selected,
    coalesce(sum(bill_amt1) FILTER (bill_amt1 > 0), 0) AS balance,
    count(*) FILTER (label = 1) AS n_defaults,
    n_defaults / nullif(count(*) FILTER (label IN (0, 1)), 0) AS hit_rate,
    n_defaults / (SELECT nullif(count(*), 0) FROM priorities WHERE label = 1) AS captured_share
FROM cutoffs LEFT JOIN priorities ON priority_score > cutoff GROUP BY cutoff
"""

STRATEGY_BACKTEST = f"""
WITH {LIVE_RANKING_CTE},
labelled AS (SELECT * FROM priorities WHERE label IN (0, 1)),
ranks AS (
    SELECT 'priority' AS strategy, label, row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS place
    FROM labelled
    UNION ALL
    SELECT 'risk', label, row_number() OVER (ORDER BY risk_score DESC, id) FROM labelled
    UNION ALL
    SELECT 'delay', label, row_number() OVER (ORDER BY delay_severity DESC NULLS LAST, id)
    FROM labelled
),
capacities AS (
    SELECT capacity_pct, ceil((SELECT count(*) FROM labelled) * capacity_pct / 100) AS capacity
    FROM (SELECT unnest([1, 5, 10, 20, 50]) AS capacity_pct)
)
SELECT strategy, capacity_pct, count(*) AS n_contacted, count(*) FILTER (label = 1) AS n_defaults,
    n_defaults / (SELECT nullif(sum(label), 0) FROM labelled) AS captured_share
FROM capacities JOIN ranks ON place <= capacity GROUP BY strategy, capacity_pct
"""

WORKLIST_OVERLAP = f"""{with_saved_scores("accounts", *FAMILIES)},
worklists AS (
    SELECT model_family, list(id) AS ids
    FROM (
        SELECT * FROM saved_priorities
        QUALIFY row_number() OVER (PARTITION BY model_family ORDER BY {PRIORITY_ORDER})
            <= ceil(count(*) OVER (PARTITION BY model_family) / 10)
    )
    GROUP BY model_family
)
SELECT a.model_family AS family_a, b.model_family AS family_b, len(a.ids) AS list_size,
    len(list_intersect(a.ids, b.ids)) AS n_shared, n_shared / list_size AS overlap
FROM worklists a JOIN worklists b ON a.model_family < b.model_family
"""
