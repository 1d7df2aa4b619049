"""DuckDB reference queries for the jobs in `preparation` that do not depend on random sampling."""

from riskqueue.plans.shared_sql import (
    LATEST_UPDATES_CTE,
    features_cte,
    unpivot_sql,
    with_saved_scores,
)
from riskqueue.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES

CLEAN_ACCOUNTS = f"WITH {features_cte('accounts')} SELECT * FROM cleaned"

FEATURE_TABLE = f"WITH {features_cte('accounts')} SELECT * FROM features"

SPLIT_SIZES = """
WITH cuts AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS defaults,
        6 * n // 10 AS n_train, (n - n_train) // 2 AS n_val,
        ceil(n_train * defaults / greatest(n, 1) - 0.5)::BIGINT AS train_defaults,
        ceil(n_val * (defaults - train_defaults) / greatest(n - n_train, 1) - 0.5)::BIGINT
            AS val_defaults
    FROM accounts WHERE label IN (0, 1)
),
sets AS (
    SELECT unnest(['train', 'val', 'test']) AS split,
        unnest([n_train, n_val, n - n_train - n_val]) AS n_accounts,
        unnest([train_defaults, val_defaults, defaults - train_defaults - val_defaults])
            AS n_defaults
    FROM cuts
)
SELECT *, n_defaults / nullif(n_accounts, 0) AS default_rate FROM sets
"""

CLASS_WEIGHTS = """
SELECT id, label, count(*) OVER () / (2 * count(*) OVER outcome) AS balanced_weight,
    if(label = 0, 1, sum(1 - label) OVER () / count(*) OVER outcome) AS boosting_weight
FROM accounts WHERE label IN (0, 1) WINDOW outcome AS (PARTITION BY label)
"""

FITTED_ENCODER = f"""
WITH {features_cte("accounts")},
model_inputs AS (
    SELECT DISTINCT 'cat__' || upper(name) || '_' || value::INT AS feature, name, 'cat' AS kind,
        value::INT AS category, 0::DOUBLE AS center, 1::DOUBLE AS spread
    FROM {unpivot_sql("complete", CATEGORICAL_COLUMNS)}
    UNION ALL
    SELECT 'num__' || upper(name), name, 'num', 0, avg(value),
        if(count(DISTINCT value) > 1, stddev_pop(value), 1)
    FROM {unpivot_sql("complete", NUMERIC_FEATURES)} GROUP BY name
)
SELECT feature,
    (row_number() OVER (
        ORDER BY list_position({[*CATEGORICAL_COLUMNS, *NUMERIC_FEATURES]}, name), category
    ) - 1)::INT AS feature_no,
    name AS source_column, kind, category, center, spread
FROM model_inputs
"""

ENCODED_UPDATES = f"""{with_saved_scores(f"(WITH {LATEST_UPDATES_CTE} FROM latest_updates)")}
SELECT id, feature, feature_value FROM inputs
"""
