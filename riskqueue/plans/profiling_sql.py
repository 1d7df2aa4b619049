"""DuckDB reference queries for the jobs in `profiling`."""

from riskqueue.plans.shared_sql import (
    RAW_PREDICTOR_EXPRS,
    MAX_DELAY_EXPR,
    format_each,
    features_cte,
    unpivot_sql,
)
from riskqueue.schema import (
    BILL_COLUMNS,
    DERIVED_FEATURES,
    MONTHS,
    NUMERIC_FEATURES,
    RAW_PREDICTORS,
    RAW_STATUS_COLUMNS,
)

_WITH_FEATURES = f"WITH {features_cte('accounts')}"

PORTFOLIO_OVERVIEW = f"""{_WITH_FEATURES}
SELECT count(*) AS n_rows, 25 AS n_columns, (SELECT count(*) FROM complete) AS n_complete,
    count(*) FILTER (label IN (0, 1)) AS n_labelled,
    avg(label) FILTER (label IN (0, 1)) AS default_rate
FROM accounts
"""

FIRST_ACCOUNTS = "SELECT * FROM accounts ORDER BY id LIMIT 5"

CODE_COUNTS = f"""{_WITH_FEATURES},
codes AS (
    SELECT 'label' AS item, label AS code FROM accounts
    UNION ALL SELECT 'education_raw', education FROM accounts
    UNION ALL SELECT 'marriage_raw', marriage FROM accounts
    UNION ALL SELECT 'education_clean', education FROM cleaned
    UNION ALL SELECT 'marriage_clean', marriage FROM cleaned
)
SELECT item, code, count(*) AS n_accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY item) AS share,
    (SELECT count(*) FROM accounts) AS n_rows
FROM codes WHERE code IS NOT NULL GROUP BY item, code
"""

COLUMN_PROFILE = f"""
WITH raw AS (SELECT id, {RAW_PREDICTOR_EXPRS}, label FROM accounts)
SELECT name AS column_name, count(value) AS n_present, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct,
    count(*) FILTER (CASE
        WHEN name IN ('limit_bal', 'age') THEN value <= 0
        WHEN name = 'sex' THEN value NOT IN (1, 2)
        WHEN name = 'education' THEN value NOT IN (1, 2, 3, 4)
        WHEN name = 'marriage' THEN value NOT IN (1, 2, 3)
        WHEN name = 'label' THEN value NOT IN (0, 1)
        WHEN name LIKE 'pay_amt%' THEN value < 0
        WHEN name LIKE 'pay%' THEN value < -2
    END) AS n_outside,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM {unpivot_sql("raw", (*RAW_PREDICTORS, "label"))} GROUP BY name
"""

FEATURE_STATISTICS = f"""{_WITH_FEATURES}
SELECT name AS feature, count(value) AS n, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM {unpivot_sql("features", DERIVED_FEATURES)} GROUP BY name
"""

_DIMENSIONS = ("sex", "education", "marriage", "age_band", "delay_severity")

SEGMENT_DEFAULT_RATES = f"""{_WITH_FEATURES},
banded AS (SELECT *, floor(age / 10) * 10 AS age_band, {MAX_DELAY_EXPR} AS delay_severity FROM cleaned)
SELECT name AS dimension, coalesce(value::BIGINT::VARCHAR, 'missing') AS segment,
    count(*) AS n_accounts, count(*) FILTER (label IN (0, 1)) AS n_labelled,
    count(*) FILTER (label = 1) AS n_defaults, n_defaults / nullif(n_labelled, 0) AS default_rate,
    avg(limit_bal) AS mean_limit
FROM {unpivot_sql("banded", _DIMENSIONS, keep="label, limit_bal")} GROUP BY name, value
"""

ROLL_RATES = f"""
WITH moves AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS to_month,
        unnest([{format_each("{0}", RAW_STATUS_COLUMNS[1:])}]) AS from_status,
        unnest([{format_each("{0}", RAW_STATUS_COLUMNS[:-1])}]) AS to_status
    FROM accounts
)
SELECT *, count(*) AS n_accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY to_month, from_status) AS roll_rate
FROM moves WHERE from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY to_month, from_status, to_status
"""

_SLOPE_TEMPLATE = (
    "sum(rest[{0}] * rest[1]) OVER same / nullif(sum(rest[1] ** 2) OVER same, 0)"
)

# Gram-Schmidt: each recursive step projects one of the other bills out of the remaining columns.
BILL_VIF = f"""
WITH RECURSIVE {features_cte("accounts")},
bills AS (
    SELECT id, [{format_each("{0}", BILL_COLUMNS)}] AS amounts, unnest(range(1, 7)) AS month
    FROM cleaned WHERE {format_each("{0} IS NOT NULL", BILL_COLUMNS, " AND ")}
),
residuals AS (
    SELECT month, amounts[month + 1:] || amounts[:month] AS rest FROM bills
    UNION ALL
    SELECT month, [rest[k] - coalesce(slopes[k], 0) * rest[1] FOR k IN range(2, len(rest) + 1)]
    FROM (
        SELECT *, [{format_each(_SLOPE_TEMPLATE, map(str, MONTHS))}] AS slopes
        FROM residuals WHERE len(rest) > 1 WINDOW same AS (PARTITION BY month)
    )
),
squares AS (
    SELECT month, count(*) FILTER (len(rest) = 1) AS n,
        sum(rest[6] ** 2) AS total, sum(rest[1] ** 2) FILTER (len(rest) = 1) AS unexplained
    FROM residuals GROUP BY month
)
SELECT 'bill_amt' || month AS feature, n,
    CASE WHEN unexplained > 1e-12 * total THEN total / unexplained
        WHEN total > 0 THEN 'Infinity'::DOUBLE END AS vif,
    coalesce(vif > 10, false) AS strong
FROM squares
"""

FEATURE_CORRELATIONS = f"""{_WITH_FEATURES},
entries AS {unpivot_sql("features", (*NUMERIC_FEATURES, "label"))}
SELECT a.name AS feature_a, b.name AS feature_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM entries a JOIN entries b ON a.id = b.id AND a.name < b.name
GROUP BY a.name, b.name
"""
