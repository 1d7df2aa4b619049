"""CTEs and SQL fragments shared by the DuckDB queries."""

from collections.abc import Iterable

from riskqueue.schema import (
    AMOUNT_COLUMNS,
    BILL_COLUMNS,
    DERIVED_FEATURES,
    PAYMENT_COLUMNS,
    PREDICTORS,
    RAW_PREDICTORS,
    STATUS_COLUMNS,
)


def format_each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Substitute each column name for `{0}` in `template` and join the results."""
    return separator.join(template.format(column) for column in columns)


def nan_to_null_sql(column: str) -> str:
    """Return a select expression that replaces NaN and infinity with null.

    Uses `isfinite` because Parquet statistics can cause DuckDB's `isnan` to miss NaN values.
    """
    return f"if(isfinite({column}), {column}, NULL) AS {column}"


RAW_PREDICTOR_EXPRS = ", ".join(
    nan_to_null_sql(name) if name in AMOUNT_COLUMNS else name for name in RAW_PREDICTORS
)
SCORES_SUBQUERY = (
    f"(SELECT * REPLACE ({nan_to_null_sql('risk_score')}) FROM model_scores)"
)
MAX_DELAY_EXPR = f"list_max([{format_each('CASE WHEN {0} < 0 THEN 0 ELSE {0} END', STATUS_COLUMNS)}])"
PRIORITY_ORDER = "priority_score DESC NULLS LAST, risk_score DESC, id"

LATEST_UPDATES_CTE = """
latest_updates AS (
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
)"""

CURRENT_SCORES_CTE = f"""
current_scores AS (
    SELECT * FROM {SCORES_SUBQUERY}
    QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY score_id DESC) = 1
),
labelled_scores AS (
    SELECT * FROM current_scores WHERE label IN (0, 1) AND risk_score BETWEEN 0 AND 1
)"""


def features_cte(source: str) -> str:
    """Build the `cleaned`, `features` and `complete` CTEs from the raw accounts in `source`."""
    return f"""
cleaned AS (
    SELECT id, limit_bal, sex,
        CASE WHEN education IN (0, 5, 6) THEN 4 ELSE education END AS education,
        CASE WHEN marriage = 0 THEN 3 ELSE marriage END AS marriage,
        age, pay_0 AS pay_1, {format_each("{0}", (*STATUS_COLUMNS[1:], *BILL_COLUMNS, *PAYMENT_COLUMNS))}, label
    FROM (SELECT id, {RAW_PREDICTOR_EXPRS}, label FROM {source})
),
features AS (
    SELECT *,
        list_avg([{format_each("{0}", BILL_COLUMNS)}]) AS avg_bill_amt,
        list_avg([{format_each("{0}", PAYMENT_COLUMNS)}]) AS avg_pay_amt,
        bill_amt1 - bill_amt6 AS bill_amt_trend,
        list_max([{format_each("{0}", STATUS_COLUMNS)}]) AS max_delay,
        list_avg([{format_each("{0}::DOUBLE", STATUS_COLUMNS)}]) AS avg_delay,
        greatest(-10, least(10, coalesce(avg_pay_amt / nullif(avg_bill_amt, 0), 0)))
            AS pay_to_bill_ratio
    FROM cleaned
),
complete AS (SELECT * FROM features WHERE {format_each("{0} IS NOT NULL", PREDICTORS, " AND ")})"""


def unpivot_sql(source: str, columns: Iterable[str], keep: str = "id") -> str:
    """Build a subquery that unpivots `columns` into `name` and `value` rows, preserving nulls."""
    columns = list(columns)
    return f"""(
    SELECT {keep}, unnest({columns}) AS name, unnest([{format_each("{0}::DOUBLE", columns)}]) AS value
    FROM {source}
)"""


def _saved_scores_cte(source: str) -> str:
    """Build the `inputs`, `walks`, `signals`, `saved_scores` and `saved_priorities` CTEs.

    `source` holds the raw accounts. The enclosing query must begin with `WITH RECURSIVE`.
    """
    return f"""{features_cte(source)},
inputs AS (
    SELECT id, feature, feature_no,
        CASE kind WHEN 'cat' THEN (value = category)::DOUBLE ELSE (value - center) / spread END
            AS feature_value
    FROM {unpivot_sql("complete", (*PREDICTORS, *DERIVED_FEATURES))} JOIN saved_encoder ON source_column = name
),
walks AS (
    SELECT id, model_family, tree_no, node_no, feature_no, threshold, leaf_value
    FROM complete JOIN saved_trees ON node_no = 1
    WHERE model_family IN (FROM families)
    UNION ALL
    SELECT walks.id, child.model_family, child.tree_no, child.node_no, child.feature_no,
        child.threshold, child.leaf_value
    FROM walks
    JOIN inputs ON inputs.id = walks.id AND inputs.feature_no = walks.feature_no
    JOIN saved_trees child ON child.model_family = walks.model_family
        AND child.tree_no = walks.tree_no
        AND child.node_no = 2 * walks.node_no + (feature_value > walks.threshold)::INT
),
signals AS (
    SELECT id, model_family, 0 AS layer_no, list(feature_value ORDER BY feature_no) AS sums
    FROM inputs JOIN saved_weights ON layer_no = 1 AND unit_no = 0
    WHERE model_family IN (FROM families)
    GROUP BY id, model_family
    UNION ALL
    SELECT id, unit.model_family, unit.layer_no,
        list(bias + list_dot_product(weights, CASE signals.layer_no
            WHEN 0 THEN sums ELSE [greatest(z, 0) FOR z IN sums] END) ORDER BY unit_no)
    FROM signals JOIN saved_weights unit
        ON unit.model_family = signals.model_family AND unit.layer_no = signals.layer_no + 1
    GROUP BY id, unit.model_family, unit.layer_no
),
saved_scores AS (
    SELECT id, model_family, sum(leaf_value ORDER BY tree_no) AS margin,
        CASE model_family WHEN 'forest' THEN margin / count(*) ELSE 1 / (1 + exp(-margin)) END
            AS risk_score
    FROM walks WHERE feature_no = -1 GROUP BY id, model_family
    UNION ALL
    SELECT id, model_family, arg_max(sums[1], layer_no) AS margin, 1 / (1 + exp(-margin))
    FROM signals GROUP BY id, model_family
),
saved_priorities AS (
    SELECT model_family, id, label, risk_score, {MAX_DELAY_EXPR} AS delay_severity,
        risk_score * delay_severity AS priority_score
    FROM saved_scores JOIN complete USING (id)
)"""


def with_saved_scores(source: str, *families: str) -> str:
    """Build a `WITH RECURSIVE` clause that scores `source` with the saved models of `families`."""
    return f"""
WITH RECURSIVE families AS (SELECT unnest({list(families)}::VARCHAR[]) AS model_family),
{_saved_scores_cte(source)}"""


def auc_sql(source: str, group_keys: str) -> str:
    """Build a subquery that computes `auc` per group using the Mann-Whitney rank sum."""
    return f"""(
    SELECT {group_keys}, count(*) AS n_accounts,
        count(*) FILTER (label = 1) AS n_defaults,
        count(*) FILTER (label = 0) AS n_non_defaults,
        avg(risk_score) AS mean_score,
        (sum(mean_rank * label) - n_defaults * (n_defaults + 1) / 2)
            / nullif(n_defaults * n_non_defaults, 0) AS auc
    FROM (SELECT *, {mean_rank_sql(group_keys)} AS mean_rank FROM {source})
    GROUP BY {group_keys}
)"""


def mean_rank_sql(group_keys: str, score_column: str = "risk_score") -> str:
    """Build an expression for the 1-based rank of `score_column` per group, averaging ties."""
    window = f"(PARTITION BY {group_keys} ORDER BY {score_column})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2"


def confusion_metrics_sql(source: str, group_keys: str) -> str:
    """Build a subquery for each group's confusion matrix and derived metrics at threshold 0.5."""
    return f"""(
    SELECT {group_keys},
        count(*) FILTER (label = 0 AND risk_score < 0.5) AS tn,
        count(*) FILTER (label = 0 AND risk_score >= 0.5) AS fp,
        count(*) FILTER (label = 1 AND risk_score < 0.5) AS fn,
        count(*) FILTER (label = 1 AND risk_score >= 0.5) AS tp,
        (tp + tn) / count(*) AS accuracy,
        tp / greatest(tp + fp, 1) AS default_precision,
        tp / greatest(tp + fn, 1) AS default_recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM {source} GROUP BY {group_keys}
)"""
