"""Rank accounts by contact priority for collections.

An account's priority is its default risk times its maximum payment delay in months, so a high-risk
account that has never been late ranks below every account with both risk and a delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, asc, col, count_if, desc, lit, when

from riskqueue.functions.history import RECENCY_WEIGHTS, max_delay, weighted_delay
from riskqueue.functions.predicates import has_valid_score
from riskqueue.operators.cleaning import clean
from riskqueue.operators.ordering import top_n_with_rank, with_rank
from riskqueue.operators.sizing import create_local_df
from riskqueue.workspace import cached, checkpoint

PRIORITY_COLUMNS = ("id", "risk_score", "delay_severity", "priority_score")
PRIORITY_DDL = "id bigint, risk_score double, delay_severity int, priority_score double"
RANKING_DDL = f"priority_rank bigint, {PRIORITY_DDL}"

DEFAULT_TOP_N = 10
BAND_RANK_ERROR = 0.0005


def priority_order() -> list[Column]:
    """Return the sort order: highest priority first, nulls last, ties broken by risk and id."""
    return [desc("priority_score"), desc("risk_score"), asc("id")]


def with_priority(scored_df: DataFrame) -> DataFrame:
    """Add `priority_score`, the product of `risk_score` and `delay_severity`."""
    return scored_df.withColumn(
        "priority_score", col("risk_score") * col("delay_severity")
    )


def prioritize_accounts(
    accounts_df: DataFrame, scores_df: DataFrame, score_cols: Sequence[str] = ()
) -> DataFrame:
    """Join cleaned accounts to their valid scores, including `score_cols`, and add the priority."""
    valid_scores_df = scores_df.filter(has_valid_score()).select(
        *score_cols, "id", "risk_score"
    )
    cleaned_df = clean(accounts_df).withColumn("delay_severity", max_delay())
    return with_priority(cleaned_df.join(valid_scores_df, "id"))


def reconcile_scores(accounts_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Full outer join accounts and scores on id, flagging mismatches in `match_status`."""
    known_accounts_df = clean(accounts_df).select(
        "id", lit(True).alias("is_known"), max_delay().alias("delay_severity")
    )
    status = (
        when(col("is_known").isNull(), "unknown_account")
        .when(col("score_id").isNull(), "unscored")
        .when(~has_valid_score(), "bad_score")
        .otherwise("ok")
    )
    return known_accounts_df.join(scores_df, "id", "full").select(
        "id",
        status.alias("match_status"),
        "score_id",
        when(status == "ok", col("risk_score")).alias("risk_score"),
        "delay_severity",
    )


def rank_by_priority(priorities_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign each account a 1-based `priority_rank` within its `by` group."""
    projected_df = priorities_df.select(*by, *PRIORITY_COLUMNS)
    ranked_df = with_rank(projected_df, priority_order(), "priority_rank", by)
    return ranked_df.select(*by, "priority_rank", *PRIORITY_COLUMNS)


def get_top_priority(priorities_df: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the first `n` rows of `rank_by_priority` without ranking the rest."""
    projected_df = priorities_df.select(*PRIORITY_COLUMNS)
    return top_n_with_rank(projected_df, priority_order(), "priority_rank", n)


def build_case_study(priorities_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` highest-priority accounts and the `n` riskiest that were never late.

    The latter's overall ranks are computed by counting the accounts that rank ahead of them.
    """
    with cached(priorities_df.select(*PRIORITY_COLUMNS)) as cached_df:
        never_late_df = cached_df.filter(col("delay_severity") == 0)
        top_priority_rows = get_top_priority(cached_df, n).collect()
        high_risk_rows = get_top_priority(never_late_df, n).collect()
        ahead_counts = cached_df.agg(
            array(*(count_if(_ranks_ahead_of(row)) for row in high_risk_rows))
        ).first()[0]
    cases = [("top_priority", row.priority_rank, *row) for row in top_priority_rows]
    for (group_rank, *account), n_ahead in zip(
        high_risk_rows, ahead_counts, strict=True
    ):
        cases.append(("high_risk_no_delay", group_rank, n_ahead + 1, *account))
    schema = f"case_group string, place int, {RANKING_DDL}"
    return create_local_df(priorities_df.sparkSession, cases, schema)


def _ranks_ahead_of(account: Row) -> Column:
    is_ahead = col("id") < account.id
    for name in ("risk_score", "priority_score"):
        is_ahead = when(col(name) == account[name], is_ahead).otherwise(
            col(name) > account[name]
        )
    return is_ahead


def rank_by_recent_delay(
    priorities_df: DataFrame, weights: Sequence[float] = RECENCY_WEIGHTS
) -> DataFrame:
    """Rank by risk times `weighted_delay`, keeping the standard rank as `worst_delay_rank`."""
    projected_df = priorities_df.select(
        "id",
        "risk_score",
        weighted_delay(weights).alias("weighted_delay"),
        "priority_score",
    )
    reweighted_df = with_rank(
        projected_df, priority_order(), "worst_delay_rank"
    ).withColumn("priority_score", col("risk_score") * col("weighted_delay"))
    ranked_df = with_rank(reweighted_df, priority_order(), "priority_rank")
    return ranked_df.select("priority_rank", *projected_df.columns, "worst_delay_rank")


def compute_rank_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two rankings by account; an account missing from one has a null rank on that side."""
    old_ranks_df = old_df.select("id", col("priority_rank").alias("old_rank"))
    new_ranks_df = new_df.select(
        "id", col("priority_rank").alias("new_rank"), "priority_score"
    )
    return old_ranks_df.join(new_ranks_df, "id", "full").selectExpr(
        "id",
        "old_rank",
        "new_rank",
        "old_rank - new_rank AS places_gained",
        "priority_score",
    )


def assign_priority_bands(priorities_df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Bucket delinquent accounts into bands of similar size, with `band` 1 the highest priority.

    Band edges are approximate quantiles, which avoids a sort and keeps equal scores in one band.
    """
    delinquent_df = checkpoint(
        priorities_df.filter(col("priority_score") > 0).select("id", "priority_score")
    )
    probabilities = [i / n_bands for i in range(1, n_bands)]
    edges = delinquent_df.approxQuantile(
        "priority_score", probabilities, BAND_RANK_ERROR
    )
    band = sum(((col("priority_score") < edge).cast("int") for edge in edges), lit(1))
    return delinquent_df.withColumn("band", band)
