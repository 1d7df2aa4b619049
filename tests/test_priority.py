"""Tests for the collections priority ranking, case study and formula tuning."""

import pytest

from riskqueue.operators import priority, worklists
from riskqueue.operators.sizing import create_local_df
from tests.helpers import make_account, make_df

pytestmark = pytest.mark.usefixtures("many_tasks")

# (id, risk score, worst repayment status) for each account, in the expected contact order.
CONTACT_ORDER = [
    (2, 0.5, 2),
    (3, 0.5, 2),
    (4, 0.25, 4),
    (5, 0.125, 1),
    (1, 0.9, -1),
    (7, 0.0, 3),
    (8, 0.0, 0),
    (6, 1.0, None),
]


def run_prioritize(spark, accounts: list[dict], risk_by_id: dict[int, float]):
    scores_df = create_local_df(
        spark, risk_by_id.items(), "id bigint, risk_score double"
    )
    return priority.prioritize_accounts(make_df(spark, "accounts", accounts), scores_df)


@pytest.fixture(scope="module")
def priorities(spark):
    invalid_score_rows = [(9, float("nan"), 5), (10, 55.0, 5), (11, None, 5)]
    rows = sorted(CONTACT_ORDER) + invalid_score_rows
    accounts = [make_account(account_id, status) for account_id, _, status in rows]
    return run_prioritize(
        spark, accounts, {account_id: risk for account_id, risk, _ in rows}
    )


def test_ranking_breaks_ties_by_risk_then_id_and_sorts_null_delay_last(priorities):
    ranked = priority.rank_by_priority(priorities).collect()
    assert [row.id for row in ranked] == [
        account_id for account_id, *_ in CONTACT_ORDER
    ]
    assert [row.priority_score for row in ranked] == [1, 1, 1, 0.125, 0, 0, 0, None]
    assert priority.get_top_priority(priorities, 3).collect() == ranked[:3]


def test_case_study_preserves_global_ranks(priorities):
    cases_df = priority.build_case_study(priorities).where(
        "case_group = 'high_risk_no_delay'"
    )
    assert cases_df.select("place", "priority_rank", "id").collect() == [
        (1, 5, 1),
        (2, 7, 8),
    ]
    assert priority.build_case_study(priorities.where("id = 2")).count() == 1


def test_formula_tuning_selects_predictive_month_within_capacity(spark):
    # Only currently delinquent accounts default; many others had longer delays in earlier months.
    currently_late = [make_account(n, [1, 0, 0, 0, 0, 0], label=1) for n in range(20)]
    previously_late = [make_account(n, [0, 5, 5, 5, 5, 5]) for n in range(20, 200)]
    risk_by_id = {account_id: 0.4 + account_id / 1000 for account_id in range(200)}
    tuning_pdf = worklists.tune_priority_formula(
        run_prioritize(spark, currently_late + previously_late, risk_by_id), 10
    ).toPandas()
    (chosen,) = tuning_pdf[tuning_pdf.chosen].itertuples()
    assert (chosen.formula, chosen.cutoff, chosen.check_captured_share) == (
        "last_month",
        0,
        1,
    )
    assert (tuning_pdf.tune_selected == 10).all()
