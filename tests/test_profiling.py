"""Tests for data profiling and collinearity, using NumPy and pandas as references."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from riskqueue.operators import collinearity
from riskqueue.operators.correlation import compute_correlations
from riskqueue.operators.drift import compute_psi
from riskqueue.operators.profiling import describe_columns
from riskqueue.operators.sizing import create_local_df
from riskqueue.plans import preparation_sql, profiling
from riskqueue.schema import BILL_COLUMNS
from tests.helpers import make_account, make_df, read_report_rows, run_sql


@pytest.fixture(scope="module")
def features(small_dir) -> pd.DataFrame:
    return run_sql(preparation_sql.FEATURE_TABLE, small_dir).to_pandas().set_index("id")


def regression_vif(pdf: pd.DataFrame, target_col: str) -> float:
    target = pdf[target_col].to_numpy()
    predictors = pdf.drop(columns=target_col).to_numpy()
    residual = target - predictors @ np.linalg.lstsq(predictors, target)[0]
    return target @ target / (residual @ residual)


def test_elimination_drops_highest_vif_bill_column_each_round(
    spark, small_dir, features
):
    bills = features[list(BILL_COLUMNS)].dropna()
    steps = profiling.drop_collinear_bills(spark, small_dir).toPandas()
    for _, step in steps.groupby("round_no"):
        assert list(step.feature) == list(bills.columns)
        assert list(step.vif) == pytest.approx(
            [regression_vif(bills, name) for name in bills]
        )
        assert step.dropped.sum() == (step.vif.max() > 10)
        assert (step.vif[step.dropped] >= step.vif.max() * (1 - 1e-9)).all()
        bills = bills.drop(columns=step.feature[step.dropped])


def test_centered_vif_matches_regression_with_intercept(spark, features):
    bills = features[list(BILL_COLUMNS)].dropna()
    vif_df = collinearity.compute_vif(
        spark.createDataFrame(bills), BILL_COLUMNS, centered=True
    )
    expected = {
        name: regression_vif(bills - bills.mean(), name) for name in BILL_COLUMNS
    }
    assert dict(vif_df.select("feature", "vif").collect()) == pytest.approx(expected)


def test_vif_is_infinite_for_linearly_dependent_columns_and_null_for_zero_columns(
    spark,
):
    a, b, independent = np.random.default_rng(0).normal(size=(3, 50))
    pdf = pd.DataFrame(
        {"a": a, "b": b * 1e9, "c": a - 3 * b, "free": independent, "zero": 0.0}
    )
    df = spark.createDataFrame(pdf)
    columns = list(pdf)
    vifs = dict(
        collinearity.compute_vif(df, columns).select("feature", "vif").collect()
    )
    independent_vif = pytest.approx(regression_vif(pdf[["a", "c", "free"]], "free"))
    assert vifs == {
        **dict.fromkeys("abc", math.inf),
        "free": independent_vif,
        "zero": None,
    }
    dropped_df = collinearity.eliminate_collinear(df, columns).where("dropped")
    assert [row.feature for row in dropped_df.collect()] == ["c"]


def test_principal_components_match_numpy_svd(spark, small_dir, features, tmp_path):
    bills = features[list(BILL_COLUMNS)].dropna()
    standardized = (bills - bills.mean()) / bills.std(ddof=0)
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    components = components[:2] * np.sign(components[:2, :1])
    actual = (
        profiling.bill_components(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    assert len(actual) == len(bills)
    np.testing.assert_allclose(
        actual.loc[bills.index], standardized @ components.T, atol=1e-9
    )
    loadings = read_report_rows(tmp_path / "bill_loadings.csv")
    assert [float(row["loading"]) for row in loadings] == pytest.approx(
        components.ravel()
    )
    pc1_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    assert float(loadings[0]["variance_share"]) == pytest.approx(pc1_variance_ratio)


def test_correlations_handle_nulls_large_offsets_and_constant_columns(spark):
    rows = [
        (1e12 + 1, 2, 0.1, None),
        (1e12 + 2, 4, 0.1, None),
        (1e12 + 4, 8, 0.1, None),
    ]
    rows += [(None, 7, 5, None), (None, None, 6, 1)]
    df = create_local_df(
        spark, rows, "a double, b int, c double, d double"
    ).repartition(3)
    actual = {row[:2]: row[2:] for row in compute_correlations(df, "dcba").collect()}
    bc_correlation = np.corrcoef([2, 4, 8, 7], [0.1, 0.1, 0.1, 5])[0, 1]
    assert actual == {
        ("a", "b"): (3, pytest.approx(1)),
        ("a", "c"): (3, None),
        ("a", "d"): (0, None),
        ("b", "c"): (4, pytest.approx(bc_correlation)),
        ("b", "d"): (0, None),
        ("c", "d"): (1, None),
    }


def test_outlier_in_incomplete_row_does_not_reduce_correlation_precision(spark):
    complete_rows = [(0.1, 0.3), (0.2, 0.1), (0.4, 0.9), (0.8, 0.7)]
    df = create_local_df(spark, [*complete_rows, (1e15, None)], "a double, b double")
    expected = np.corrcoef(np.transpose(complete_rows))[0, 1]
    assert compute_correlations(df, "ab").first().correlation == pytest.approx(
        expected, rel=1e-12
    )


def test_describe_handles_single_value_and_all_null_columns(spark):
    df = create_local_df(spark, [(3, None), (None, None)], "one int, none double")
    assert describe_columns(df, ["one", "none"]).collect() == [
        ("one", 1, 3, None, 3, 3, 3, 3, 3),
        ("none", 0, *[None] * 7),
    ]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, small_dir, features
):
    rows = profiling.describe_features_approx(spark, small_dir).collect()
    assert len(rows) == 30
    for row in rows:
        values = features[row.feature].dropna()
        min_rank = (values < row.quantile_value).sum() + 1
        max_rank = (values <= row.quantile_value).sum()
        tolerance = 0.001 * row.n + 1
        assert row.n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= row.n * row.pct / 100 <= max_rank + tolerance


def test_profile_writes_layout_and_preview_reports(spark, tiny_dir, tmp_path):
    profiling.portfolio_profile(spark, tiny_dir, str(tmp_path))
    (layout_file,) = (tmp_path / "layout.json").glob("part-*")
    expected = {"n_columns": 25, "cleaned_has_pay_1": True, "cleaned_has_pay_0": False}
    assert json.loads(layout_file.read_text()) == expected
    assert len(read_report_rows(tmp_path / "preview.csv")) == 5


def test_psi_is_nonzero_only_for_shifted_feature(spark):
    rows = [
        make_account(account_id, age=20 + account_id, limit_bal=None)
        for account_id in range(40)
    ]
    baseline_df = make_df(spark, "accounts", rows)
    shifted_df = baseline_df.withColumn("age", baseline_df.age + 100).selectExpr(
        "*", "1 AS month"
    )
    psi = dict(
        compute_psi(baseline_df, shifted_df, "month")
        .select("column_name", "psi")
        .collect()
    )
    empty_bin_psi = (0.0001 - 0.1) * math.log(0.0001 / 0.1)
    full_bin_psi = 0.9 * math.log(10)
    assert psi.pop("age") == pytest.approx(9 * empty_bin_psi + full_bin_psi)
    assert set(psi.values()) == {0}
