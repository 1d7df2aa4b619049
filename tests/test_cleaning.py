"""Tests for cleaning, derived features and encoding."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression

from riskqueue.functions.history import max_delay, weighted_delay
from riskqueue.operators.cleaning import (
    clean,
    build_feature_table,
    get_excluded_accounts,
    get_trainable_accounts,
)
from riskqueue.operators.encoding import fit_feature_encoder
from riskqueue.schema import DERIVED_FEATURES
from riskqueue.training.stages import AccountEncoder
from tests.helpers import make_account, make_df

# Each case is (statuses, bills, payments, expected six derived features and delay severity).
HISTORY_CASES = [
    (
        [2, 2, 0, 0, -2, -2],
        [600, 500, 400, 300, 200, 100],
        70,
        (350, 70, 500, 2, 0, 0.2, 2),
    ),
    (-2, 0, 10, (0, 10, 0, -2, -2, 0, 0)),
    (-1, 1, 50, (1, 50, 0, -1, -1, 10, 0)),
    (0, -1, 50, (-1, 50, 0, 0, 0, -10, 0)),
    ([0, 0, 0, 0, 0, 6], [-300, 0, 0, 0, 0, 300], 5, (0, 5, -600, 6, 1, 0, 6)),
    (
        [None, 1, 1, 1, 1, 1],
        [math.nan, 80, 80, 80, 80, 80],
        20,
        (80, 20, None, 1, 1, 0.25, 1),
    ),
    (None, None, math.nan, (None, None, None, None, None, 0, None)),
]


def test_derived_features_for_typical_and_edge_case_histories(spark):
    rows = [
        make_account(account_id, *case[:3])
        for account_id, case in enumerate(HISTORY_CASES)
    ]
    features = build_feature_table(make_df(spark, "accounts", rows)).orderBy("id")
    actual = features.select(*DERIVED_FEATURES, max_delay()).collect()
    assert [tuple(row) for row in actual] == [case[3] for case in HISTORY_CASES]


def test_clean_remaps_only_undocumented_codes_and_is_idempotent(spark):
    codes = [0, 1, 3, 4, 5, 6, 10, None]
    rows = [
        make_account(account_id, education=code, marriage=code)
        for account_id, code in enumerate(codes)
    ]
    cleaned = clean(make_df(spark, "accounts", rows)).orderBy("id")
    assert [row.education for row in cleaned.collect()] == [4, 1, 3, 4, 4, 4, 10, None]
    assert [row.marriage for row in cleaned.collect()] == [3, 1, 3, 4, 5, 6, 10, None]
    assert "pay_0" not in cleaned.columns
    assert clean(cleaned).collect() == cleaned.collect()


def test_weighted_delay_skips_missing_months(spark):
    rows = [make_account(1, [2, None, -2, None, None, 8]), make_account(2, None)]
    delays = (
        clean(make_df(spark, "accounts", rows)).orderBy("id").select(weighted_delay())
    )
    assert [row[0] for row in delays.collect()] == [(6 * 2 + 1 * 8) / (6 + 4 + 1), None]


def test_every_account_is_either_trainable_or_excluded(spark):
    rows = [
        make_account(1),
        make_account(2, bills=math.nan),
        make_account(3, label=None),
        make_account(4, label=-1),
    ]
    accounts = make_df(spark, "accounts", rows)
    assert [row.id for row in get_trainable_accounts(accounts).collect()] == [1]
    reasons = dict(get_excluded_accounts(accounts).select("id", "reason").collect())
    assert reasons == {2: "incomplete", 3: "unlabelled", 4: "unlabelled"}


def test_encoder_orders_codes_numerically_and_uses_population_stddev(spark):
    schema = "code int, varying double, constant double"
    train_df = spark.createDataFrame(
        [(10, 1.0, 0.1), (2, 2.0, 0.1), (1, 3.0, 0.1)], schema
    )
    encoder = fit_feature_encoder(train_df, ["code", "absent"], ["varying", "constant"])
    one_hot_names = ["cat__CODE_1", "cat__CODE_2", "cat__CODE_10"]
    assert encoder.feature_names == [*one_hot_names, "num__VARYING", "num__CONSTANT"]
    test_df = spark.createDataFrame([(2, 3.0, 2.1), (9, 2.0, 0.1)], schema)
    seen, unseen = (
        row.features for row in test_df.select(encoder.features()).collect()
    )
    assert seen == pytest.approx([0, 1, 0, math.sqrt(1.5), 2])
    assert unseen == [0, 0, 0, 0, 0]


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="category values"):
        fit_feature_encoder(spark.range(5000), ["id"], [])


def test_encoder_stage_works_in_mllib_pipeline_after_save_and_load(spark, tmp_path):
    rows = [
        make_account(account_id, statuses=account_id % 2 * 3, label=account_id % 2)
        for account_id in range(20)
    ]
    accounts = make_df(spark, "accounts", rows)
    stages = [AccountEncoder(), LogisticRegression(regParam=0.1, maxIter=5)]
    Pipeline(stages=stages).fit(accounts).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert loaded_model.transform(accounts).filter("prediction <> label").isEmpty()
    with pytest.raises(SparkRuntimeException, match="Account 7 lacks a predictor"):
        loaded_model.transform(
            make_df(spark, "accounts", [make_account(7, age=None)])
        ).collect()
