"""Tests for stratified splits, cross-validation folds, sampling and oversampling."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from riskqueue.operators import sampling
from riskqueue.operators.sampling import SPLIT_FRACTIONS, LabelCounts
from riskqueue.plans import explanation, preparation
from riskqueue.sources.model_store import load_encoder
from riskqueue.sources.tables import read_table
from riskqueue.training.dataset import prepare_dataset
from tests.helpers import load_encoded_accounts

label_counts_strategy = st.builds(
    LabelCounts, st.integers(0, 10**12), st.integers(0, 10**12)
)


def make_labels_df(spark, non_defaults: int, defaults: int):
    ids_df = spark.range(non_defaults + defaults)
    return ids_df.select("id", (col("id") >= non_defaults).cast("int").alias("label"))


def count_labels_by_split(df, split_col: str) -> dict:
    counts_df = df.groupBy(split_col).agg(count_if(col("label") == 0), F.sum("label"))
    return {split: tuple(counts) for split, *counts in counts_df.collect()}


@given(label_counts_strategy)
@settings(database=None)
def test_split_counts_cover_all_accounts_and_preserve_default_rate(counts):
    train, val, test = sampling.compute_split_counts(counts, SPLIT_FRACTIONS).values()
    assert train.total == counts.total * 6 // 10
    assert val.total == (counts.total - train.total) // 2
    assert tuple(map(sum, zip(train, val, test))) == counts
    assert min(*train, *val, *test) >= 0
    assert (
        2 * abs(train.defaults * counts.total - train.total * counts.defaults)
        <= counts.total
    )


def test_split_counts_break_rounding_ties_toward_non_defaults():
    split_counts = sampling.compute_split_counts(LabelCounts(3, 3), SPLIT_FRACTIONS)
    assert split_counts == {"train": (2, 1), "val": (0, 1), "test": (1, 1)}


@pytest.mark.parametrize("counts", [(0, 0), (1, 0), (0, 7), (2, 1), (1186, 314)])
def test_split_sizes_match_target_counts(spark, counts):
    split_df, sizes = sampling.stratified_split(make_labels_df(spark, *counts))
    assert sizes == sampling.compute_split_counts(LabelCounts(*counts), SPLIT_FRACTIONS)
    assert count_labels_by_split(split_df, "split") == {
        name: size for name, size in sizes.items() if size.total
    }


def test_split_depends_on_seed_but_not_id_order_or_row_order(spark):
    accounts_df = make_labels_df(spark, 4000, 1000)

    def assign_splits(df, **kwargs):
        split_df = sampling.stratified_split(df, **kwargs).rows
        return split_df.toPandas().set_index("id").sort_index().split

    baseline = assign_splits(accounts_df)
    assert baseline.equals(
        assign_splits(accounts_df.orderBy(desc("id")).repartition(5))
    )
    assert (baseline != assign_splits(accounts_df, seed=1)).mean() > 0.4
    assert abs(np.corrcoef(baseline.index, baseline == "train")[0, 1]) < 0.05


@pytest.mark.parametrize("fractions", [{"a": 0.6, "b": 0.3}, {"a": 1.2, "b": -0.2}])
def test_fractions_must_be_positive_and_sum_to_one(spark, fractions):
    with pytest.raises(ValueError, match="sum to 1"):
        sampling.stratified_split(make_labels_df(spark, 5, 5), fractions)


def test_fold_sizes_differ_by_at_most_one_per_label(spark):
    folds_df, sizes = sampling.stratified_folds(make_labels_df(spark, 52, 3), 5)
    expected = {1: (11, 1), 2: (11, 1), 3: (10, 1), 4: (10, 0), 5: (10, 0)}
    assert sizes == count_labels_by_split(folds_df, "fold_no") == expected


@pytest.mark.parametrize("counts", [(3000, 10), (20, 50), (9, 0), (0, 4)])
def test_oversampling_keeps_non_defaults_and_balances_classes(
    spark, many_tasks, counts
):
    non_defaults, defaults = counts = LabelCounts(*counts)
    accounts_df = make_labels_df(spark, *counts)
    result, repartitioned_result = (
        sampling.shuffle_rows(sampling.oversample_defaults(df, counts)).toPandas()
        for df in (accounts_df, accounts_df.repartition(3))
    )
    assert result.equals(repartitioned_result)
    assert list(result.row_no) == list(range(1, len(result) + 1))
    assert sorted(result.id[result.label == 0]) == list(range(non_defaults))
    assert result.label.sum() == (non_defaults if defaults else 0)
    assert (result.id[result.label == 1] >= non_defaults).all()


def test_oversampled_rows_are_uniformly_drawn_and_shuffled(spark, small_dir):
    pdf = preparation.oversample_defaults(spark, small_dir).toPandas()
    draw_counts = pdf.id[pdf.label == 1].value_counts()
    assert draw_counts.var() == pytest.approx(draw_counts.mean(), rel=0.25)
    assert pdf.label[: len(pdf) // 2].mean() == pytest.approx(0.5, abs=0.04)


def test_design_matrix_is_standardized_on_train_split_only(spark, small_dir, tmp_path):
    matrix = preparation.design_matrix(spark, small_dir, str(tmp_path)).toPandas()
    numeric_features = np.stack(matrix.features[matrix.split == "train"])[:, -26:]
    assert numeric_features.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert numeric_features.std(axis=0) == pytest.approx(1)

    accounts_df = read_table(spark, small_dir, "accounts")
    is_train = col("id").isin(matrix.id[matrix.split == "train"].tolist())
    perturbed_df = accounts_df.withColumn(
        "sex", col("sex") + when(is_train, 0).otherwise(50)
    )
    saved_encoder = load_encoder(spark, str(tmp_path))
    assert prepare_dataset(perturbed_df).encoder == saved_encoder
    assert saved_encoder.width == len(matrix.features[0])
    excluded_df = spark.read.parquet(str(tmp_path / "set_aside_accounts.parquet"))
    assert excluded_df.count() + len(matrix) == accounts_df.count()


def test_explanation_sample_has_fixed_size(spark, tiny_dir, small_dir):
    for data_dir in (tiny_dir, small_dir):
        inputs = load_encoded_accounts(spark, data_dir)
        sample = explanation.explain_sample(spark, data_dir).toPandas()
        assert list(sample.sample_no) == list(range(1, min(500, len(inputs)) + 1))
        assert sample.id.is_unique and not sample.id.is_monotonic_increasing
        assert (np.stack(sample.features) == inputs.loc[sample.id].to_numpy()).all()
