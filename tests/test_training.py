"""Tests for model fitting and search, based on optimality conditions and holdout accuracy."""

import json
import math
import uuid
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import GroupedData
from pyspark.sql.functions import col

from riskqueue.functions.draws import SEED
from riskqueue.models.dense import log_loss
from riskqueue.models.families import FAMILIES
from riskqueue.operators.sampling import LabelCounts
from riskqueue.operators.scoring import encode_complete, score
from riskqueue.plans.inputs import load_training_data
from riskqueue.sources.model_store import load_encoder, load_model
from riskqueue.sources.tables import read_table
from riskqueue.training import (
    binning,
    blocks,
    boosting,
    ensembles,
    halving,
    network,
    resumable,
    sampled_forest,
    search,
)
from riskqueue.training.dataset import TrainingSet, prepare_dataset
from tests.helpers import QUICK_GRIDS, pairwise_auc


@pytest.fixture(scope="module")
def dataset(spark, small_dir):
    return load_training_data(spark, small_dir)


@pytest.fixture(scope="module")
def delay_auc(dataset) -> dict[str, float]:
    """Return the AUC of max delay alone per split, a baseline any useful model must approach."""
    pdf = dataset.rows.toPandas()
    delay_index = dataset.encoder.feature_names.index("num__MAX_DELAY")
    return {
        split: pairwise_auc(
            split_pdf.label, np.stack(split_pdf.features)[:, delay_index]
        )
        for split, split_pdf in pdf.groupby("split")
    }


def test_newton_solver_matches_mllib_optimum(dataset):
    train = dataset.train
    (model,) = search.fit_family(train, "logistic", [{"C": 0.1}])
    expected = LogisticRegression(
        regParam=1 / (0.1 * train.counts.total),
        standardization=False,
        weightCol="weight",
        tol=1e-12,
        maxIter=2000,
    ).fit(ensembles.to_mllib_rows(train, train.counts.balanced_weights()))
    ((weights, biases),) = model.layers
    np.testing.assert_allclose(weights[:, 0], expected.coefficients, atol=1e-4)
    assert biases[0] == pytest.approx(expected.intercept, abs=1e-4)


def test_multilevel_block_aggregation_includes_all_rows(dataset, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    with blocks.blocks_of(dataset.train) as packed:
        totals = packed.total(
            lambda block: np.array([1, len(block.labels), block.labels.sum()])
        )
    assert packed.n_partitions > 9
    assert list(totals) == [
        packed.n_partitions,
        dataset.train.counts.total,
        dataset.train.counts[1],
    ]


def test_converted_boosted_trees_match_mllib_predictions(dataset):
    train = dataset.train
    candidates = search.build_param_grid(
        n_estimators=[4, 8], max_depth=[3], learning_rate=[0.2]
    )
    small_model, large_model = ensembles.fit_boosted(train, candidates)
    train_df = ensembles.to_mllib_rows(train, train.counts.boosting_weights())
    booster = GBTClassifier(
        maxIter=4, maxDepth=3, stepSize=0.2, maxBins=ensembles.BOOSTING_BINS, seed=SEED
    )
    scored_df = booster.setWeightCol("weight").fit(train_df).transform(train_df)
    expected = scored_df.select(
        *map(vector_to_array, ("features", "probability"))
    ).collect()
    features, probabilities = map(np.array, zip(*expected))
    np.testing.assert_allclose(small_model.probability(features), probabilities[:, 1])
    assert (len(small_model.roots), len(large_model.roots)) == (4, 8)


def test_forests_respect_hyperparameters_and_size_limits(dataset, monkeypatch):
    monkeypatch.setattr(ensembles, "TREES_PER_FIT", 2)
    candidates = [
        {"n_estimators": 2, "max_depth": 3},
        {"n_estimators": 5, "max_depth": None},
    ]
    shallow, deep = ensembles.fit_forests(dataset.train, candidates)
    assert (len(shallow.roots), len(deep.roots)) == (2, 5)
    assert shallow.nodes.node_no.max() < 2**4 < 2**12 < deep.nodes.node_no.max()
    assert len(set(deep.nodes.leaf_value[deep.roots])) == 5
    np.testing.assert_allclose(deep.nodes.leaf_value[deep.roots], 0.5, atol=0.06)
    internal, cover = ~deep.is_leaf, deep.nodes.cover
    np.testing.assert_allclose(
        cover[internal], cover[deep.left[internal]] + cover[deep.left[internal] + 1]
    )

    (subsampled,) = ensembles.fit_forests(
        dataset.train, [{**candidates[1], "max_samples": 16}]
    )
    assert np.bincount(subsampled.nodes.tree_no[subsampled.is_leaf]).max() <= 16
    monkeypatch.setattr(ensembles, "MAX_NODES", len(deep.is_leaf) - 1)
    with pytest.raises(ValueError, match="tree nodes"):
        ensembles.fit_forests(dataset.train, candidates[1:])


def count_jobs(spark, fit_fn, *args) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        fit_fn(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def test_boosted_candidates_share_spark_jobs(spark, dataset):
    candidates = search.build_param_grid(
        n_estimators=[6], max_depth=[2, 3], learning_rate=[0.05, 0.1]
    )
    baseline_jobs = count_jobs(
        spark, ensembles.fit_boosted, dataset.train, candidates[-1:]
    )
    assert (
        count_jobs(spark, ensembles.fit_boosted, dataset.train, candidates)
        < 1.5 * baseline_jobs
    )


def test_boosting_is_independent_of_block_size_checkpoints_and_grid(
    dataset, monkeypatch
):
    candidates = search.build_param_grid(
        n_estimators=[5], max_depth=[2, 3], learning_rate=[0.2]
    )
    (baseline,) = ensembles.fit_boosted(dataset.train, candidates[1:])
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    _, grid_model = ensembles.fit_boosted(dataset.train, candidates)
    np.testing.assert_array_equal(grid_model.nodes, baseline.nodes)
    np.testing.assert_allclose(
        baseline.nodes.cover[baseline.roots], 2 * dataset.train.counts[0]
    )


@pytest.mark.parametrize(
    ("n_cuts", "n_bundles"),
    [([1, 63, 0, 1, 11, 1, 3, 32], 4), ([0, 0], 1), ([1, 1], 2)],
)
def test_low_cardinality_features_are_bundled_losslessly(n_cuts, n_bundles):
    n_cuts = np.array(n_cuts)
    bundles = binning.FeatureBundles(
        np.where(np.arange(64) < n_cuts[:, None], np.arange(64), np.inf)
    )
    bins = (
        np.random.default_rng(2)
        .integers(n_cuts + 1, size=(900, len(n_cuts)))
        .astype(np.uint8)
    )
    codes = bundles.codes(bins)
    assert len(codes) == n_bundles
    counts = np.array(
        [
            np.bincount(bundle_codes, minlength=bundles.shape[1])
            for bundle_codes in codes
        ]
    )
    expected = [np.bincount(feature_bins, minlength=64) for feature_bins in bins.T]
    np.testing.assert_array_equal(bundles.by_input(counts), expected)
    for feature_no, split_bin in enumerate((n_cuts // 2).tolist()):
        bundle_no, mask, threshold = bundles.test(feature_no, split_bin)
        assert (
            ((codes[bundle_no] & mask) > threshold) == (bins[:, feature_no] > split_bin)
        ).all()


def test_forest_job_count_does_not_scale_with_tree_count(spark, dataset):
    small_forest_jobs, large_forest_jobs = (
        count_jobs(spark, ensembles.fit_forests, dataset.train, [params])
        for params in search.build_param_grid(n_estimators=[100, 400], max_depth=[2])
    )
    assert large_forest_jobs < 1.5 * small_forest_jobs


def test_forest_is_independent_of_block_partitioning(dataset, monkeypatch):
    monkeypatch.setattr("riskqueue.training.forest.BLOCK_ROWS", 500)
    candidates = [{"n_estimators": 5, "max_depth": 3}]
    (baseline,) = ensembles.fit_forests(dataset.train, candidates)
    monkeypatch.setattr("riskqueue.training.forest.BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(ensembles, "TREES_PER_FIT", 3)
    (repartitioned,) = ensembles.fit_forests(dataset.train, candidates)
    np.testing.assert_array_equal(baseline.nodes, repartitioned.nodes)
    np.testing.assert_allclose(
        repartitioned.nodes.cover[repartitioned.roots],
        dataset.train.counts.total,
        rtol=0.1,
    )


def test_forest_matches_mllib_size_and_auc(dataset):
    train = dataset.train
    weights = dataset.train.counts.balanced_weights()
    (forest,) = ensembles.fit_forests(train, [{"n_estimators": 50, "max_depth": None}])
    expected = RandomForestRegressor(
        numTrees=50,
        maxDepth=ensembles.MAX_TREE_DEPTH,
        minInfoGain=1e-12,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=SEED,
    ).fit(ensembles.to_mllib_rows(train, weights))
    assert len(forest.is_leaf) == pytest.approx(expected.totalNumNodes, rel=0.05)
    val = TrainingSet(dataset.part("val"), dataset.sizes["val"], train.width)
    scored_pdf = (
        expected.transform(ensembles.to_mllib_rows(val, weights))
        .drop("features")
        .toPandas()
    )
    (auc,) = search.compute_aucs([forest], val.rows)
    assert auc == pytest.approx(
        pairwise_auc(scored_pdf.label, scored_pdf.prediction), abs=0.03
    )


def test_sampled_forest_matches_standard_forest_size_and_auc(dataset):
    base_params = {"n_estimators": 50, "max_depth": None}
    forests = ensembles.fit_forests(
        dataset.train, [base_params, {**base_params, "max_samples": 9999}]
    )
    standard, sampled = forests
    assert len(sampled.roots) == 50
    assert len(sampled.is_leaf) == pytest.approx(len(standard.is_leaf), rel=0.1)
    internal = ~sampled.is_leaf
    cover = sampled.nodes.cover
    left = sampled.left
    np.testing.assert_allclose(
        cover[internal], cover[left[internal]] + cover[left[internal] + 1]
    )
    for split in ("train", "val"):
        expected, actual = search.compute_aucs(forests, dataset.part(split))
        assert actual == pytest.approx(expected, abs=0.03)


def test_sampled_forest_group_size_is_capped_by_max_samples(dataset, monkeypatch):
    apply_in_arrow = GroupedData.applyInArrow
    group_sizes = []

    def spy_apply_in_arrow(grouped, *args):
        group_sizes.extend(row["count"] for row in grouped.count().collect())
        return apply_in_arrow(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    params = {"n_estimators": 30, "max_depth": None, "max_samples": 100}
    ensembles.fit_forests(dataset.train, [params])
    assert (
        max(group_sizes) <= 100 < dataset.train.counts.total and len(group_sizes) == 30
    )


def test_sampled_forest_is_identical_with_and_without_broadcast(dataset, monkeypatch):
    params = {"n_estimators": 10, "max_depth": None, "max_samples": 100}
    (broadcast,) = ensembles.fit_forests(dataset.train, [params])
    monkeypatch.setattr(sampled_forest, "MAX_BROADCAST_ROWS", 0)
    (shuffled,) = ensembles.fit_forests(dataset.train, [params])
    np.testing.assert_array_equal(broadcast.nodes, shuffled.nodes)


def test_network_gradient_matches_finite_differences():
    candidate = network.CandidateNetwork(
        4, {"hidden_layer_sizes": (5, 3), "alpha": 0.3}
    )
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    initial_weights = candidate.state[0]

    def objective(weights: np.ndarray) -> float:
        candidate.best_weights = weights
        model = candidate.best_model()
        risk = model.probability(features)
        penalty = 0.3 / 2 * sum((layer.weights**2).sum() for layer in model.layers)
        return (log_loss(np.log(risk / (1 - risk)), labels).sum() + penalty) / len(
            labels
        )

    steps = 1e-6 * np.eye(len(initial_weights))
    expected = [
        (objective(initial_weights + step) - objective(initial_weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        candidate.gradient(initial_weights, features, labels), expected, atol=1e-7
    )


def test_early_stopping_keeps_best_weights_after_ten_epochs_without_improvement():
    candidate = network.CandidateNetwork(2, {"hidden_layer_sizes": (2,), "alpha": 0})
    for epoch, loss in enumerate([0.9, 0.5, *[0.6] * 10], start=1):
        assert not candidate.finished
        candidate.record_epoch(loss, np.full(candidate.state.size, epoch))
    assert candidate.finished and (candidate.best_weights == 1).all()


def test_training_and_holdout_accounts_are_disjoint(spark):
    df = spark.range(200).selectExpr(
        "id", "int(id < 40) AS label", "array(double(id)) features"
    )

    def count_ids(held_out: bool, block: blocks.Block) -> np.ndarray:
        id_counts = np.bincount(block.inputs[:, 0].astype(int), minlength=200)
        return id_counts * (block.held_out == held_out)

    with network.network_trainer(TrainingSet(df, LabelCounts(160, 40), 1)) as trainer:
        train_counts, holdout_counts = (
            trainer.blocks.total(partial(count_ids, flag)) for flag in (False, True)
        )
    assert not (train_counts * holdout_counts).any()
    assert (holdout_counts.sum(), holdout_counts.max()) == (20, 1)
    assert train_counts[:40].sum() == train_counts[40:].sum() == 144


@pytest.mark.parametrize("family", FAMILIES)
def test_single_class_training_set_yields_constant_model(dataset, family):
    negatives_df = dataset.train.rows.where(col("label") == 0)
    train = TrainingSet(
        negatives_df, dataset.train.counts._replace(defaults=0), dataset.encoder.width
    )
    (model,) = search.fit_family(train, family, [search.DEFAULT_PARAMS[family]])
    ((risk,),) = (
        score(dataset.part("val"), model).select("risk_score").distinct().collect()
    )
    assert 0 < risk < 0.01


def test_unknown_family_is_rejected_before_fitting(dataset):
    with pytest.raises(ValueError, match="Unknown model family 'svm'"):
        search.tune_families(dataset, {**search.GRIDS, "svm": [{}]})


def test_grids_have_22_candidates_with_last_param_varying_fastest():
    assert [len(search.GRIDS[family]) for family in FAMILIES] == [4, 6, 8, 4]
    assert [params["max_depth"] for params in search.GRIDS["forest"]] == [
        6,
        10,
        None,
    ] * 2
    assert search.best_auc_index([None, 0.7, 0.7, 0.6]) == 1


def test_search_resumes_after_failure_without_refitting(
    spark, dataset, tmp_path, monkeypatch
):
    candidates = search.GRIDS["logistic"]
    attempted_c_values = []

    def fail_on_second_fit(train, family, batch):
        attempted_c_values.extend(params["C"] for params in batch)
        if len(attempted_c_values) == 2:
            raise ConnectionError("made-up failure")
        return search.fit_family(train, family, batch)

    monkeypatch.setattr(resumable, "fit_family", fail_on_second_fit)
    open_search = partial(resumable.ResumableSearch, spark, str(tmp_path), "logistic")
    with pytest.raises(ConnectionError):
        open_search(candidates).run(dataset)
    assert open_search(candidates).run(dataset) == 0
    assert attempted_c_values == [0.01, 0.1, 0.1, 1, 10]
    records = open_search(candidates).records().orderBy("grid_index").toPandas()
    expected_trials = search.grid_search(dataset, "logistic", candidates)
    assert list(records.attempt_no) == [1, 2, 2, 2]
    assert list(records.val_auc) == pytest.approx(
        [trial.val_auc for trial in expected_trials]
    )
    best_index = open_search(candidates).deliver_best(str(tmp_path / "best"))
    assert best_index == search.best_trial(expected_trials).grid_index
    with pytest.raises(ValueError, match="another grid"):
        open_search(candidates[::-1]).run(dataset)


def test_search_rejects_modified_accounts_but_accepts_reordered_rows(
    spark, tiny_dir, tmp_path
):
    accounts_df = read_table(spark, tiny_dir, "accounts")
    resumable_search = resumable.ResumableSearch(
        spark, str(tmp_path), "logistic", QUICK_GRIDS["logistic"]
    )
    assert resumable_search.run(prepare_dataset(accounts_df), max_fits=1) == 1
    with pytest.raises(ValueError, match="other accounts"):
        resumable_search.run(
            prepare_dataset(accounts_df.withColumn("pay_3", col("pay_3") + 1))
        )
    assert resumable_search.run(prepare_dataset(accounts_df.repartition(3))) == 0


def test_halving_returns_trained_model_when_time_budget_is_exhausted(dataset):
    trials = halving.timeboxed_halving(dataset, budget_seconds=0)
    assert {(trial.bracket_no, trial.outcome) for trial in trials} == {
        (1, "out_of_time")
    }
    best = halving.best_halving_trial(trials)
    assert best.val_auc > 0.65
    val_pdf = dataset.part("val").toPandas()

    def balanced_loss(candidate: network.CandidateNetwork) -> float:
        risk = candidate.best_model().probability(np.stack(val_pdf.features))
        return (
            -np.log(np.abs(1 - val_pdf.label - risk))
            .groupby(val_pdf.label)
            .mean()
            .mean()
        )

    for trial in trials:
        assert trial.network.epochs == 1
        assert (trial.network.best_weights == trial.network.state[0]).all()
    untrained = network.CandidateNetwork(dataset.encoder.width, best.network.params)
    assert balanced_loss(best.network) < balanced_loss(untrained)
