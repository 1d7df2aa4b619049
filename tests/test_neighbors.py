"""Tests for the nearest-neighbor search, against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from riskqueue.operators import neighbors
from riskqueue.operators.sizing import create_local_df
from riskqueue.plans import scoring
from tests.helpers import load_encoded_accounts

SCHEMA = "id bigint, label int, features array<double>"


def make_points_df(spark, points: pd.DataFrame):
    rows = [
        (point_id, int(point_id % 3 == 0), list(point))
        for point_id, *point in points.itertuples()
    ]
    return create_local_df(spark, rows, SCHEMA)


def check_neighbors_and_get_recall(
    result: pd.DataFrame, points: pd.DataFrame, k: int, every: int = 1
) -> float:
    """Validate the neighbor lists and return the fraction of entries that are true nearest neighbors."""
    assert sorted(result.id) == sorted(points.index)
    labels = result.set_index("id").label
    matrix = points.to_numpy()
    hits = []
    for row in result[::every].itertuples():
        query_index = points.index.get_loc(row.id)
        neighbor_indices = points.index.get_indexer(row.neighbor_ids)
        distances = np.linalg.norm(matrix - matrix[query_index], axis=1)
        assert len(set(neighbor_indices) - {query_index}) == len(neighbor_indices) == k
        assert (np.diff(distances[neighbor_indices]) >= 0).all()
        assert row.risk_score == pytest.approx(labels[row.neighbor_ids].mean())
        hits += list(distances[neighbor_indices] <= np.sort(distances)[k])
    return float(np.mean(hits))


def test_full_recall_is_exact_with_duplicates_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_VISITORS_PER_TASK", 100)
    matrix = np.random.default_rng(0).standard_t(2, (3000, 4))
    matrix[:1000], matrix[-1] = matrix[0], 1e4
    points = pd.DataFrame(matrix)
    accounts = make_points_df(spark, points)
    result = neighbors.find_nearest_neighbors(
        accounts, accounts, count=3, recall=1, max_cell_rows=32
    )
    assert check_neighbors_and_get_recall(result.toPandas(), points, 3) == 1


def test_accounts_are_shuffled_once_per_region_not_per_cell(spark, monkeypatch):
    original_cogroup = GroupedData.cogroup
    shuffled_row_counts = []

    def count_and_cogroup(queries, candidates):
        shuffled_row_counts.extend(row["count"] for row in queries.count().collect())
        return original_cogroup(queries, candidates)

    monkeypatch.setattr(GroupedData, "cogroup", count_and_cogroup)
    points = pd.DataFrame(np.random.default_rng(2).uniform(size=(20_000, 2)))
    accounts = make_points_df(spark, points)
    result = neighbors.find_nearest_neighbors(
        accounts, accounts, count=3, recall=1, max_cell_rows=32
    )
    assert check_neighbors_and_get_recall(result.toPandas(), points, 3, every=20) == 1
    assert sum(shuffled_row_counts) < 3 * len(points)


def test_nested_regions_are_exact_without_broadcasting_centers(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_CELLS_PER_REGION", 1)
    monkeypatch.setattr(neighbors, "_MAX_BROADCAST_CENTERS", 0)
    points = pd.DataFrame(np.random.default_rng(3).uniform(size=(12_000, 2)))
    accounts = make_points_df(spark, points)
    candidates = make_points_df(spark, points)
    result = neighbors.find_nearest_neighbors(
        accounts, candidates, count=3, recall=1, max_cell_rows=32
    )
    assert check_neighbors_and_get_recall(result.toPandas(), points, 3, every=20) == 1


def test_default_recall_finds_nearly_all_account_neighbors(spark, small_dir):
    points = load_encoded_accounts(spark, small_dir)
    accounts = make_points_df(spark, points)
    result = neighbors.find_nearest_neighbors(
        accounts, accounts, max_cell_rows=256
    ).toPandas()
    assert check_neighbors_and_get_recall(result, points, 25) > 0.93


def test_risk_job_finds_neighbors_among_labelled_accounts(spark, tiny_dir):
    result = scoring.nearest_neighbor_risk(spark, tiny_dir).toPandas()
    assert (
        check_neighbors_and_get_recall(
            result, load_encoded_accounts(spark, tiny_dir).loc[result.id], 25
        )
        == 1
    )


def test_recall_holds_on_larger_portfolio(spark, large_dir):
    result = scoring.nearest_neighbor_risk(spark, large_dir).toPandas()
    points = load_encoded_accounts(spark, large_dir).loc[result.id]
    assert check_neighbors_and_get_recall(result, points, 25, every=40) > 0.91


def test_search_radius_adapts_to_data_distribution(spark):
    """In one dimension, a fixed fraction of the radius would miss many neighbors across cell boundaries."""
    points = pd.DataFrame(np.random.default_rng(1).normal(size=(3000, 1)))
    accounts = make_points_df(spark, points)
    result = neighbors.find_nearest_neighbors(
        accounts, accounts, recall=0.99, max_cell_rows=256
    )
    assert 0.98 < check_neighbors_and_get_recall(result.toPandas(), points, 25) < 1


def test_returns_fewer_neighbors_when_too_few_accounts_exist(spark):
    accounts = make_points_df(spark, pd.DataFrame([[0.0], [5.0], [1.0]]))
    result = neighbors.find_nearest_neighbors(accounts, accounts)
    assert sorted(result.collect()) == [
        (0, 1, [2, 1], 0),
        (1, 0, [2, 0], 0.5),
        (2, 0, [0, 1], 0.5),
    ]
    single_account = accounts.where("id = 0")
    assert neighbors.find_nearest_neighbors(
        single_account, single_account
    ).collect() == [(0, 1, [], None)]
