"""Tests for the shared workspace directory, the model store and versioned tables."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from riskqueue import workspace
from riskqueue.models.encoder import Encoder
from riskqueue.operators.sizing import create_local_df
from riskqueue.plans import updates
from riskqueue.sources import model_store, versioned
from tests.helpers import assert_same_table, load_encoded_accounts, settings

SCHEMA = "id bigint, revision int, note string"


@pytest.fixture
def table(spark, tmp_path) -> versioned.UpsertTable:
    return versioned.UpsertTable(
        spark, str(tmp_path / "table"), SCHEMA, ["id"], ["revision"]
    )


def rows(spark, *values: tuple):
    return create_local_df(spark, values, SCHEMA)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark, "purpose").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_local_folder(master)


def test_saved_models_round_trip_and_scores_are_independent_of_batch_size(
    spark, tiny_dir, tmp_path
):
    encoder = model_store.load_encoder(spark, tiny_dir)
    models = model_store.load_models(spark, tiny_dir)
    model_store.save_models(spark, str(tmp_path), encoder, models)
    assert model_store.load_encoder(spark, str(tmp_path)) == encoder
    inputs = load_encoded_accounts(spark, tiny_dir).to_numpy()[:37]
    for family, reloaded_model in model_store.load_models(spark, str(tmp_path)).items():
        per_row_scores = np.concatenate(
            [reloaded_model.probability(row[None]) for row in inputs]
        )
        assert (per_row_scores == models[family].probability(inputs)).all()

    model_store.save_models(
        spark, str(tmp_path), encoder, {"network": models["network"]}
    )
    with pytest.raises(ValueError, match="No forest model"):
        model_store.load_model(spark, str(tmp_path), "forest")


def test_upsert_keeps_highest_revision_regardless_of_merge_order(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.replace(rows(spark, (1, None, "stored"), (2, None, "stored")))
    table.merge(rows(spark, (1, 5, None), (1, 4, "older"), (3, 1, "new")))
    table.merge(rows(spark, (1, 2, "late"), (3, 1, "new")))
    assert sorted(table.read().collect()) == [
        (1, 5, None),
        (2, None, "stored"),
        (3, 1, "new"),
    ]
    assert table.lookup(rows(spark, (1, 0, ""), (9, 0, ""))).collect() == [(1, 5, None)]
    assert table.lookup(rows(spark, (1, 0, "")), before=1).collect() == [
        (1, None, "stored")
    ]


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, table):
    table.replace(rows(spark, (1, 1, "stored")))
    failing_df = spark.range(4).selectExpr(
        "id", "2 AS revision", "string(1 / (id - 3)) AS note"
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df)
    assert table.read().collect() == [(1, 1, "stored")]
    table.merge(rows(spark, (1, 2, "merged")))
    assert table.read().collect() == [(1, 2, "merged")]


def test_compaction_preserves_rows_and_deletes_only_its_own_dirs(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_MERGES", 1)
    versioned.VersionedTable(spark, table.path, SCHEMA).replace(
        rows(spark, (0, 0, "earlier run"))
    )
    (previous_run_dir,) = Path(table.path).iterdir()
    for revision in range(1, 9):
        table.merge(rows(spark, (1 + revision % 2, revision, "merged")))
    expected = [(0, 0, "earlier run"), (1, 8, "merged"), (2, 7, "merged")]
    assert sorted(table.read().collect()) == expected
    assert previous_run_dir.exists() and len(list(Path(table.path).iterdir())) == 4


def test_small_merges_are_compacted_without_rewriting_large_snapshot(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_MERGES", 2)
    table.replace(
        spark.range(100).selectExpr("id", "0 AS revision", "'stored' AS note")
    )
    for revision in range(1, 7):
        table.merge(rows(spark, (revision % 4, revision, "merged")))
    assert len(list(Path(table.path).glob("*snapshot*"))) == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    merged_df = table.read().where("note = 'merged'").select("id", "revision")
    assert sorted(merged_df.collect()) == [(0, 4), (1, 5), (2, 6), (3, 3)]


def test_small_batch_avoids_full_table_scan(spark, table):
    def count_scanned_rows(df) -> int:
        assert df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = (
            scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
        )
        return sum(metric.get().value() for metric in metrics if metric.isDefined())

    table.replace(
        spark.range(1_000_000).selectExpr("id", "0 AS revision", "'stored' AS note")
    )
    table.merge(batch_df := rows(spark, (123, 1, "merged")))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_rows(table.lookup(batch_df)) < 200_000
        assert (
            count_scanned_rows(table.read(before=1, where=table.changed_since(1)))
            < 200_000
        )


def test_interrupted_save_preserves_previous_models_and_encoder(
    spark, tiny_dir, tmp_path, monkeypatch
):
    encoder, model = model_store.load_encoder_and_model(spark, tiny_dir, "logistic")
    model_store.save_models(spark, str(tmp_path), encoder, {"logistic": model})
    original_write_table = model_store.write_table

    def write_encoder_only(table, folder, name):
        if name != "saved_encoder":
            raise ConnectionError("made-up failure")
        original_write_table(table, folder, name)

    monkeypatch.setattr(model_store, "write_table", write_encoder_only)
    with pytest.raises(ConnectionError):
        model_store.save_encoder(spark, str(tmp_path), Encoder(encoder.inputs[:3]))
    assert (
        model_store.load_encoder_and_model(spark, str(tmp_path), "logistic")[0]
        == encoder
    )


def test_default_output_dir_is_logged(spark, caplog):
    assert workspace.resolve_output_folder(spark, None) in caplog.text


def test_writes_are_idempotent_per_version(spark, tmp_path):
    schema = "id bigint, amount bigint"
    totals_table = versioned.RunningTotalsTable(
        spark, str(tmp_path / "totals"), schema, ["id"]
    )
    log_table = versioned.VersionedTable(spark, str(tmp_path / "log"), schema)
    for version in (0, 1, 1, 2, 2):
        totals_table.add(create_local_df(spark, [(7, 10)], schema), version)
        log_table.append(create_local_df(spark, [(7, 10)], schema), version)
    assert totals_table.read().collect() == [(7, 30)]
    assert log_table.read().count() == 3


def test_update_jobs_are_idempotent(spark, tiny_dir, tmp_path):
    first_result = updates.upsert_accounts(spark, tiny_dir, str(tmp_path)).toArrow()
    assert_same_table(
        updates.upsert_accounts(spark, tiny_dir, str(tmp_path)).toArrow(), first_result
    )
    rank_changes = [
        updates.refresh_ranking(spark, tiny_dir, str(tmp_path)).toPandas()
        for _ in range(2)
    ]
    assert rank_changes[0].places_gained.abs().sum() > 0
    assert (rank_changes[1].places_gained == 0).all()
