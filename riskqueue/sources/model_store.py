"""Persist encoders and models as Parquet tables: `saved_encoder`, `saved_trees`, `saved_weights`.

Training jobs publish all three atomically by renaming a staging directory to
`saved_models/<version>`. Readers use the highest version, so an interrupted job never pairs a model
with the wrong encoder. Earlier versions are retained for rollback. If no version exists, the tables
are read directly from the model directory. Size limits are enforced on load, so models are safe to
broadcast.
"""

import uuid
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskqueue.models.dense import MAX_UNITS, DenseNetwork, Layer
from riskqueue.models.encoder import MAX_INPUTS, Encoder, ModelInput
from riskqueue.models.families import (
    FAMILIES,
    TREE_FAMILIES,
    RiskModel,
    validate_families,
)
from riskqueue.models.trees import MAX_NODES, Nodes, TreeEnsemble
from riskqueue.operators.sizing import collect_bounded, create_local_df
from riskqueue.sources import folders
from riskqueue.sources.tables import SCHEMAS, read_table, write_table

MODEL_VERSIONS_DIR = "saved_models"


def get_latest_version_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the latest version's directory, or `model_dir` if there are no versions.

    The tables in the returned directory form a consistent snapshot.
    """
    versions = _list_versions(spark, model_dir)
    return (
        f"{model_dir}/{MODEL_VERSIONS_DIR}/{max(versions)}" if versions else model_dir
    )


def load_encoder_and_model(
    spark: SparkSession, model_dir: str, family: str
) -> tuple[Encoder, RiskModel]:
    """Load the encoder and one family's model from the same version, even during a publish."""
    version_dir = get_latest_version_dir(spark, model_dir)
    return load_encoder(spark, version_dir), load_model(spark, version_dir, family)


def load_encoder(spark: SparkSession, model_dir: str) -> Encoder:
    """Load the encoder for the models in `model_dir`."""
    encoder_df = read_table(
        spark, get_latest_version_dir(spark, model_dir), "saved_encoder"
    )
    rows = collect_bounded(encoder_df, MAX_INPUTS, "model inputs").sort_by("feature_no")
    return Encoder(
        tuple(ModelInput(**row) for row in rows.drop_columns("feature_no").to_pylist())
    )


def load_model(spark: SparkSession, model_dir: str, family: str) -> RiskModel:
    """Load the saved model for `family`."""
    validate_families([family])
    model_dir = get_latest_version_dir(spark, model_dir)
    if family in TREE_FAMILIES:
        rows = _collect_family_rows(
            read_table(spark, model_dir, "saved_trees"), family, MAX_NODES
        )
        return TreeEnsemble.of(parse_tree_nodes(rows), boosted=family == "boosted")
    return _parse_network(
        _collect_family_rows(
            read_table(spark, model_dir, "saved_weights"), family, MAX_UNITS
        )
    )


def load_models(
    spark: SparkSession, model_dir: str, families: Sequence[str] = FAMILIES
) -> dict[str, RiskModel]:
    """Load the saved models for `families`, keyed by family."""
    return {family: load_model(spark, model_dir, family) for family in families}


def save_encoder(spark: SparkSession, model_dir: str, encoder: Encoder) -> DataFrame:
    """Publish an encoder-only version and return its `saved_encoder` table."""
    save_models(spark, model_dir, encoder, {})
    return read_table(spark, get_latest_version_dir(spark, model_dir), "saved_encoder")


def save_models(
    spark: SparkSession,
    model_dir: str,
    encoder: Encoder,
    models: Mapping[str, RiskModel],
) -> None:
    """Publish `models` and their encoder as a new version that supersedes all earlier models."""
    validate_families(models)
    staging_dir = f"{model_dir}/{MODEL_VERSIONS_DIR}/unfinished-{uuid.uuid4().hex[:12]}"
    for name, df in _build_model_tables(spark, encoder, models).items():
        write_table(df, staging_dir, name)
    next_version = max(_list_versions(spark, model_dir), default=0) + 1
    folders.commit_folder(
        spark, staging_dir, f"{model_dir}/{MODEL_VERSIONS_DIR}/{next_version}"
    )


def parse_tree_nodes(rows: pa.Table) -> Nodes:
    """Convert an Arrow table with the `saved_trees` columns to `Nodes`."""
    return Nodes(*(rows[name].to_numpy() for name in Nodes._fields))


def _list_versions(spark: SparkSession, model_dir: str) -> list[int]:
    names = folders.list_folder(spark, f"{model_dir}/{MODEL_VERSIONS_DIR}")
    return [int(name) for name in names if name.isdecimal()]


def _build_model_tables(
    spark: SparkSession, encoder: Encoder, models: Mapping[str, RiskModel]
) -> dict[str, DataFrame]:
    encoder_rows = [
        (name, feature_no, *rest)
        for feature_no, (name, *rest) in enumerate(encoder.inputs)
    ]
    trees_df = create_local_df(spark, [], SCHEMAS["saved_trees"])
    weight_rows = []
    for family, model in models.items():
        if family in TREE_FAMILIES:
            family_column = pa.repeat(family, len(model.nodes.node_no))
            nodes = pa.table({"model_family": family_column, **model.nodes._asdict()})
            trees_df = trees_df.union(
                spark.createDataFrame(nodes, SCHEMAS["saved_trees"])
            )
        else:
            weight_rows += [
                (family, layer_no, unit_no, bias, layer.weights[:, unit_no].tolist())
                for layer_no, layer in enumerate(model.layers, start=1)
                for unit_no, bias in enumerate(layer.biases)
            ]
    return {
        "saved_encoder": create_local_df(
            spark, encoder_rows, SCHEMAS["saved_encoder"]
        ).coalesce(1),
        "saved_weights": create_local_df(
            spark, weight_rows, SCHEMAS["saved_weights"]
        ).coalesce(1),
        "saved_trees": trees_df,
    }


def _collect_family_rows(df: DataFrame, family: str, max_rows: int) -> pa.Table:
    family_df = df.filter(col("model_family") == family).drop("model_family")
    rows = collect_bounded(family_df, max_rows, f"rows for the {family} model")
    if not rows.num_rows:
        raise ValueError(f"No {family} model is saved")
    return rows


def _parse_network(rows: pa.Table) -> DenseNetwork:
    sorted_units = sorted(rows.to_pylist(), key=itemgetter("layer_no", "unit_no"))
    layers = []
    for _, units in groupby(sorted_units, itemgetter("layer_no")):
        weights, biases = zip(*((unit["weights"], unit["bias"]) for unit in units))
        layers.append(Layer(np.array(weights).T, np.array(biases)))
    return DenseNetwork(tuple(layers))
