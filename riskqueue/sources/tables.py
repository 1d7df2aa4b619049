"""Schemas, readers and writers for the Parquet tables used by jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskqueue.schema import ACCOUNT_DDL

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "accounts": ACCOUNT_DDL,
    "account_lines": "file_name string, line_no bigint, line_text string",
    "account_updates": (
        f"update_id bigint, updated_at timestamp_ntz, received_at timestamp_ntz, {ACCOUNT_DDL}"
    ),
    "model_scores": (
        "score_id bigint, model string, id bigint, split string, label int, risk_score double, "
        "scored_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "attributions": (
        "id bigint, model string, base_value double, model_output double, "
        "feature_values array<double>, shap_values array<double>"
    ),
    "model_trials": (
        "model string, run_name string, model_family string, grid_index int, params string"
    ),
    "saved_encoder": (
        "feature string, feature_no int, source_column string, kind string, category int, "
        "center double, spread double"
    ),
    "saved_trees": (
        "model_family string, tree_no int, node_no bigint, feature_no int, threshold double, "
        "leaf_value double, cover double"
    ),
    "saved_weights": (
        "model_family string, layer_no int, unit_no int, bias double, weights array<double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of table `name`."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        input_dir, recursiveFileLookup=True
    )


def write_table(
    rows: DataFrame, data_dir: str, name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table `name`, partitioned by the `per` columns, and read it back."""
    path = table_path(data_dir, name)
    rows.write.mode("overwrite").partitionBy(*per).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
