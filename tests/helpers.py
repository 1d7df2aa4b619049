"""Test data builders and helpers for comparing against DuckDB and brute-force results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskqueue.operators.scoring import encode_complete
from riskqueue.schema import BILL_COLUMNS, PAYMENT_COLUMNS, RAW_STATUS_COLUMNS
from riskqueue.sources.model_store import load_encoder
from riskqueue.sources.tables import SCHEMAS, read_table, table_path
from riskqueue.training.search import build_param_grid

# Grids of small models, for tests of the search logic rather than of model quality.
QUICK_GRIDS = {
    "logistic": build_param_grid(C=[0.01, 10.0]),
    "forest": build_param_grid(n_estimators=[10, 20], max_depth=[4, None]),
    "boosted": build_param_grid(
        n_estimators=[5, 15], max_depth=[2, 3], learning_rate=[0.2]
    ),
    "network": build_param_grid(hidden_layer_sizes=[(8,), (8, 4)], alpha=[0.001]),
}


def make_account(
    account_id: int, statuses=0, bills=100.0, payments=10.0, **values
) -> dict:
    """Build a synthetic raw account. A scalar monthly value is repeated for all six months."""
    row = dict(id=account_id, limit_bal=1000.0, sex=1, education=2, marriage=1, age=30)
    for columns, value in (
        (RAW_STATUS_COLUMNS, statuses),
        (BILL_COLUMNS, bills),
        (PAYMENT_COLUMNS, payments),
    ):
        row.update(
            zip(columns, value if isinstance(value, list) else [value] * 6, strict=True)
        )
    return {**row, "label": 0, **values}


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table. Missing values are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table. Missing values are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to `folder` as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), table_path(str(folder), table))
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from `data_dir` as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(path := table_path(data_dir, table)).exists():
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def read_report_rows(folder: Path) -> list[dict]:
    """Read a report's part files in filename order, using a plain CSV reader."""
    rows = []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def load_encoded_accounts(spark: SparkSession, data_dir: str) -> pd.DataFrame:
    """Encode the complete accounts with the saved encoder and return the features indexed by id."""
    encoder = load_encoder(spark, data_dir)
    encoded_pdf = encode_complete(
        read_table(spark, data_dir, "accounts"), encoder
    ).toPandas()
    return pd.DataFrame(
        np.stack(encoded_pdf.features), encoded_pdf.id, encoder.feature_names
    ).sort_index()


def pairwise_auc(labels, scores) -> float:
    """Compute the AUC by brute force, comparing every (default, non-default) pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)
