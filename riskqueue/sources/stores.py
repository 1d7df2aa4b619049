"""Target tables for account updates, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskqueue.operators.priority import PRIORITY_DDL, RANKING_DDL
from riskqueue.schema import ACCOUNT_DDL, UPDATE_ORDER_COLUMNS
from riskqueue.sources.versioned import UpsertTable, VersionedTable

_RECENCY_DDL = "updated_at timestamp_ntz, update_id bigint"


def open_account_store(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Open the table of the latest raw values per account."""
    schema = f"{ACCOUNT_DDL}, {_RECENCY_DDL}"
    return UpsertTable(
        spark, f"{base_dir}/account_store", schema, ["id"], UPDATE_ORDER_COLUMNS
    )


def open_priority_store(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Open the table of the latest risk and priority scores per account (null if unscorable)."""
    schema = f"{PRIORITY_DDL}, {_RECENCY_DDL}"
    return UpsertTable(
        spark, f"{base_dir}/priority_store", schema, ["id"], UPDATE_ORDER_COLUMNS
    )


def open_delay_store(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Open the table of the latest known payment delay per account."""
    schema = f"id bigint, delay int, {_RECENCY_DDL}"
    return UpsertTable(
        spark, f"{base_dir}/delay_store", schema, ["id"], UPDATE_ORDER_COLUMNS
    )


def open_ranking_table(spark: SparkSession, base_dir: str, name: str) -> VersionedTable:
    """Open a versioned ranking table that the collections team can read even during a refresh."""
    return VersionedTable(spark, f"{base_dir}/{name}", RANKING_DDL)


def seed(store: UpsertTable, df: DataFrame) -> None:
    """Initialize `store` with `df` unless it already exists.

    Seed rows have null recency columns, so any update supersedes them.
    """
    if not store.exists():
        null_recency_columns = {
            name: lit(None).cast(store.schema[name].dataType) for name in store.recency
        }
        store.replace(df.withColumns(null_recency_columns))
