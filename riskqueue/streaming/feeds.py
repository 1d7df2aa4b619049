"""Shared streaming helpers for arrival timestamps, deduplication and checkpointing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from riskqueue.workspace import temporary_results

# Called with a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def received_at_micros() -> Column:
    """Return `received_at` as epoch microseconds, independent of the session time zone."""
    since_epoch = "received_at - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"bigint(CAST({since_epoch} AS decimal(20, 6)) * 1000000)")


def checkpointed_writer(
    stream_df: DataFrame, folder: str, job_name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints its offsets and state under `folder`."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoints/{job_name}"
    )


def foreach_batch_writer(
    stream_df: DataFrame, folder: str, job_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that calls `handler` on each micro-batch and checkpoints under `folder`.

    The last micro-batch may be replayed after a failure, so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return checkpointed_writer(stream_df, folder, job_name).foreachBatch(process_batch)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on `key`, keeping the first occurrence however late it arrives.

    No watermark is used, so out-of-order data and clock skew never cause dropped rows, but the
    state store retains every key. If no state store provider is configured, this sets RocksDB for
    the rest of the session to keep those keys off the heap.
    """
    if stream_df.sparkSession.conf.get(_STATE_STORE_SETTING, None) is None:
        stream_df.sparkSession.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    return stream_df.dropDuplicates([key])
