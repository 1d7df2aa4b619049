"""Backfill a streaming job from an archived feed.

The archive is published to the job's inbox in batches. After each batch, the job resumes from
its checkpoint, processes all available data and stops, just as it would on a schedule. Every
batch records the keys of its rows. Rerunning a backfill, after an interruption or because the
archive has grown, therefore publishes only the rows that are still missing.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from riskqueue.sources import deliveries, folders
from riskqueue.sources.tables import read_table_stream, read_table
from riskqueue.streaming.feeds import received_at_micros

# Target at least INSTALMENTS batches, and more if each would exceed about MAX_BATCH_ROWS rows.
INSTALMENTS = 3
MAX_BATCH_ROWS = 100_000_000

_KEY_COLUMNS = {
    "account_updates": ["update_id"],
    "model_scores": ["score_id"],
    "account_lines": ["file_name", "line_no"],
}
# Spark ignores paths that begin with an underscore when reading the inbox.
_KEYS_FOLDER = "_delivered/keys"

# Takes a streaming DataFrame and the job's folder, followed by any job-specific arguments.
Job = Callable[..., DataStreamWriter]


def drain(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Job,
    folder: str,
    *arguments: object,
) -> None:
    """Replay the table `name` through `job` in batches ordered by `received_at`."""
    inbox = f"{folder}/inbox/{job.__name__}"
    keys = _KEY_COLUMNS[name]
    for batch_df in _split_into_batches(
        read_table(spark, data_dir, name), keys, received_at_micros(), inbox
    ):
        _publish_batch(batch_df.select(*keys), inbox, batch_df.write.parquet)
        drain(job(read_table_stream(spark, inbox, name), folder, *arguments))


def replay_deliveries(
    spark: SparkSession, data_dir: str, job: Job, folder: str
) -> None:
    """Replay the archived CSV files through `job` in arbitrary order, never splitting a file.

    If a file has grown since it was published, its new lines are sent with the original header.
    """
    inbox = f"{folder}/inbox/{job.__name__}"
    keys = _KEY_COLUMNS["account_lines"]
    archive_df = read_table(spark, data_dir, "account_lines")
    for batch_df in _split_into_batches(archive_df, keys, F.hash("file_name"), inbox):
        file_names_df = batch_df.select("file_name").distinct()
        headers_df = archive_df.filter("line_no = 1").join(
            file_names_df, "file_name", "left_semi"
        )
        lines_df = batch_df.filter("line_no <> 1").unionByName(headers_df)
        _publish_batch(
            batch_df.select(*keys), inbox, partial(deliveries.restore_files, lines_df)
        )
        drain(job(deliveries.read_text(spark.readStream, inbox), folder))


def _split_into_batches(
    archive_df: DataFrame, keys: Sequence[str], range_col: Column, inbox: str
) -> Iterator[DataFrame]:
    """Split the rows not yet in `inbox` into one or more consecutive ranges of `range_col`."""
    spark, pending_df = archive_df.sparkSession, archive_df
    if key_paths := [
        f"{inbox}/{name}/{_KEYS_FOLDER}" for name in folders.list_folder(spark, inbox)
    ]:
        published_keys_df = spark.read.schema(archive_df.select(*keys).schema).parquet(
            *key_paths
        )
        pending_df = archive_df.join(published_keys_df, list(keys), "left_anti")
    n_batches = max(INSTALMENTS, math.ceil(pending_df.count() / MAX_BATCH_ROWS))
    fractions = [i / n_batches for i in range(n_batches)]
    (quantiles,) = pending_df.agg(
        percentile_approx(range_col, fractions, max(10 * n_batches, 1000))
    ).first()
    yield from (
        pending_df.filter(cond)
        for cond in _range_conditions(range_col, sorted(set((quantiles or [])[1:])))
    )


def _range_conditions(
    range_col: Column, upper_bounds: Sequence[int]
) -> Iterator[Column]:
    """Return a filter for the range ending at each inclusive bound, and one for the remainder."""
    at_most = [lit(False), *(range_col <= bound for bound in upper_bounds), lit(True)]
    return (current & ~previous for previous, current in pairwise(at_most))


def _publish_batch(
    keys: DataFrame, inbox: str, write_batch: Callable[[str], None]
) -> None:
    """Write a batch and its keys to a staging folder, then atomically move it into the inbox."""
    batch_name = f"instalment-{uuid.uuid4().hex[:12]}"
    write_batch(staging_dir := f"{inbox}-unfinished-{batch_name}")
    keys.write.parquet(f"{staging_dir}/{_KEYS_FOLDER}")
    folders.commit_folder(keys.sparkSession, staging_dir, f"{inbox}/{batch_name}")
