"""Storage for intermediate results that must survive executor loss.

Checkpoints, scratch tables and default outputs are all written to the shared folder configured
in `spark.checkpoint.dir`.
"""

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskqueue.sources.folders import delete_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A Spark local property, so that threads running concurrent fits inherit the scope.
_SCOPE_PROPERTY = "riskqueue.temporary.scope"

logger = logging.getLogger(__name__)

_setup_lock = threading.Lock()
_folders_by_scope: dict[str, list[str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, and use it as the checkpoint dir if none is set."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or create_local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def create_local_folder(master: str) -> str:
    """Create a temporary folder. Raises outside local mode, where it would not be shared."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all nodes can reach"
        )
    return tempfile.mkdtemp(prefix="riskqueue-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given; otherwise log and return a new scratch path."""
    if not output_dir:
        output_dir = new_scratch_path(spark, "output")
        logger.warning("No output folder was given; publishing to %s", output_dir)
    return output_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder, preserving partitioning and order."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (folders := _get_temporary_folders(frame.sparkSession)) is not None:
        folders.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def stage_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet in the shared folder, so readers can use column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "staged")
    if (folders := _get_temporary_folders(spark)) is not None:
        folders.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that `checkpoint` and `stage_as_parquet` wrote in this context."""
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    outer_scope_id = sc.getLocalProperty(_SCOPE_PROPERTY)
    _folders_by_scope[scope_id] = []
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_id)
        for folder in _folders_by_scope.pop(scope_id):
            delete_temp_folder(spark, folder)


def _get_temporary_folders(spark: SparkSession) -> list[str] | None:
    return _folders_by_scope.get(spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` on the executors until the context exits. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
