"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from riskqueue.sources.folders import write_bytes
from riskqueue.workspace import new_scratch_path

_PACKAGE = "riskqueue"

_registered_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_registration_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it without installing it."""
    with _registration_lock:
        if spark.sparkContext in _registered_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(_PACKAGE), _PACKAGE)
        path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _registered_contexts.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors. Its size was already checked at load or fit time."""
    distribute_package(spark)
    return spark.sparkContext.broadcast(model)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per non-null list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy()
    n_rows = len(list_array) - list_array.null_count
    return values.reshape(n_rows, len(values) // max(n_rows, 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
