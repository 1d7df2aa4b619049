"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    file_system, marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file, failing if `path` already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def commit_folder(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Rename the caller's newly written `staging_dir` to `target_dir`, which must not exist."""
    file_system, source_path = _get_fs_and_path(spark, staging_dir)
    _, target_path = _get_fs_and_path(spark, target_dir)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {staging_dir} to {target_dir}")


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder that the caller created earlier in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)
