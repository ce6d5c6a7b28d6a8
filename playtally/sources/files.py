"""Helpers for small files and output directories on any Hadoop-compatible file system.

Only directories created by this process can be deleted, so a wrong argument or a corrupt
manifest cannot cause the loss of other data.
"""

import uuid

from pyspark.sql import SparkSession

_owned_paths: set[str] = set()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a committed job."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new UTF-8 file, so an interrupted write never leaves a partial file at ``path``."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer committed {path} first")


def new_folder_name(parent: str, prefix: str) -> str:
    """Generate a unique directory name under ``parent`` and register the path as owned by this process."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _owned_paths.add(f"{parent}/{name}")
    return name


def remove_if_owned(spark: SparkSession, parent: str, name: str) -> bool:
    """Delete a directory if :func:`new_folder_name` registered it in this process. Return whether it was deleted."""
    if (path := f"{parent}/{name}") not in _owned_paths:
        return False
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _owned_paths.discard(path)
    return True
