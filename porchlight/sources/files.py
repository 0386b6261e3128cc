"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Raise ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. Raise ``FileExistsError`` if the path already exists."""
    with appearing_at(spark, path) as temp_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def appearing_at(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path to write to, and rename it to ``path`` on success."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield temp_path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new working directory that is deleted on success and kept on failure."""
    work_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, work_dir)
    fs.mkdirs(hadoop_path)
    yield fs.makeQualified(hadoop_path).toString()
    fs.delete(hadoop_path, True)


def find_last_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the highest number among files named 1, 2, 3 and so on, or 0 if there are none.

    Uses exponential search to avoid listing the directory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    low, high = 0, 1
    while fs.exists(hadoop_path.suffix(f"/{high}")):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if fs.exists(hadoop_path.suffix(f"/{mid}")):
            low = mid
        else:
            high = mid
    return low
