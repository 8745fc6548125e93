"""Hadoop FileSystem helpers for small files such as markers, models and live logs."""

import re
import uuid

from pyspark.sql import SparkSession

from tellscope.errors import MissingInputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, using the default filesystem if it has no scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an empty folder. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return not fs.listStatusIterator(hadoop_path).hasNext()


def require_exists(spark: SparkSession, path: str, producer: str) -> None:
    """Raise `MissingInputError`, naming the expected producer, if `path` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{path} does not exist; it is made by {producer}")


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in `folder` matching a glob pattern, or None."""
    matches = _glob(spark, folder, pattern)
    return matches[-1].getPath().getName() if matches else None


def list_matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in `folder` matching a glob pattern. Intended for small folders."""
    return [match.getPath().getName() for match in _glob(spark, folder, pattern) or ()]


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising `FileExistsError` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def write_next_version(
    spark: SparkSession, folder: str, suffix: str, content: bytes
) -> None:
    """Write a small file with the next version number in `folder`, keeping earlier versions."""
    latest_path = get_latest_version_path(spark, folder, suffix)
    version = (
        int(latest_path.removesuffix(suffix).rpartition("/")[2]) + 1
        if latest_path
        else 1
    )
    write_bytes_atomic(spark, f"{folder}/{version:08d}{suffix}", content)


def get_latest_version_path(
    spark: SparkSession, folder: str, suffix: str
) -> str | None:
    """Return the path of the latest file written by `write_next_version`, or None."""
    name = find_last_match(spark, folder, "[0-9]" * 8 + suffix)
    return name and f"{folder}/{name}"
