"""Metadata operations on any Hadoop-compatible filesystem that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves the same way on every node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a folder. Raise an error if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getFileStatus(path).isDirectory()


def get_input_size(df: DataFrame, most_files: int) -> int | None:
    """Return the total input size in bytes, or None for no files or more than ``most_files``."""
    # DataFrame.inputFiles would make one Py4J call per file, even for millions of files.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= most_files:
        return None
    return _sum_file_sizes(df.sparkSession, files)


def estimate_input_size(df: DataFrame) -> int | None:
    """Estimate :func:`get_input_size` for any number of files by sampling up to 256 of them."""
    files = df._jdf.inputFiles()
    sample = [files[index] for index in range(0, len(files), 1 + len(files) // 256)]
    return (
        _sum_file_sizes(df.sparkSession, sample) * len(files) // len(sample)
        if sample
        else None
    )


def _sum_file_sizes(spark: SparkSession, files: Iterable[str]) -> int:
    resolved = [_resolve_hadoop_path(spark, unquote(file)) for file in files]
    return sum(filesystem.getFileStatus(path).getLen() for filesystem, path in resolved)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern relative to ``folder``."""
    filesystem, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.mkdirs(path):
        raise OSError(f"Could not create {location}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. Raise an error if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.create(path, False).close()


def get_or_create_marker(
    spark: SparkSession, folder: str, name_factory: Callable[[], str]
) -> str:
    """Return the name of the folder's marker file, creating one via ``name_factory`` if absent."""
    if not glob(spark, folder, "*"):
        touch(spark, f"{folder}/{name_factory()}")
    return glob(spark, folder, "*")[0].rpartition("/")[2]
