"""Distributed reads and writes of individually named files.

Spark's built-in writers give no control over file names, and its readers list an entire folder on
one machine before reading. A tracker can have many millions of page files, so this module uses a
DataFrame of file names as a manifest, and tasks access the files through PyArrow filesystems.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pigeonhole.operators.staging import materialize
from pigeonhole.session import register_pickle_by_value
from pigeonhole.sources.filesystem import escape_glob, make_folder, qualified_uri

register_pickle_by_value(__name__)

# Files are staged here first. Spark's readers skip folders that start with an underscore.
STAGING_FOLDER = "_unfinished"

# A full page is about 1-2 MB.
_BODIES_PER_TASK = 512
_BODIES_PER_BATCH = 32


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", qualified_uri(spark, folder))
    )


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _write_file_atomically(
    filesystem: fs.FileSystem, root: str, name: str, content: bytes
) -> None:
    path = f"{root}/{name}"
    staging_path = f"{root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    if (
        filesystem.get_file_info(path).size == len(content)
        and _read_file(filesystem, path) == content
    ):
        return
    with filesystem.open_output_stream(staging_path) as file:
        file.write(content)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(staging_path, path)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each ``body`` as UTF-8 to the relative path ``name``; return the rows without ``body``.

    Each write is atomic and idempotent: a file that already has the expected content is skipped.
    A task or the whole job can therefore be retried at any point.
    """
    make_folder(files.sparkSession, f"{folder}/{STAGING_FOLDER}")
    filesystem, root = _resolve_filesystem(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["name"], batch["body"]):
                _write_file_atomically(filesystem, root, name.as_py(), body.as_py())
            yield batch.drop_columns("body")

    encoded = files.withColumn("body", F.col("body").cast("binary"))
    return materialize(encoded.mapInArrow(write_partition, files.drop("body").schema))


def archive_files(
    df: DataFrame,
    folder: str,
    archive_folder: str,
    select_files: Callable[[dict, list[str]], list[str]],
) -> None:
    """Move selected files from each row's ``name`` subfolder to ``archive_folder``.

    ``select_files`` takes a row and all file names in its subfolder, and returns those to archive.
    Both folders must be on the same filesystem.
    """
    filesystem, root = _resolve_filesystem(df.sparkSession, folder)
    _, archive_root = _resolve_filesystem(df.sparkSession, archive_folder)

    def archive_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = f"{root}/{row['name']}"
                target = f"{archive_root}/{row['name']}"
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(source, allow_not_found=True)
                )
                for name in select_files(row, [info.base_name for info in file_infos]):
                    filesystem.create_dir(target)
                    filesystem.move(f"{source}/{name}", f"{target}/{name}")
            yield batch

    df.mapInArrow(archive_partition, df.schema).write.format("noop").mode(
        "append"
    ).save()


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the file at each row's relative path ``name`` into a binary ``body`` column.

    Input rows are small but file contents are large, so partitions are sized by row count.
    """
    filesystem, root = _resolve_filesystem(files.sparkSession, folder)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, files.count() // _BODIES_PER_TASK)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BODIES_PER_BATCH):
                chunk = batch.slice(start, _BODIES_PER_BATCH)
                bodies = [
                    _read_file(filesystem, f"{root}/{name}")
                    for name in chunk["name"].to_pylist()
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    schema = StructType([*files.schema, StructField("body", BinaryType())])
    return files.repartition(num_partitions).mapInArrow(read_partition, schema)


def read_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder recursively and return the ``path`` and ``body`` of each ``*.xml`` file."""
    reader = spark.read.options(pathGlobFilter="*.xml", recursiveFileLookup=True)
    return reader.load(escape_glob(folder), "binaryFile").selectExpr(
        "path", "content AS body"
    )
