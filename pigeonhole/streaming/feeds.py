"""Run streaming jobs incrementally with a tracker table as the file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.schemas import TABLE_SCHEMAS
from pigeonhole.sources import filesystem
from pigeonhole.sources.tables import table_path
from pigeonhole.sources.workspace import Dataset, resolve_workspace_folder
from pigeonhole.streaming.job import StreamJob

_SOURCE_OPTIONS = {
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark skips late-arriving files that are over a week older than the newest file.
    "maxFileAge": "36500d",
}


class ChangedSourceError(RuntimeError):
    """Raised when a source file has been modified since the stream read it."""


def run_incremental_job(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    workspace: str | None,
    source: str | None = None,
) -> DataFrame:
    """Run a job on its unprocessed source rows and return its result.

    ``source`` defaults to the job's table in ``data_dir``. Parquet files added to a source folder
    are picked up by the next run. A file modified after it was read raises
    :class:`ChangedSourceError`, since Spark cannot tell which of its rows are new.
    """
    job_folder = f"{resolve_workspace_folder(spark, workspace)}/{job.name}"
    source = source or table_path(data_dir, job.source)
    pattern = filesystem.escape_glob(source)
    _check_source_unchanged(
        spark, pattern, Dataset(spark, f"{job_folder}/source_files")
    )
    if not filesystem.is_folder(spark, source):
        # The streaming file source accepts a single file only through a glob pattern.
        parent, separator, name = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{name}}}"
    # Folder names with glob metacharacters need recursiveFileLookup to read each file exactly once.
    options = {**_SOURCE_OPTIONS, "recursiveFileLookup": pattern != source}
    stream = (
        spark.readStream.schema(TABLE_SCHEMAS[job.source])
        .options(**options)
        .parquet(pattern)
    )
    job.start(stream, job_folder, availableNow=True).awaitTermination()
    return job.result(spark, job_folder)


def _check_source_unchanged(
    spark: SparkSession, pattern: str, listings: Dataset
) -> None:
    """Raise if a source file changed since the last run; otherwise save the current listing."""
    files = spark.read.load(pattern, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    if listings.exists():
        file_versions = files.union(
            listings.latest().read(schema=files.schema)
        ).distinct()
        if (
            changed_file := file_versions.groupBy("path")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ChangedSourceError(
                f"{changed_file.path} has changed since it was read. Add new rows as new files."
            )
    listings.publish(files)
