"""Readers for the tracker's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import in_project, is_labelled, label
from pigeonhole.schemas import TABLE_SCHEMAS, TICKET_KEY
from pigeonhole.sources.filesystem import escape_glob
from pigeonhole.sources.workspace import get_dataset


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which can be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all issue records without deduplication. A ticket can have multiple records."""
    return read_table(spark, data_dir, "issues")


def read_issue_table(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    project: str | None = None,
    dataset_name: str | None = None,
) -> DataFrame:
    """Read the issues table or a workspace dataset, optionally filtered by ``project``.

    Args:
        dataset_name: A workspace dataset, such as ``loaded_issues``, ``crawled_issues`` or
            ``tickets``. A project-scoped dataset takes precedence if it exists. If ``record_id``
            is absent, it is derived from the ticket key and any page ID and position columns.
    """
    if dataset_name is None:
        return read_issues(spark, data_dir).filter(in_project(project))
    scoped = get_dataset(spark, workspace, dataset_name, project)
    records = (
        (scoped if scoped.exists() else get_dataset(spark, workspace, dataset_name))
        .latest()
        .read()
    )
    if "record_id" not in records.columns:
        key_cols = [
            name
            for name in (*TICKET_KEY, "page_id", "issue_position")
            if name in records.columns
        ]
        records = records.withColumn("record_id", F.xxhash64(*key_cols))
    return records.filter(in_project(project))


def read_labelled_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the issue records usable for training, with their ``label``."""
    return read_issues(spark, data_dir).filter(is_labelled()).select("*", label())


def read_untriaged_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled issue records that await triage."""
    return read_issues(spark, data_dir).filter(~is_labelled())
