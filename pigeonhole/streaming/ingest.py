"""Streaming ingestion of XML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.operators.pages import filter_valid, validate_issues, filter_rejected
from pigeonhole.operators.staging import materialize
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.sources.workspace import MAIN_TABLE
from pigeonhole.streaming.feeds import run_incremental_job
from pigeonhole.streaming.job import StreamJob

PAGE_INGEST = StreamJob(
    name="page_ingest",
    source="issue_pages",
    on_batch=lambda pages: materialize(validate_issues(pages, "page_id")),
    tables=lambda validated, _: {
        MAIN_TABLE: filter_valid(validated),
        "quarantine": filter_rejected(validated),
    },
)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Append valid issues from incoming pages to the typed table and quarantine invalid records.

    The stored table has all record columns and eventually matches the output of a batch load. The
    returned DataFrame contains only the main columns.
    """
    return run_incremental_job(
        spark, PAGE_INGEST, data_dir, workspace, source
    ).selectExpr(
        "page_id",
        "issue_position",
        *TICKET_KEY,
        "summary",
        "updated",
        "subsystem.name AS subsystem_name",
        "size(assignees) AS assignee_count",
        "size(comments.deleted) AS comment_count",
    )
