"""Jobs that maintain the persisted issue table: initial load, upserts and ticket lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import display_id, filled, filled_record
from pigeonhole.operators.groups import latest
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.tickets import (
    has_ticket_key,
    merge_snapshots,
    build_ticket_table,
)
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.sources.tables import read_issues, read_table
from pigeonhole.sources.workspace import Dataset, get_dataset


def get_issue_store(spark: SparkSession, workspace: str | None) -> Dataset:
    """Return the workspace dataset that holds the issues with defaults applied."""
    return get_dataset(spark, workspace, "issues")


def store_issues_if_absent(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Write the records with defaults applied unless a complete table exists; return the table."""
    return dataset.publish_once(records.withColumns(filled_record()))


def aggregate_project_totals(issues: DataFrame) -> DataFrame:
    """Return record, ticket and comment counts and the last update per project. Assumes no nulls."""
    return issues.groupBy("project").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("issue_number").alias("ticket_count"),
        F.sum(F.size("comments.deleted")).alias("comment_count"),
        F.max("updated").alias("last_updated"),
    )


def materialize_issues_once(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the issue table unless a complete copy exists, and return its per-project totals.

    Partial output from an interrupted write is ignored, and a complete table is never overwritten.
    """
    dataset = get_issue_store(spark, workspace)
    return aggregate_project_totals(
        store_issues_if_absent(read_issues(spark, data_dir), dataset)
    )


def upsert_issue_updates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert the snapshot feed into the persisted ticket table, which has one row per ticket.

    The first run builds the table from the issues and quarantines records without a key. The merge
    is idempotent and safe to retry after a failure. For each ticket, the entire row with the latest
    ``updated`` is retained; on ties, snapshots take precedence over stored records. ``outcome`` is
    ``kept``, ``updated`` or ``inserted``, and ``source_id`` identifies the retained row.
    """
    ticket_dataset = get_dataset(spark, workspace, "tickets")
    if ticket_dataset.exists():
        target = ticket_dataset.latest().read()
    else:
        issues = read_issues(spark, data_dir)
        target = ticket_dataset.publish(
            build_ticket_table(issues), quarantine=issues.filter(~has_ticket_key())
        )
    merged = ticket_dataset.publish(
        merge_snapshots(target, read_table(spark, data_dir, "issue_updates"))
    )
    return merged.selectExpr(
        *TICKET_KEY,
        "outcome",
        "source_id",
        "updated",
        "summary",
        "subsystem.name AS subsystem_name",
        "issue_state.name AS state_name",
        "coalesce(array_size(comments.deleted), 0) AS comment_count",
    )


def lookup_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup request to the latest record of the requested ticket.

    Returns one row per distinct request. Join keys must match exactly; for unmatched requests,
    ``found`` is false and the record columns are null.
    """
    lookups = read_table(spark, data_dir, "issue_lookups")
    records = read_issues(spark, data_dir).select(
        *TICKET_KEY,
        filled("updated").alias("updated"),
        "record_id",
        filled("summary").alias("summary"),
        filled("subsystem.name").alias("subsystem_name"),
        filled("issue_state.name").alias("state_name"),
    )
    latest_records = latest(
        records.filter(has_ticket_key()), TICKET_KEY, ["updated", "record_id"]
    )
    requests = lookups.select("request_id", *TICKET_KEY).distinct()
    found = F.isnotnull("record_id")
    return lookup_join(
        requests, latest_records.drop("updated"), TICKET_KEY, "left"
    ).select(
        "request_id",
        found.alias("found"),
        "record_id",
        F.when(found, display_id()).alias("display_id"),
        "summary",
        "subsystem_name",
        "state_name",
    )
