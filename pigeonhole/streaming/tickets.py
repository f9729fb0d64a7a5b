"""Streaming jobs that track each ticket's latest state and triage delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import is_labelled, label
from pigeonhole.operators.groups import latest
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize_with_size
from pigeonhole.operators.tickets import latest_snapshots
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.streaming.feeds import run_incremental_job
from pigeonhole.streaming.job import StreamJob


def _aggregate_ticket_state(updates: DataFrame) -> DataFrame:
    snapshots = updates.selectExpr(
        *TICKET_KEY,
        "update_id",
        "updated",
        "summary",
        "subsystem.name AS subsystem_name",
        "issue_state.name AS state_name",
        "votes",
        "sent_at",
    )
    aggregates = [
        F.count("*").alias("snapshot_count"),
        F.min("sent_at").alias("first_sent_at"),
    ]
    return latest_snapshots(snapshots.dropDuplicates(["update_id"]), *aggregates).drop(
        "sent_at"
    )


LATEST_STATE = StreamJob(
    name="latest_state",
    source="issue_updates",
    on_stream=_aggregate_ticket_state,
    merge=lambda states: latest(states, TICKET_KEY, ["snapshot_count"]),
)


def stream_latest_issue_state(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest snapshot per ticket, regardless of arrival order.

    The latest snapshot has the greatest ``updated``, with ties broken by the greatest
    ``update_id``. Its null values are not filled from other snapshots.
    """
    return run_incremental_job(spark, LATEST_STATE, data_dir, workspace, source)


def _extract_label_events(updates: DataFrame) -> DataFrame:
    """Return one timestamped event per update, with a null subsystem name if it is unlabelled."""
    subsystem = F.when(is_labelled(), label()).alias("subsystem_name")
    return updates.select(*TICKET_KEY, "sent_at", "update_id", subsystem)


def _prune_label_events(events: DataFrame) -> DataFrame:
    """Keep each ticket's earliest unlabelled event and all of its distinct labelled events.

    Every labelled event is needed because an earlier unlabelled event may still arrive late.
    """
    has_label = F.isnotnull("subsystem_name")
    labelled_update_id = F.when(has_label, F.col("update_id")).alias("update_id")
    first_sent_at = F.min("sent_at").alias("sent_at")
    return events.groupBy(*TICKET_KEY, labelled_update_id, "subsystem_name").agg(
        first_sent_at
    )


def _compute_triage_delays(events: DataFrame) -> DataFrame:
    is_unlabelled = F.isnull("subsystem_name")
    unlabelled = materialize_with_size(
        events.filter(is_unlabelled).selectExpr(*TICKET_KEY, "sent_at AS waiting_since")
    )
    labelled = lookup_join(events.filter(~is_unlabelled), unlabelled, TICKET_KEY)
    triage_event = F.struct("sent_at", "update_id", "subsystem_name")
    delay_expr = (
        "(unix_micros(answer.sent_at) - unix_micros(waiting_since)) DIV 1000000"
    )
    return (
        labelled.unionByName(unlabelled.rows, allowMissingColumns=True)
        .groupBy(*TICKET_KEY, "waiting_since")
        .agg(
            F.min(
                F.when(F.col("sent_at") > F.col("waiting_since"), triage_event)
            ).alias("answer")
        )
        .selectExpr(
            *TICKET_KEY,
            "waiting_since",
            "answer.sent_at AS triaged_at",
            "answer.subsystem_name",
            f"{delay_expr} AS delay_seconds",
        )
    )


TRIAGE_DELAY = StreamJob(
    name="triage_delay",
    source="issue_updates",
    on_stream=_extract_label_events,
    on_batch=_prune_label_events,
    merge=_prune_label_events,
    present=_compute_triage_delays,
)


def stream_triage_delay(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Compute the delay between each ticket's first unlabelled snapshot and its next labelled one.

    Returns one row per ticket that has an unlabelled snapshot. ``triaged_at``, ``subsystem_name``
    and ``delay_seconds`` are null until the ticket is triaged.
    """
    return run_incremental_job(spark, TRIAGE_DELAY, data_dir, workspace, source)
