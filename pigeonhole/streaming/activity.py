"""Streaming activity metrics: daily inflow per subsystem and crash burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.records import filled, sent_date
from pigeonhole.functions.text import stack_frames
from pigeonhole.operators.groups import sum_by_group
from pigeonhole.operators.joins import lookup_join
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.streaming.feeds import run_incremental_job
from pigeonhole.streaming.job import StreamJob

# Session gap: a burst ends when its top stack frame is not reported for longer than this.
BURST_GAP_MICROS = 6 * 3600 * 10**6

_DAILY_GROUP_KEY = ("sent_date", "subsystem_name")


def _deduplicate_inflow_events(updates: DataFrame) -> DataFrame:
    """Emit one event per distinct snapshot and per distinct ticket for each day and subsystem.

    This turns distinct counts into sums, so no state entry holds a growing set for a hot subsystem.
    """
    has_trace = (F.size(stack_frames(F.col("description"))) > 0).alias("has_trace")
    subsystem = filled("subsystem.name").alias("subsystem_name")
    snapshots = updates.select(
        sent_date(), subsystem, *TICKET_KEY, "update_id", has_trace
    )
    events = snapshots.selectExpr(
        *_DAILY_GROUP_KEY,
        """stack(2,
               'snapshot', '', update_id, has_trace,
               'ticket', project, issue_number, false
           ) AS (kind, project, id, has_trace)""",
    )
    return events.dropDuplicates([*_DAILY_GROUP_KEY, "kind", "project", "id"])


def _aggregate_daily_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_DAILY_GROUP_KEY).agg(
        F.count_if(F.col("kind") == "snapshot").alias("snapshot_count"),
        F.count_if(F.col("kind") == "ticket").alias("ticket_count"),
        F.count_if("has_trace").alias("trace_count"),
    )


SUBSYSTEM_INFLOW = StreamJob(
    name="subsystem_inflow",
    source="issue_updates",
    on_stream=_deduplicate_inflow_events,
    on_batch=_aggregate_daily_counts,
    merge=lambda counts: sum_by_group(counts, *_DAILY_GROUP_KEY),
)


def stream_subsystem_inflow(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Incrementally count snapshots, tickets and stack traces per subsystem and UTC day.

    Late messages are counted on the day they were sent, and duplicates are counted once.
    """
    return run_incremental_job(spark, SUBSYSTEM_INFLOW, data_dir, workspace, source)


def _extract_crash_reports(updates: DataFrame) -> DataFrame:
    top_frame = F.explode(F.slice(stack_frames(F.col("description")), 1, 1)).alias(
        "top_frame"
    )
    reports = updates.select("update_id", *TICKET_KEY, "sent_at", top_frame)
    return reports.dropDuplicates(["update_id"]).selectExpr(
        "top_frame",
        f"unix_micros(sent_at) - pmod(unix_micros(sent_at), {BURST_GAP_MICROS}) AS slot",
        *TICKET_KEY,
        "sent_at AS first_sent_at",
        "sent_at AS last_sent_at",
        "1L AS snapshot_count",
    )


def _aggregate_time_spans(reports: DataFrame, *group_cols: str) -> DataFrame:
    return reports.groupBy("top_frame", *group_cols).agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("snapshot_count").alias("snapshot_count"),
        F.count("*").alias("merged_rows"),
    )


def _aggregate_by_slot_and_ticket(reports: DataFrame) -> DataFrame:
    return _aggregate_time_spans(reports, "slot", *TICKET_KEY).drop("merged_rows")


def _sessionize_bursts(reports: DataFrame) -> DataFrame:
    """Sessionize each top frame's time slots and return the sessions with multiple tickets.

    The slot length equals the session gap, so a slot never splits across sessions. The window thus
    processes at most four rows per frame per day, regardless of how many tickets report it.
    """
    frame_window = Window.partitionBy("top_frame").orderBy("slot")
    gap = F.unix_micros("first_sent_at") - F.unix_micros(
        F.lag("last_sent_at").over(frame_window)
    )
    slots = _aggregate_time_spans(reports, "slot").withColumn(
        "starts_session", gap > BURST_GAP_MICROS
    )
    session_id = F.count_if("starts_session").over(frame_window).alias("session")
    sessionized = lookup_join(
        reports, slots.select("top_frame", "slot", session_id), ["top_frame", "slot"]
    )
    sessions = _aggregate_time_spans(
        _aggregate_time_spans(sessionized, "session", *TICKET_KEY), "session"
    )
    bursts = sessions.withColumnRenamed("merged_rows", "ticket_count").filter(
        "ticket_count > 1"
    )
    return bursts.drop("session")


CRASH_BURSTS = StreamJob(
    name="crash_bursts",
    source="issue_updates",
    on_stream=_extract_crash_reports,
    on_batch=_aggregate_by_slot_and_ticket,
    merge=_aggregate_by_slot_and_ticket,
    present=_sessionize_bursts,
)


def stream_crash_bursts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Detect bursts of multiple tickets sharing a top stack frame, with gaps of at most six hours.

    Return one row per burst, including ongoing ones. A late message can merge two bursts.
    """
    return run_incremental_job(spark, CRASH_BURSTS, data_dir, workspace, source)
