"""Jobs that report user activity on tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.records import (
    assignee_logins,
    filled,
    non_deleted_comments,
    fill_null,
)
from pigeonhole.operators.groups import with_row_number, with_lag
from pigeonhole.operators.staging import materialize
from pigeonhole.schemas import TICKET_KEY
from pigeonhole.sources.tables import read_issues, read_table


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each assignee's tickets by subsystem and priority.

    ``shared_load`` splits each ticket evenly among its assignees, so it sums to the number of
    assigned tickets. ``own_comments`` counts the assignee's non-deleted comments on those tickets.
    """
    issues = read_issues(spark, data_dir).select(
        filled("subsystem.name").alias("subsystem_name"),
        filled("priority.name").alias("priority_name"),
        assignee_logins().alias("team"),
        non_deleted_comments()["login"].alias("commenters"),
    )
    own_comments = F.size(
        F.filter("commenters", lambda login: login == F.col("assignee"))
    )
    return (
        issues.select("*", F.explode("team").alias("assignee"))
        .withColumn("own_comments", own_comments)
        .groupBy("assignee", "subsystem_name", "priority_name")
        .agg(
            F.count("*").alias("issue_count"),
            F.sum(1 / F.size("team")).alias("shared_load"),
            F.sum("own_comments").alias("own_comments"),
        )
    )


def _is_response(comment: Column) -> Column:
    is_not_reporter = fill_null(comment["login"], "") != filled("reporter.short_name")
    return is_not_reporter & (comment["created"] >= F.col("created"))


def _wait_percentile(percentile: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of ``wait`` in a row-numbered group."""
    return F.expr(
        f"max(if(place + 1 = ({percentile} * answered + 99) DIV 100, wait, NULL))"
    )


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to the first comment by someone other than the reporter, per subsystem.

    The median and 90th percentile are exact, and no subsystem is sorted in a single task.
    Deleted comments and those that predate their ticket are ignored. Times are in milliseconds.
    """
    first_response = F.array_min(
        F.filter(non_deleted_comments(), _is_response)["created"]
    )
    response_times = materialize(
        read_issues(spark, data_dir)
        .filter("created > 0")
        .select(
            "record_id",
            filled("subsystem.name").alias("subsystem_name"),
            (first_response - F.col("created")).alias("wait"),
        )
    )
    answered = response_times.filter(F.isnotnull("wait"))
    ranked = with_row_number(
        answered, "place", ["subsystem_name"], ["wait", "record_id"], size="answered"
    )
    return (
        ranked.unionByName(
            response_times.filter(F.isnull("wait")), allowMissingColumns=True
        )
        .groupBy("subsystem_name")
        .agg(
            F.count("*").alias("issue_count"),
            F.count("wait").alias("answered_count"),
            _wait_percentile(50).alias("median_wait_ms"),
            _wait_percentile(90).alias("p90_wait_ms"),
            F.avg("wait").alias("mean_wait_ms"),
        )
    )


def subsystem_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket reassignments between subsystems in the feed, i.e. manual label corrections.

    A reassignment is a change of subsystem name between consecutive snapshots, ordered by
    ``updated``. ``final_count`` counts only the last reassignment of each ticket.
    """
    snapshots = read_table(spark, data_dir, "issue_updates").select(
        *TICKET_KEY,
        filled("updated").alias("updated"),
        "update_id",
        filled("subsystem.name").alias("to_subsystem"),
    )
    sort_cols = ["updated", "update_id"]
    transitions = with_lag(
        snapshots.distinct(), TICKET_KEY, sort_cols, "to_subsystem", "from_subsystem"
    )
    # Reduce to one row per ticket and subsystem pair, however often the ticket was reassigned.
    transition_counts = (
        transitions.filter("from_subsystem != to_subsystem")
        .groupBy(*TICKET_KEY, "from_subsystem", "to_subsystem")
        .agg(
            F.count("*").alias("moves"), F.max(F.struct(*sort_cols)).alias("last_move")
        )
    )
    is_final = F.col("last_move") == F.max("last_move").over(
        Window.partitionBy(*TICKET_KEY)
    )
    return (
        transition_counts.withColumn("is_final", is_final)
        .groupBy("from_subsystem", "to_subsystem")
        .agg(
            F.sum("moves").alias("move_count"),
            F.count("*").alias("ticket_count"),
            F.count_if("is_final").alias("final_count"),
        )
    )
