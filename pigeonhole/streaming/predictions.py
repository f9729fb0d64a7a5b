"""Streaming inference on ticket snapshots using a saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import (
    display_id,
    filled,
    has_subsystem_id,
    is_labelled,
    sent_date,
)
from pigeonhole.operators.groups import sum_by_group
from pigeonhole.operators.naive_bayes import Model
from pigeonhole.operators.scoring import predict_issues
from pigeonhole.operators.validation import accuracy, count_correct
from pigeonhole.plans.training import get_or_train_baseline_version
from pigeonhole.schemas import MODEL_COLUMNS
from pigeonhole.sources.filesystem import get_or_create_marker
from pigeonhole.sources.model_store import read_model
from pigeonhole.sources.workspace import Version, resolve_workspace_folder
from pigeonhole.streaming.feeds import run_incremental_job
from pigeonhole.streaming.job import StreamJob

_TRIAGE_JOB_NAME = "triage"
_ACCURACY_MONITOR_JOB_NAME = "accuracy_monitor"


def _get_pinned_model(
    spark: SparkSession, data_dir: str, workspace: str, job_name: str
) -> Model:
    """Load the baseline model pinned when the stream first started, ignoring newer versions."""

    def resolve_model_ref() -> str:
        version = get_or_train_baseline_version(spark, data_dir, workspace)
        return ".".join([*version.path.split("/")[-2:], str(version.number)])

    models_dir, model_name, version_number = get_or_create_marker(
        spark, f"{workspace}/{job_name}/model", resolve_model_ref
    ).split(".")
    return read_model(
        Version(spark, int(version_number), f"{workspace}/{models_dir}/{model_name}")
    )


def _deduplicate_updates(updates: DataFrame, extra_column: Column) -> DataFrame:
    return updates.select("update_id", extra_column, *MODEL_COLUMNS).dropDuplicates(
        ["update_id"]
    )


def build_triage_job(model: Model) -> StreamJob:
    """Build a job that appends one prediction per distinct unlabelled snapshot."""
    return StreamJob(
        name=_TRIAGE_JOB_NAME,
        source="issue_updates",
        on_stream=lambda updates: _deduplicate_updates(
            updates.filter(~is_labelled()), display_id()
        ),
        on_batch=lambda snapshots: predict_issues(
            snapshots, model, "update_id", "display_id"
        ),
    )


def stream_triage(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Predict a subsystem for each incoming unlabelled snapshot.

    Exactly one prediction is stored per ``update_id``, even for late or duplicate messages. The
    stream stays pinned to the saved model version it started with.
    """
    workspace = resolve_workspace_folder(spark, workspace)
    job = build_triage_job(
        _get_pinned_model(spark, data_dir, workspace, _TRIAGE_JOB_NAME)
    )
    return run_incremental_job(spark, job, data_dir, workspace, source)


def build_accuracy_monitor_job(model: Model, window_days: int = 7) -> StreamJob:
    """Build a job that computes accuracy over sliding windows starting at each UTC midnight."""

    def select_evaluable_updates(updates: DataFrame) -> DataFrame:
        return _deduplicate_updates(updates.filter(has_subsystem_id()), sent_date())

    def aggregate_by_day(snapshots: DataFrame) -> DataFrame:
        true_label = filled("subsystem.id").alias("truth")
        predictions = predict_issues(snapshots, model, "sent_date", true_label)
        aggregates = [count_correct("truth"), F.count("*").alias("total")]
        return predictions.groupBy("sent_date").agg(*aggregates)

    def aggregate_by_window(daily_counts: DataFrame) -> DataFrame:
        window_starts = F.sequence(
            F.date_sub("sent_date", window_days - 1), "sent_date"
        )
        exploded = daily_counts.select(
            F.explode(window_starts).alias("window_start"), "correct", "total"
        )
        return sum_by_group(exploded, "window_start").select("*", accuracy())

    return StreamJob(
        name=_ACCURACY_MONITOR_JOB_NAME,
        source="issue_updates",
        on_stream=select_evaluable_updates,
        on_batch=aggregate_by_day,
        merge=lambda daily_counts: sum_by_group(daily_counts, "sent_date"),
        present=aggregate_by_window,
    )


def stream_accuracy_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Monitor the saved model's accuracy on incoming labelled snapshots.

    Returns one row per seven-day sliding window over ``sent_at``, starting at each UTC midnight.
    Messages are deduplicated, and a prediction is correct if the predicted name equals the
    snapshot's subsystem ID. The stream stays pinned to the model version it started with, which
    was not trained on the feed.
    """
    workspace = resolve_workspace_folder(spark, workspace)
    job = build_accuracy_monitor_job(
        _get_pinned_model(spark, data_dir, workspace, _ACCURACY_MONITOR_JOB_NAME)
    )
    return run_incremental_job(spark, job, data_dir, workspace, source)
