"""Collect per-stage shuffle write metrics from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """The rows and bytes that a stage wrote to a shuffle."""

    rows: int
    size: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the shuffle write metrics for each of its stages."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        StageMetrics(stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in stages
    ]
