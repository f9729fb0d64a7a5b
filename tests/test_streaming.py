"""Tests for streaming jobs under restarts, failures, and late or duplicate events."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pigeonhole.functions.records import UNLABELLED
from pigeonhole.plans.training import train_subsystem_model
from pigeonhole.sources.tables import table_path
from pigeonhole.streaming.activity import CRASH_BURSTS, SUBSYSTEM_INFLOW
from pigeonhole.streaming.feeds import ChangedSourceError, run_incremental_job
from pigeonhole.streaming.ingest import PAGE_INGEST, stream_page_ingest
from pigeonhole.streaming.job import StreamJob
from pigeonhole.streaming.predictions import stream_accuracy_monitor, stream_triage
from pigeonhole.streaming.term_counts import TERM_COUNTS
from pigeonhole.streaming.tickets import LATEST_STATE, TRIAGE_DELAY
from tests import brute_force
from tests.building import (
    issue,
    issue_xml,
    page_xml,
    person,
    response,
    snapshot,
    make_table,
    stack_trace,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def deliver(spark, workspace):
    """Provide a helper that appends source rows, restarts a job and returns its current result."""

    def append_and_run(job, *rows):
        batch_df = make_table(spark, job.source, list(rows))
        batch_df.write.mode("append").parquet(table_path(workspace, job.source))
        return run_incremental_job(spark, job, workspace, workspace)

    return append_and_run


def test_page_ingest_loads_each_page_once(spark, sample, sample_dir, workspace):
    expected = brute_force.load_valid_issues(sample["issue_pages"])
    for _ in range(2):
        assert stream_page_ingest(spark, sample_dir, workspace).count() == len(expected)
    job_dir = f"{workspace}/{PAGE_INGEST.name}"
    assert_same_rows(PAGE_INGEST.result(spark, job_dir), expected)
    assert (
        PAGE_INGEST.stored(spark, job_dir, "quarantine").filter("page_id < 0").count()
        == 10
    )


def test_appended_files_are_processed_exactly_once(deliver):
    pages = [response(page_id, 1, 0, page_xml(issue_xml())) for page_id in range(6)]
    assert deliver(PAGE_INGEST, *pages[:3]).count() == 3
    assert sorted(
        row.page_id for row in deliver(PAGE_INGEST, *pages[3:]).collect()
    ) == [*range(6)]


def test_stale_snapshot_is_counted_but_does_not_overwrite_state(deliver):
    newer = snapshot(1, 7, 9, "New", updated=2)
    older = snapshot(2, 7, 1, "Old", updated=1, votes=3)
    deliver(LATEST_STATE, newer)
    (row,) = deliver(LATEST_STATE, older, newer).collect()
    assert (row.subsystem_name, row.votes, row.snapshot_count) == ("New", None, 2)


def test_late_event_merges_two_bursts(deliver):
    def crash(number, hour):
        return snapshot(number, number, hour, "A", description=stack_trace("f"))

    bursts = deliver(CRASH_BURSTS, crash(1, 0), crash(2, 1), crash(3, 13), crash(4, 19))
    assert [row.ticket_count for row in bursts.collect()] == [2, 2]
    assert [
        row.ticket_count for row in deliver(CRASH_BURSTS, crash(5, 7)).collect()
    ] == [5]


def test_triage_delay_handles_out_of_order_snapshots(deliver):
    pending_df = deliver(
        TRIAGE_DELAY, snapshot(1, 7, 2, "A"), snapshot(2, 7, 3, UNLABELLED)
    )
    assert pending_df.select("subsystem_name", "delay_seconds").collect() == [
        (None, None)
    ]
    triaged_df = deliver(TRIAGE_DELAY, snapshot(3, 7, 1, UNLABELLED))
    assert triaged_df.select("subsystem_name", "delay_seconds").collect() == [
        ("A", 3600)
    ]


def test_newer_snapshot_retracts_previous_term_counts(deliver):
    def make_update(update_id, label, word):
        return snapshot(
            update_id,
            7,
            0,
            label,
            updated=update_id,
            description=word,
            reporter=person("-"),
        )

    job = replace(TERM_COUNTS, merge_every=2)
    assert deliver(job, make_update(1, "A", "one")).collect() == [("A", "on", 1, 1)]
    assert deliver(job, make_update(3, "B", "two")).collect() == [("B", "two", 1, 1)]
    assert deliver(job, make_update(2, "C", "late")).collect() == [("B", "two", 1, 1)]
    assert deliver(job, make_update(4, UNLABELLED, "two")).collect() == []


def test_update_preserves_term_counts_of_adjacent_tickets(deliver):
    def make_update(update_id, issue_number, label):
        return snapshot(update_id, issue_number, 0, label, reporter=person("ann"))

    deliver(
        TERM_COUNTS,
        make_update(1, 7, "A"),
        make_update(2, 8, "A"),
        make_update(3, 9, "A"),
    )
    counts = deliver(TERM_COUNTS, make_update(4, 8, "B"), make_update(1, 7, "A"))
    assert sorted(counts.collect()) == [("A", "ann", 10, 2), ("B", "ann", 5, 1)]


@pytest.mark.parametrize("is_stored", [False, True])
def test_failed_batch_is_counted_exactly_once_after_restart(
    deliver, monkeypatch, is_stored
):
    original_store_batch = StreamJob.store_batch

    def fail_batch(job, *args):
        if is_stored:
            original_store_batch(job, *args)
        raise InterruptedError

    first = snapshot(1, 7, 0, "A")
    second = snapshot(2, 7, 1, "A")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "store_batch", fail_batch)
        deliver(SUBSYSTEM_INFLOW, first)
    counts = deliver(SUBSYSTEM_INFLOW, first, second)
    assert counts.select("snapshot_count", "ticket_count").collect() == [(2, 1)]


@pytest.mark.parametrize(
    "job", [PAGE_INGEST, LATEST_STATE, TERM_COUNTS], ids=lambda job: job.name
)
def test_empty_source_directory_returns_no_rows(spark, workspace, job):
    Path(table_path(workspace, job.source)).mkdir(parents=True)
    result = run_incremental_job(spark, job, workspace, workspace)
    assert result.columns and result.collect() == []


def test_single_file_source_is_read_once_and_rejected_if_modified(
    spark, tmp_path, workspace
):
    updates = [snapshot(n, n % 2, n, UNLABELLED) for n in range(10)]
    data_dir = write_tables(tmp_path, issue_updates=updates[:4])
    for _ in range(2):
        assert (
            run_incremental_job(spark, TRIAGE_DELAY, data_dir, workspace).count() == 2
        )
    assert TRIAGE_DELAY.stored(spark, f"{workspace}/{TRIAGE_DELAY.name}").count() == 2
    with pytest.raises(ChangedSourceError):
        run_incremental_job(
            spark,
            TRIAGE_DELAY,
            write_tables(tmp_path, issue_updates=updates),
            workspace,
        )


@pytest.mark.parametrize(
    ("stream", "name", "shown", "expected"),
    [
        (
            stream_triage,
            UNLABELLED,
            ["update_id", "predicted"],
            [(1, "Old"), (2, "Old")],
        ),
        (stream_accuracy_monitor, "Old", ["correct", "total"], [(2, 2)] * 7),
    ],
)
def test_restarted_stream_keeps_original_model_and_skips_duplicates(
    spark, tmp_path, workspace, stream, name, shown, expected
):
    first = snapshot(1, 7, 0, name)
    second = snapshot(2, 8, 0, name)
    source_dir = f"{tmp_path}/inbox"
    for training_label, updates in {"Old": [first], "New": [first, second]}.items():
        data_dir = write_tables(tmp_path, issues=[issue(1, training_label)])
        train_subsystem_model(spark, data_dir, workspace)
        make_table(spark, "issue_updates", updates).write.mode("append").parquet(
            source_dir
        )
        result = stream(spark, data_dir, workspace, source=source_dir)
    assert sorted(result.select(shown).collect()) == expected


def test_appended_batches_are_compacted(spark, workspace):
    job = StreamJob("numbers", "issue_updates", merge_every=3)
    for batch_id in range(13):
        job.store_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id, workspace)
    stored_df = job.stored(spark, workspace)
    assert sorted(row.id for row in stored_df.collect()) == [*range(13)]
    assert {file.split("/")[-4] for file in stored_df.inputFiles()} == {"8", "11", "12"}
