"""Tests for table and model storage: reuse, updates and partial writes."""

from __future__ import annotations

import pytest

from pigeonhole.functions.records import label
from pigeonhole.operators.tickets import find_issue, merge_snapshots, build_ticket_table
from pigeonhole.plans import storage, training
from pigeonhole.sources.model_store import load_model, refresh_model, train_model
from pigeonhole.sources.tables import read_issues, read_table
from pigeonhole.sources.workspace import Version, get_dataset
from tests.building import issue, make_table, write_tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def store(spark, workspace):
    return get_dataset(spark, workspace, "things")


def _make_labelled_issues(spark, *labels):
    issues = [
        issue(number, name, summary=f"about {name}")
        for number, name in enumerate(labels)
    ]
    return make_table(spark, "issues", issues).select("*", label())


def test_interrupted_write_is_not_visible_to_readers(spark, store):
    with pytest.raises(InterruptedError), store.new_version() as version:
        version.write(spark.range(1))
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        store.latest()
    assert store.publish_once(spark.range(2)).count() == 2
    assert store.publish_once(spark.range(3)).count() == 2


def test_new_version_does_not_affect_existing_readers(spark, store):
    previous_df = store.publish(spark.range(1))
    store.publish(spark.range(2), notes=spark.range(3))
    latest = store.latest()
    assert (
        previous_df.count(),
        latest.read().count(),
        latest.read("notes").count(),
    ) == (1, 2, 3)


def test_workspace_path_is_not_treated_as_glob(spark, tmp_path):
    store = get_dataset(spark, str(tmp_path / "team[1]"), "things")
    assert store.publish(spark.range(2)).count() == store.latest().read().count() == 2


def test_materialized_issues_are_reused_without_reading_input(
    spark, sample_dir, workspace, tmp_path
):
    first_run = collect_rows(
        storage.materialize_issues_once(spark, sample_dir, workspace)
    )
    empty_dir = write_tables(tmp_path)
    assert_same_rows(
        storage.materialize_issues_once(spark, empty_dir, workspace), first_run
    )


def test_merge_is_independent_of_batch_boundaries(spark, sample_dir, store):
    tickets = store.publish(build_ticket_table(read_issues(spark, sample_dir)))
    updates = read_table(spark, sample_dir, "issue_updates")
    expected = collect_rows(merge_snapshots(tickets, updates))
    for batch_filter in (
        "update_id % 2 != 0",
        "update_id % 3 = 0",
        "update_id % 2 = 0",
    ):
        tickets = store.publish(merge_snapshots(tickets, updates.filter(batch_filter)))
    assert_same_rows(tickets, expected)


def test_upsert_is_idempotent_and_quarantines_records_without_key(
    spark, sample_dir, workspace
):
    first_run = collect_rows(storage.upsert_issue_updates(spark, sample_dir, workspace))
    assert_same_rows(
        storage.upsert_issue_updates(spark, sample_dir, workspace), first_run
    )
    quarantine_df = (
        get_dataset(spark, workspace, "tickets").versions()[0].read("quarantine")
    )
    assert {-1, -2} <= {row.record_id for row in quarantine_df.collect()}


def test_find_issue_returns_latest_record(spark, sample_dir):
    issues = read_issues(spark, sample_dir)
    assert [row.record_id for row in find_issue(issues, "ODD", -10).collect()] == [-10]
    assert find_issue(issues, "odd", -10).isEmpty()


def test_partial_model_write_keeps_previous_model_active(spark, store, monkeypatch):
    train_model(store, _make_labelled_issues(spark, "old"))
    original_write = Version.write

    def fail_on_labels(version, df, name):
        if name == "labels":
            raise InterruptedError
        return original_write(version, df, name)

    monkeypatch.setattr(Version, "write", fail_on_labels)
    with pytest.raises(InterruptedError):
        train_model(store, _make_labelled_issues(spark, "new"))
    model = load_model(store)
    assert [row.label for row in model.labels.collect()] == ["old"]
    assert model.terms.filter("term = 'new'").isEmpty()


def test_refresh_with_unchanged_feed_writes_no_new_version(
    spark, sample_dir, workspace
):
    first_run = collect_rows(
        training.refresh_subsystem_model(spark, sample_dir, workspace)
    )
    model_dataset = get_dataset(spark, workspace, training.MODEL_DATASET)
    versions = model_dataset.versions()
    assert_same_rows(
        training.refresh_subsystem_model(spark, sample_dir, workspace), first_run
    )
    assert model_dataset.versions() == versions


def test_refresh_fully_retrains_if_removed_issue_is_missing_from_history(spark, store):
    train_model(store, _make_labelled_issues(spark, "kept", "lost"))
    current_df = _make_labelled_issues(spark, "kept", "new", "new")
    labels = refresh_model(store, current_df, history=current_df).labels
    assert dict(labels.select("label", "issue_count").collect()) == {
        "kept": 1,
        "new": 2,
    }
