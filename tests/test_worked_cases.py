"""Small synthetic test cases with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from itertools import count

import pytest

from pigeonhole.functions.records import UNLABELLED
from pigeonhole.plans import activity, ingest, out_of_fold, triage
from pigeonhole.sources.workspace import get_dataset
from tests.brute_force import fold
from tests.building import (
    comment,
    at_hour,
    issue,
    issue_xml,
    page_xml,
    person,
    response,
    snapshot,
    write_tables,
)

PLACEHOLDER_PERSON = person("-")


def test_routing_prefers_same_project_and_deduplicates_assignees_per_ticket(
    spark, tmp_path
):
    def make_ticket(number, label, project, word, *logins):
        assignees = [*map(person, logins)]
        return issue(
            number,
            label,
            project=project,
            summary=word,
            assignees=assignees,
            reporter=PLACEHOLDER_PERSON,
        )

    issues = [
        make_ticket(1, "Editor", "P", "caret", "zoe", "zoe", "bob"),
        make_ticket(2, "Editor", "Q", "caret", "zoe", ""),
        make_ticket(3, "Git", "P", "push", None),
        make_ticket(4, UNLABELLED, "P", "caret", "ann"),
        make_ticket(5, UNLABELLED, "R", "caret"),
        make_ticket(6, UNLABELLED, "P", "push"),
    ]
    routed_df = triage.route_to_assignee(spark, write_tables(tmp_path, issues=issues))
    assert sorted(routed_df.collect()) == [
        (4, "Editor", "bob", 1, "project"),
        (5, "Editor", "zoe", 2, "tracker"),
        (6, "Git", None, 0, "none"),
    ]


def test_detects_misfiled_issue_and_stores_per_fold_accuracy(
    spark, tmp_path, workspace
):
    def make_ticket(fold_id, label, login):
        number = next(n for n in count() if fold(issue(n)) == fold_id)
        return issue(fold_id, label, issue_number=number, reporter=person(login))

    issues = [
        make_ticket(0, "A", "ann"),
        make_ticket(1, "A", "ann"),
        make_ticket(2, "B", "bob"),
    ]
    data_dir = write_tables(
        tmp_path,
        issues=[*issues, make_ticket(3, "B", "bob"), make_ticket(4, "B", "ann")],
    )
    # With the last ticket held out, each login has weight 4 for its label (likelihoods 5/6 and 1/6).
    (row,) = out_of_fold.misfiled_issues(spark, data_dir).collect()
    assert (row.record_id, row.label, row.predicted) == (4, "B", "A")
    assert (row.confidence, row.score_gap) == pytest.approx(
        (3125 / 3126, 5 * math.log(5))
    )

    out_of_fold.out_of_fold_predictions(spark, data_dir, workspace)
    accuracy_df = (
        get_dataset(spark, workspace, "out_of_fold_predictions")
        .latest()
        .read("fold_accuracy")
    )
    expected = [(k, 1, 1, 1) for k in range(4)] + [(4, 0, 1, 0)]
    assert sorted(accuracy_df.collect()) == expected + [
        (k, 0, 0, None) for k in range(5, 11)
    ]


def test_first_response_ignores_reporter_deleted_and_pre_creation_comments(
    spark, tmp_path
):
    def make_ticket(number, *comments, created=1000):
        return issue(
            number, "A", created=created, reporter=person("ann"), comments=[*comments]
        )

    ignored = [
        comment("ann", "", 1001),
        comment("bob", "", 1002, True),
        comment("bob", "", 999),
    ]
    issues = [
        make_ticket(1, comment("bob", "", 1500), *ignored, comment("Ann", "", 1010)),
        make_ticket(2, comment(None, "", 1000)),
        make_ticket(3, comment("bob", "", 1030, None)),
        make_ticket(4, comment("bob", "", 1100)),
        make_ticket(5, *ignored),
        make_ticket(6, comment("bob", "", 5), created=0),
    ]
    result = activity.first_response_times(spark, write_tables(tmp_path, issues=issues))
    assert result.collect() == [("A", 5, 4, 10, 100, 35)]


def test_reassignments_are_ordered_by_update_time_and_deduplicated(spark, tmp_path):
    label_history = ["A", "B", "B", "A", "B"]
    updates = [
        snapshot(9 - n, 1, -n, label, updated=n)
        for n, label in enumerate(label_history)
    ]
    updates += [updates[1], snapshot(20, 2, 0, "B", updated=1), snapshot(21, 2, 0, "A")]
    updates += [snapshot(22, 2, 0, None, updated=1)]
    result = activity.subsystem_reassignments(
        spark, write_tables(tmp_path, issue_updates=updates)
    )
    expected = [("A", "B", 3, 2, 1), ("B", "A", 1, 1, 0), ("B", "NoSubsystem", 1, 1, 1)]
    assert sorted(result.collect()) == expected


def _year_start_millis(year):
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000


def test_invalid_crawled_and_fetched_issues_are_quarantined(spark, tmp_path, workspace):
    valid_xml = issue_xml(projectShortName="P", numberInProject=1)
    invalid_xml = issue_xml(projectShortName="P", numberInProject=2, votes="many")
    missing_key_xml = issue_xml(numberInProject=3)
    pages = [
        response(1, 1, 0, page_xml(valid_xml, invalid_xml, missing_key_xml)),
        response(2, 1, 0, "<cut"),
    ]
    request = {"project": "P", "issue_number": 1, "fetched_at": at_hour(0)}
    bodies = [valid_xml, invalid_xml, None, "<error/>"]
    fetches = [
        {"fetch_id": n, "body": body, **request} for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, issue_pages=pages, issue_fetches=fetches)

    def run_and_collect_quarantine(job, dataset_name, *key_cols):
        job(spark, data_dir, workspace)
        quarantine_df = (
            get_dataset(spark, workspace, dataset_name).latest().read("quarantine")
        )
        return sorted(quarantine_df.select(*key_cols, "reason", "bad_value").collect())

    position_cols = ("page_id", "issue_position")
    assert run_and_collect_quarantine(
        ingest.merge_crawled_issues, "crawled_issues", *position_cols
    ) == [
        (1, 2, "votes", "many"),
        (1, 3, "no_ticket_key", None),
        (2, 0, "malformed", None),
    ]
    assert run_and_collect_quarantine(
        ingest.parse_fetched_issues, "fetched_issues", "fetch_id", "status"
    ) == [
        (1, "invalid", "votes", "many"),
        (2, "no_body", None, None),
        (3, "not_an_issue", None, None),
    ]
