"""Tests for reading, validating and writing XML."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from pigeonhole.functions.issue_xml import MAPPED_FIELD_NAMES
from pigeonhole.functions.records import filled_record
from pigeonhole.operators.pages import InvalidPagesError
from pigeonhole.plans import ingest
from pigeonhole.schemas import RECORD_COLUMNS, TICKET_KEY
from pigeonhole.sources.page_folders import read_page_folder, write_page_folder
from pigeonhole.sources.workspace import get_dataset
from tests import brute_force
from tests.building import (
    comment,
    issue,
    issue_xml,
    page_xml,
    person,
    response,
    make_table,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def loaded(sample):
    return brute_force.load_valid_issues(sample["issue_pages"])


@pytest.fixture(scope="module")
def quarantined(sample):
    pages = sample["issue_pages"]
    page_errors = [
        {
            "page_id": page["page_id"],
            "issue_position": 0,
            "reason": "malformed" if page["body"] else "no_body",
            "bad_value": None,
        }
        for page in pages
        if not brute_force.parse_xml_root(page["body"])
    ]
    issue_errors = [
        (location, [*brute_force.iter_validation_errors(element)])
        for location, element in brute_force.iter_issue_elements(pages)
    ]
    return page_errors + [
        location | errors[0] for location, errors in issue_errors if errors
    ]


def _record_location(record):
    location = {name: record[name] for name in ("page_id", "issue_position")}
    return location | {"display_id": brute_force.display_id(record)}


def test_every_issue_is_either_loaded_or_quarantined(
    spark, sample_dir, workspace, loaded, quarantined
):
    assert_same_rows(ingest.load_issue_pages(spark, sample_dir, workspace), loaded)
    latest_version = get_dataset(spark, workspace, "loaded_issues").latest()
    assert_same_rows(latest_version.read("quarantine"), quarantined)


def test_quarantine_reports_first_validation_error(spark, sample_dir, quarantined):
    rows = collect_rows(
        ingest.quarantine_bad_issues(spark, sample_dir).orderBy("issue_position")
    )
    assert_same_rows(rows, quarantined)
    assert [
        (row["reason"], row["bad_value"]) for row in rows if row["page_id"] == -1
    ] == [
        ("numberInProject", "2147483648"),
        ("created", " 5"),
        ("updated", "5\n"),
        ("votes", ""),
        ("comment_created", ""),
        ("comment_deleted", ""),
    ]


def test_values_are_concatenated_untrimmed_and_only_missing_fields_get_defaults(
    spark, sample_dir
):
    row = ingest.parse_fetched_issues(spark, sample_dir).filter("fetch_id = -1").first()
    assert (row.display_id, row.summary, row.votes) == ("ODD-7", " one tw<o>", -1)
    assert (row.subsystem, row.priority) == (("", ""), ("NoPriority", ""))
    assert row.assignees == [("", ""), ("ab", "")]
    assert row.comments == [(("", ""), "raw break, kept\nbreak", 7, True)]


def test_strict_load_fails_without_writing_output(spark, sample_dir, workspace):
    with pytest.raises(InvalidPagesError):
        ingest.load_issue_pages(spark, sample_dir, workspace, strict=True)
    assert not get_dataset(spark, workspace, "loaded_issues").exists()


def test_strict_load_accepts_valid_page_declaring_non_utf8_encoding(spark, tmp_path):
    body = '<?xml version="1.0" encoding="ISO-8859-1"?>' + page_xml(
        issue_xml(summary="né 日本")
    )
    input_dir = write_tables(tmp_path, issue_pages=[response(1, 1, 0, body)])
    assert (
        ingest.load_issue_pages(spark, input_dir, strict=True).first().summary
        == "né 日本"
    )


def test_fetched_issues_match_brute_force(spark, sample, sample_dir):
    def parse_body(body):
        root = brute_force.parse_xml_root(body)
        if root is None:
            return {"status": "malformed" if body else "no_body"}
        if root.tagName != "issue" or any(brute_force.iter_validation_errors(root)):
            return {"status": "invalid" if root.tagName == "issue" else "not_an_issue"}
        record = brute_force.parse_issue(root)
        return {"status": "ok", "display_id": brute_force.display_id(record), **record}

    null_record = dict.fromkeys(["display_id", *RECORD_COLUMNS])
    expected = [
        {"fetch_id": fetch["fetch_id"], **null_record, **parse_body(fetch["body"])}
        for fetch in sample["issue_fetches"]
    ]
    assert_same_rows(ingest.parse_fetched_issues(spark, sample_dir), expected)


def test_merge_keeps_latest_record_per_issue(spark, sample, sample_dir, loaded):
    pages = {page["page_id"]: page for page in sample["issue_pages"]}
    records_by_issue = defaultdict(list)
    for record in loaded:
        if record["project"] != "NoProject" and record["issue_number"] != -1:
            records_by_issue[brute_force.display_id(record)].append(
                pages[record["page_id"]] | record
            )

    def deduplicate(rows):
        sort_columns = ("updated", "fetched_at", "page_id", "issue_position")
        latest = max(rows, key=lambda row: [row[name] for name in sort_columns])
        return {
            **{
                name: latest[name]
                for name in (*TICKET_KEY, "page_id", "updated", "summary")
            },
            "subsystem_name": latest["subsystem"]["name"],
            "copy_count": len(rows),
            "version_count": len({row["updated"] for row in rows}),
            "crawl_count": len({row["crawl_id"] for row in rows}),
        }

    assert_same_rows(
        ingest.merge_crawled_issues(spark, sample_dir),
        map(deduplicate, records_by_issue.values()),
    )


def test_field_statistics_match_brute_force(spark, sample, sample_dir):
    field_stats = defaultdict(Counter)
    for _, element in brute_force.iter_issue_elements(sample["issue_pages"]):
        fields = brute_force.find_children(element, "field")
        for name, occurrences in Counter(
            field.getAttribute("name") for field in fields
        ).items():
            field_stats[name].update(
                field_count=occurrences,
                issue_count=1,
                repeated_count=int(occurrences > 1),
            )
        for field in fields:
            values = brute_force.find_children(field, "value")
            field_stats[field.getAttribute("name")].update(
                multi_value_count=len(values) > 1,
                empty_count=not brute_force.extract_text(values),
            )
    expected = [
        {"field_name": name, **counts, "mapped": name in MAPPED_FIELD_NAMES}
        for name, counts in field_stats.items()
    ]
    assert_same_rows(ingest.xml_field_census(spark, sample_dir), expected)


def test_assignees_match_brute_force(spark, sample_dir, loaded):
    expected = [
        {**_record_location(record), "assignee_position": position, **assignee}
        for record in loaded
        for position, assignee in enumerate(record["assignees"], start=1)
    ]
    assert_same_rows(ingest.xml_issue_assignees(spark, sample_dir), expected)


def test_comments_match_brute_force(spark, sample_dir, loaded):
    expected = [
        {
            **_record_location(record),
            "comment_position": position,
            "author": issue_comment["author"]["short_name"],
            "author_full_name": issue_comment["author"]["full_name"],
            "comment_text": issue_comment["text"],
            "created": issue_comment["created"],
            "deleted": issue_comment["deleted"],
        }
        for record in loaded
        for position, issue_comment in enumerate(record["comments"], start=1)
    ]
    assert_same_rows(ingest.xml_issue_comments(spark, sample_dir), expected)


def test_xml_round_trip_preserves_all_fields(spark, workspace):
    special_chars = " <a> & 'b' \"c\" ]]> %s\t\r\n😀 "
    populated_issue = issue(
        1,
        special_chars,
        project=special_chars,
        summary=special_chars,
        created=2**63 - 1,
        updater=person(special_chars),
        assignees=[person(special_chars), None],
        comments=[comment(special_chars, special_chars, -3, deleted=True), None],
    )
    issues = make_table(
        spark,
        "issues",
        [populated_issue, issue(2, project=None), issue(3, project="..")],
    )
    write_page_folder(issues, workspace)
    expected = issues.withColumns(filled_record()).select(*RECORD_COLUMNS)
    assert_same_rows(
        read_page_folder(spark, workspace).select(*RECORD_COLUMNS),
        collect_rows(expected),
    )


def test_export_splits_each_project_into_pages_of_1000_issues(spark, workspace):
    issues = [issue(n, issue_number=2500 - n) for n in range(2500)] + [
        issue(-1, project="B")
    ]
    write_page_folder(make_table(spark, "issues", issues), workspace)
    pages = {
        str(file.relative_to(workspace)): [
            brute_force.parse_issue(element)["issue_number"]
            for element in brute_force.find_children(
                brute_force.parse_xml_root(file.read_text()), "issue"
            )
        ]
        for file in Path(workspace).rglob("*.xml")
    }
    assert pages == {
        "B/0.xml": [-1],
        "ODD/0.xml": [*range(1, 1001)],
        "ODD/1000.xml": [*range(1001, 2001)],
        "ODD/2000.xml": [*range(2001, 2501)],
    }
