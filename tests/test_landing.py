"""Tests for writing crawls to the landing zone, including recovery from interrupted writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pigeonhole.plans import ingest
from pigeonhole.sources import landing
from pigeonhole.sources.files import write_files
from pigeonhole.sources.landing import COMPLETE_MARKER, LandingZone
from tests import brute_force
from tests.building import END_OF_CRAWL, issue_xml, page_xml, response, make_table
from tests.comparing import assert_same_rows

PAGE = page_xml(issue_xml(summary="één"), issue_xml(votes="not a number"))

RESPONSES = [
    response(1, 1, 0, None),
    response(2, 1, 0, PAGE, at=1),
    response(3, 1, 1000, PAGE),
    response(4, 1, 2000, END_OF_CRAWL),
    response(5, 1, 3000, PAGE),
    response(6, 2, 0, PAGE),
    response(7, 2, 500, END_OF_CRAWL),
    response(8, 2, 2000, END_OF_CRAWL),
    response(9, 3, 0, PAGE),
    response(10, 3, 0, PAGE[:-3]),
]
EXPECTED_STATUS = [
    (1, "complete", 2000, 2, 4),
    (2, "missing", 1000, 1, 2),
    (3, "malformed", 0, 0, 0),
]
EXPECTED_FILES = {
    "crawl_id=1/0.xml": PAGE,
    "crawl_id=1/1000.xml": PAGE,
    f"crawl_id=1/{COMPLETE_MARKER}": "",
    "crawl_id=2/0.xml": PAGE,
}


@pytest.fixture
def zone(spark, workspace):
    return LandingZone(spark, workspace)


def _land(zone, responses):
    zone.land(make_table(zone.spark, "issue_pages", responses))
    return sorted(zone.crawl_status().collect())


def _read_landed_files(zone, reader=lambda file: file.read_text("utf-8")):
    files = Path(zone.pages_folder).glob("crawl_id=*/*")
    return {f"{file.parent.name}/{file.name}": reader(file) for file in files}


def _get_modification_times(zone):
    return _read_landed_files(zone, lambda file: file.stat().st_mtime_ns)


def test_lands_each_crawl_up_to_first_stop_offset(zone):
    assert _land(zone, RESPONSES) == EXPECTED_STATUS
    assert _read_landed_files(zone) == EXPECTED_FILES
    assert {page.page_id for page in zone.pages(complete_only=True).collect()} == {2, 3}


def test_rerun_resumes_incomplete_crawls_without_rewriting_files(zone):
    _land(zone, RESPONSES)
    initial_mtimes = _get_modification_times(zone)
    new_responses = [
        response(11, 1, 0, page_xml(), at=2),
        response(12, 2, 1000, PAGE, at=2),
    ]
    assert _land(zone, RESPONSES + new_responses) == [
        EXPECTED_STATUS[0],
        (2, "complete", 2000, 2, 4),
        EXPECTED_STATUS[2],
    ]
    assert initial_mtimes.items() < _get_modification_times(zone).items()


def test_partial_write_is_not_readable_and_is_repaired_on_rerun(zone, monkeypatch):
    def fail_after_partial_write(files, output_dir):
        write_files(
            files.selectExpr("name", "left(body, 20) AS body").limit(2), output_dir
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "write_files", fail_after_partial_write)
        _land(zone, RESPONSES)
    assert set(_read_landed_files(zone).values()) == {PAGE[:20]}
    with pytest.raises(FileNotFoundError):
        zone.pages()

    assert _land(zone, RESPONSES) == EXPECTED_STATUS
    assert _read_landed_files(zone) == EXPECTED_FILES


def test_landing_jobs_match_brute_force(spark, sample, sample_dir, workspace):
    files, statuses = [], []
    for crawl_id, status, pages in brute_force.iter_crawls(sample["issue_pages"]):
        issue_counts = [
            len([*brute_force.iter_issue_elements([page])]) for page in pages
        ]
        for page, count in zip(pages, issue_counts):
            page_keys = {
                name: page[name] for name in ("crawl_id", "page_offset", "page_id")
            }
            files.append(
                {
                    **page_keys,
                    "file_name": f"{page['page_offset']}.xml",
                    "issue_count": count,
                }
            )
        crawl_status = {
            "crawl_id": crawl_id,
            "status": status,
            "stop_offset": 1000 * len(pages),
        }
        statuses.append(
            {
                **crawl_status,
                "landed_pages": len(pages),
                "landed_issues": sum(issue_counts),
            }
        )
    assert_same_rows(ingest.land_issue_pages(spark, sample_dir, workspace), files)
    assert_same_rows(ingest.resume_page_landing(spark, sample_dir, workspace), statuses)


def test_archives_superseded_pages_when_stop_offset_decreases(zone):
    pages = [response(page_id, 1, 1000 * page_id, PAGE) for page_id in range(3)]
    _land(zone, pages)
    end_response = response(3, 1, 1000, END_OF_CRAWL, at=1)
    assert _land(zone, [*pages, end_response]) == [(1, "complete", 1000, 1, 2)]
    assert _read_landed_files(zone) == {
        "crawl_id=1/0.xml": PAGE,
        f"crawl_id=1/{COMPLETE_MARKER}": "",
    }
    superseded_files = Path(zone.folder).glob("ledger/*/superseded/crawl_id=1/*")
    assert {file.name for file in superseded_files} == {"1000.xml", "2000.xml"}


def test_superseded_responses_are_not_parsed(zone, monkeypatch):
    def assert_not_superseded(body):
        return F.isnull(F.assert_true(~F.contains(body, F.lit("old"))))

    monkeypatch.setattr(landing, "is_well_formed", assert_not_superseded)
    responses = [response(1, 1, 0, page_xml("old")), response(2, 1, 0, PAGE)]
    assert _land(zone, responses) == [(1, "missing", 1000, 1, 2)]
