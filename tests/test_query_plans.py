"""Tests for query plan properties that affect performance at scale but not the results."""

from __future__ import annotations

import re

import pytest

from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING
from pigeonhole.operators.tickets import find_issue
from pigeonhole.plans import activity, ingest, text, triage
from pigeonhole.sources.tables import read_issue_table, read_issues
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def _scanned_fields(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


def test_token_bags_prune_columns_and_tokenize_once_without_hash_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(text.issue_token_bags(spark, sample_dir))
    fields = _scanned_fields(plan)
    assert fields == {"record_id", "summary", "description", "reporter", "short_name"}
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan


def test_pages_are_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(ingest.xml_issue_comments(spark, sample_dir)).count("ArrowEvalPython")
        == 1
    )


def test_workload_prunes_text_columns(spark, sample_dir, plan_of):
    fields = _scanned_fields(plan_of(activity.assignee_workload(spark, sample_dir)))
    assert "comments" in fields
    assert not fields & {"summary", "description", "text"}


def test_issue_key_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(find_issue(read_issues(spark, sample_dir), "ODD", 7))
    assert "EqualTo(project,ODD), EqualTo(issue_number,7)" in plan


def test_project_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(project,ODD)" in plan_of(
        read_issue_table(spark, sample_dir, None, "ODD")
    )


def test_scoring_broadcasts_required_terms_only_within_budget(
    spark, sample_dir, workspace, configure, plan_of
):
    def collect_rows_and_term_joins():
        suggestions = triage.top_subsystem_suggestions(spark, sample_dir, workspace)
        plan = plan_of(suggestions)
        assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)
        return collect_rows(suggestions), re.findall(
            r"(\w+Join) \[term#.*Inner(?:, (\w+))?", plan
        )

    broadcast_rows, joins = collect_rows_and_term_joins()
    assert joins == [("BroadcastHashJoin", "BuildLeft")]
    configure(BROADCAST_BUDGET_SETTING, 1000)
    sort_merge_rows, joins = collect_rows_and_term_joins()
    assert joins == [("SortMergeJoin", "")]
    assert_same_rows(sort_merge_rows, broadcast_rows)
