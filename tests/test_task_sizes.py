"""Tests that tokenization scales task count, rather than task size, with the input size."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pigeonhole.operators import bags, blocks, joins, staging, tickets, validation
from pigeonhole.plans import text
from pigeonhole.sources.tables import read_issues
from tests.building import issue, write_tables


@pytest.fixture
def large_dir(tmp_path, configure):
    """Return a directory of synthetic issues totalling 22 times the per-task size budget."""
    data_dir = write_tables(
        tmp_path, issues=[issue(n, "x", summary=f"w{n}") for n in range(660)]
    )
    configure(
        staging.TEXT_BUDGET_SETTING,
        Path(data_dir, "issues.parquet").stat().st_size // 22 + 1,
    )
    return data_dir


def _count_nonempty_partitions(df):
    return len({row[0] for row in df.select(F.spark_partition_id(), "*").collect()})


def test_token_bag_partition_count_scales_with_input_size(spark, large_dir):
    assert (
        _count_nonempty_partitions(bags.build_token_bags(read_issues(spark, large_dir)))
        == 22
    )


def test_ngram_partition_count_scales_with_input_size(spark, large_dir, capsys):
    text.ngram_counts(spark, large_dir).explain()
    assert "RoundRobinPartitioning(22)" in capsys.readouterr().out


def test_large_project_is_split_across_partitions(spark, large_dir):
    assert (
        _count_nonempty_partitions(
            tickets.range_partition_by_project(read_issues(spark, large_dir))
        )
        == 22
    )


def test_blocks_are_clustered_by_fold(spark, large_dir):
    out_of_fold_bags = validation.build_out_of_fold_bags(read_issues(spark, large_dir))
    num_blocks = out_of_fold_bags.select("block").distinct().count()
    assert (
        out_of_fold_bags.select("block", "fold").distinct().count() <= num_blocks + 10
    )


def test_block_sizing_partition_count_scales_with_input_size(
    spark, large_dir, configure, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return staging.materialize(df)

    blocked_bags = blocks.assign_blocks(
        bags.build_token_bags(read_issues(spark, large_dir))
    )
    configure(joins.BROADCAST_BUDGET_SETTING, 1000)
    monkeypatch.setattr(blocks, "materialize", explain_and_materialize)
    blocks.Blocks(
        blocked_bags,
        spark.range(4).selectExpr("string(id) AS term", f"{2**26}L AS bytes"),
    )
    partition_counts = re.findall(
        r"hashpartitioning\(digest#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts == [str(staging.term_tasks(blocked_bags))] * 2
