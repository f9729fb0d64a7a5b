"""Tests that frequent terms are not shuffled once per issue, using synthetic text."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest

from pigeonhole.operators import blocks
from pigeonhole.operators.naive_bayes import fit
from pigeonhole.operators.scoring import predict
from pigeonhole.operators.self_training import assign_pseudo_labels
from pigeonhole.operators.term_sums import compute_partial_sums
from pigeonhole.operators.validation import build_out_of_fold_bags
from pigeonhole.plans import projects
from pigeonhole.sources.tables import read_issues
from tests.building import issue, write_tables
from tests.stages import collect_stage_metrics
from tests.test_scaling import make_word_bags

WORDS = [hashlib.sha256(bytes(n)).hexdigest()[:40] for n in range(2000)]
# In ``mixed_dir``, each of the 11 folds has 4 labels that share the same 100 terms.
LABEL_TERMS = 4 * 100
FOLD_TERMS = 11 * LABEL_TERMS


def _make_large_bags(spark):
    rng = random.Random(0)
    return make_word_bags(spark, [" ".join(rng.sample(WORDS, 100)) for _ in range(500)])


def _row_bytes(spark):
    return spark.createDataFrame(
        [(word, 50) for word in WORDS], "term string, bytes long"
    )


def test_block_shuffle_does_not_repeat_term_strings_per_occurrence(spark):
    bags = _make_large_bags(spark)
    bag_blocks = blocks.Blocks(bags, _row_bytes(spark))
    expected = bags.select("id", "bag")
    schema = expected.schema.toNullable()
    actual = bag_blocks.apply(
        lambda table, _: table.select(["id", "bag"]), bag_blocks.keys, schema
    )
    assert (
        sum(stage.size for stage in collect_stage_metrics(spark, actual.collect))
        < 6 * 500 * 100
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


@pytest.fixture
def mixed_dir(tmp_path):
    """Write issues with identical text and interleaved labels and folds."""
    issues = [
        issue(n, f"l{n % 4}", description=" ".join(WORDS[:50])) for n in range(440)
    ]
    return write_tables(tmp_path, issues=issues)


def _max_shuffle_rows(spark, job, input_dir):
    return max(
        stage.rows
        for stage in collect_stage_metrics(
            spark, lambda: job(spark, input_dir).collect()
        )
    )


def test_out_of_fold_bags_are_sorted_and_checkpointed_once(spark, mixed_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    bags = build_out_of_fold_bags(read_issues(spark, mixed_dir))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    sort_keys = bags.select("fold", "label").collect()
    assert len(sort_keys) == 440
    assert sort_keys == sorted(sort_keys)


def test_splitting_blocks_does_not_shuffle_bags(spark, configure):
    bags, split_results = _make_large_bags(spark), []
    configure(blocks.BLOCK_BUDGET_SETTING, 2_000_000)
    stages = collect_stage_metrics(
        spark, lambda: split_results.append(blocks.Blocks(bags, _row_bytes(spark)))
    )
    assert split_results[0].keys.count() == 3
    assert sum(stage.size for stage in stages) < 6 * 500 * 100

    subset_blocks = blocks.Blocks(
        split_results[0].bags.filter("id < 100"), _row_bytes(spark)
    )
    assert subset_blocks.bags.groupBy("block").count().collect() == [(0, 100)]


@pytest.mark.parametrize("distinct", [10, 60_000])
def test_task_emits_one_partial_sum_per_key(spark, distinct):
    term_expr = f"lpad(id % {distinct}, 1000, '0') AS term"
    partial_sums = compute_partial_sums(
        spark.range(0, 60_000, 1, 1).selectExpr(term_expr, "1L AS uses"), ["term"]
    )
    assert partial_sums.groupBy("uses").count().collect() == [
        (60_000 // distinct, distinct)
    ]


def test_self_training_does_not_duplicate_bags_in_shuffle(spark):
    bags = _make_large_bags(spark).drop("label").withColumnRenamed("id", "record_id")
    model = fit(make_word_bags(spark, WORDS[:2]))
    prediction_stages = collect_stage_metrics(
        spark, lambda: predict(bags, model).collect()
    )
    self_training_stages = collect_stage_metrics(
        spark, lambda: assign_pseudo_labels(model, bags, 0.99, 1).collect()
    )
    assert max(stage.size for stage in self_training_stages) < 1.1 * max(
        stage.size for stage in prediction_stages
    )


def test_per_project_triage_aggregates_terms_before_shuffle(spark, mixed_dir):
    assert (
        _max_shuffle_rows(spark, projects.per_project_triage, mixed_dir)
        < 2 * LABEL_TERMS
    )
