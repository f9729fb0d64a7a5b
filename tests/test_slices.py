"""Tests that scoring by model slice matches scoring by block. All test text is synthetic."""

from __future__ import annotations

import random

import pytest

from pigeonhole.operators.blocks import (
    BLOCK_BUDGET_SETTING,
    BLOCK_SIZE_SETTING,
    COMMON_BUDGET_SETTING,
    assign_blocks,
)
from pigeonhole.operators.naive_bayes import fit, fit_for_evaluation
from pigeonhole.operators.scoring import rank_labels
from pigeonhole.operators.variants import ModelFamily, ModelVariant
from tests.comparing import assert_same_rows, collect_rows
from tests.stages import collect_stage_metrics
from tests.test_scaling import THREE_FOLD_VARIANTS, make_word_bags


def _random_texts(count):
    rng = random.Random(0)
    return [
        " ".join(f"w{rng.randrange(200)}" for _ in range(n % 40)) for n in range(count)
    ]


def test_model_rows_are_shuffled_once_regardless_of_block_count(spark, configure):
    configure(BLOCK_SIZE_SETTING, 30)
    configure(COMMON_BUDGET_SETTING, 0)
    bags = make_word_bags(spark, _random_texts(600))
    model = fit_for_evaluation(
        bags, ModelFamily(THREE_FOLD_VARIANTS, scored_apart=True)
    )
    stages = collect_stage_metrics(spark, lambda: rank_labels(bags, model, 3).collect())
    assert sum(stage.rows for stage in stages) < 1.5 * 200 * len(THREE_FOLD_VARIANTS)


@pytest.mark.parametrize("budget", [2**20, 30_000])
def test_slice_scoring_matches_block_scoring(spark, configure, budget):
    unblocked_bags = make_word_bags(spark, _random_texts(200), 5).drop(
        "serial", "block"
    )
    bags = assign_blocks(unblocked_bags.repartition(18))
    custom_variants = [
        ModelVariant(weighted_scoring=True),
        ModelVariant(weighting="none", tests="nullif(id, 3) < 9"),
    ]
    empty_variants = [ModelVariant(trains="false"), ModelVariant(tests="false")]
    family = ModelFamily(
        [THREE_FOLD_VARIANTS[0], *custom_variants, *empty_variants], scored_apart=True
    )
    expected = collect_rows(rank_labels(bags, fit(bags, family), 3))
    configure(BLOCK_BUDGET_SETTING, budget)
    assert_same_rows(rank_labels(bags, fit_for_evaluation(bags, family), 3), expected)
