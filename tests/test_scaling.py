"""Tests that shuffle size and memory use stay proportional to input size, using synthetic text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pigeonhole.functions.tokens import TextField
from pigeonhole.operators.bags import build_token_bags
from pigeonhole.operators.blocks import (
    BLOCK_BUDGET_SETTING,
    BLOCK_SIZE_SETTING,
    assign_blocks,
)
from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING
from pigeonhole.operators.naive_bayes import fit
from pigeonhole.operators.scoring import prepare_scoring_inputs, predict
from pigeonhole.operators.variants import ModelFamily, ModelVariant
from tests.comparing import assert_same_rows, collect_rows

THREE_FOLD_VARIANTS = [
    ModelVariant(trains=f"id % 3 != {k}", tests=f"id % 3 = {k}") for k in range(3)
]


def make_word_bags(spark, texts, label_count=20):
    rows = [
        (row_id, f"l{row_id % label_count}", text) for row_id, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "id int, label string, text string").coalesce(1)
    fields = [TextField("text", stem=False, longest=1)]
    return assign_blocks(build_token_bags(df, "id", "label", fields=fields))


def test_block_with_shared_vocabulary_is_not_split(spark, configure):
    configure(BLOCK_BUDGET_SETTING, 200_000)
    bags = make_word_bags(spark, [" ".join(f"w{n}" for n in range(10))] * 400)
    blocks, model_rows = prepare_scoring_inputs(bags, fit(bags))
    assert blocks.keys.count() == 1
    assert model_rows.filter("term IS NOT NULL").count() == 10


def test_blocks_are_scored_in_separate_partitions(spark, configure):
    configure(BLOCK_SIZE_SETTING, 5)
    bags = make_word_bags(spark, ["a b"] * 20)
    block_partitions = (
        predict(bags, fit(bags))
        .select("block", F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert (
        len({partition_id for _, partition_id in block_partitions})
        == len(block_partitions)
        == 4
    )


def test_splits_of_oversized_block_are_scored_in_separate_partitions(spark, configure):
    configure(BLOCK_BUDGET_SETTING, 50_000)
    bags = make_word_bags(spark, [" ".join(f"w{n}" for n in range(10))] * 400)
    block_partitions = (
        predict(bags, fit(bags))
        .select("block", F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert (
        len({partition_id for _, partition_id in block_partitions})
        == len(block_partitions)
        == 4
    )


@pytest.mark.parametrize("apart", [False, True])
def test_model_rows_for_frequent_terms_are_not_shuffled_to_each_block(
    spark, configure, apart
):
    configure(BLOCK_SIZE_SETTING, 100)
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(2000)}" for _ in range(9)) + " the"
        for _ in range(300)
    ]
    bags = make_word_bags(spark, texts)
    model = fit(
        bags,
        ModelFamily(
            [*THREE_FOLD_VARIANTS, ModelVariant(weighted_scoring=True)],
            scored_apart=apart,
        ),
    )
    expected = collect_rows(predict(bags, model))

    configure(BROADCAST_BUDGET_SETTING, 1000)
    _, model_rows = prepare_scoring_inputs(bags, model)
    assert {
        row.shares is None for row in model_rows.filter("term = 'the'").collect()
    } == {True}
    assert not model_rows.filter("size(shares) > 0").isEmpty()
    assert_same_rows(predict(bags, model), expected)
