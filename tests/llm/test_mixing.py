"""Tests for source mixing: hand-computed targets and the invariants of pivotal rounding."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pigeonhole.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    pivotal_round,
    plan_mix,
)
from tests.llm.corpus import doc, make_df, edge_case_docs


def test_pivotal_round_preserves_sum_and_expected_values():
    sizes = np.array([1, 7, 3, 20, 2, 5, 4])
    probabilities = np.array([0.5, 0.1, 0.9, 0.3, 1, 0, 0.6])
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [pivotal_round(probabilities * sizes, sizes, rng) for _ in range(4000)]
    )
    assert outcomes.sum(axis=1) == pytest.approx(np.full(4000, probabilities @ sizes))
    assert ((outcomes > 0) & (outcomes < sizes)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) / sizes == pytest.approx(probabilities, abs=0.03)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, [doc(1, "", source=name) for name in ("a", None, "é", "Z", "a")]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "é": 1, None: 5}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 100, None: 250}
    docs = make_df(
        spark, [doc(1, "w " * size, source=source) for source, size in sizes.items()]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), MixConfig(share=1.5))
    # Of the 600-word budget, a is capped at 20 and b at 80. The others split the remaining 500 1:5.
    expected = {"a": 20, "b": 80, "c": 500 / 6, None: 2500 / 6}
    assert dict(plan.select("source", "target").collect()) == pytest.approx(expected)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [doc(n, "w " * (1 + n * 7 % 30), source="aabc"[n % 4]) for n in range(600)]
    docs = make_df(spark, rows + [doc(-1, "a hot row", source="c")] * 300)
    weights = assign_cyclic_weights(docs, (2, 1))
    config = MixConfig(share=0.8, fan_in=8)
    plan = sorted(plan_mix(docs, weights, config).collect())
    assert plan == sorted(
        plan_mix(docs.repartition(5, "text"), weights, config).collect()
    )
    for source in "abc":
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 15
        )
        assert all(
            abs(row.copies - row.repeats * row.target / row.source_size) < 1
            for row in source_rows
        )


def test_mix_upsamples_whole_rows_and_drops_empty_and_unweighted_docs(spark):
    docs = make_df(spark, [*edge_case_docs(), doc(1, "no weight", source="other")])
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs, weights, MixConfig(share=3))
    assert mixed_df.columns == docs.columns
    non_empty_rows = [row for row in edge_case_docs() if (row[1] or "").strip()]
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(non_empty_rows * 2)
