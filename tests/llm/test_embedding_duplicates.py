"""Tests for candidate pairs and connected components against brute-force cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from pigeonhole.llm.embedding_duplicates import (
    group_similar_vectors,
    find_candidate_pairs,
    quantize,
)
from tests.llm.corpus import find_connected_components, make_df

SCHEMA = "vec_id long, embedding array<double>"


def _is_similar(one, other):
    if not one or len(one) != len(other or ()) or None in one + other:
        return False
    norms = math.hypot(*one), math.hypot(*other)
    has_valid_norms = all(0 < norm < math.inf for norm in norms)
    return (
        has_valid_norms and np.divide(one, norms[0]) @ np.divide(other, norms[1]) >= 0.9
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1100])
@pytest.mark.parametrize("split", [0, 270])
def test_candidates_include_all_similar_pairs_with_few_false_positives(
    dimensions, split
):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(400, dimensions)) * rng.random((400, 1))
    vectors = rng.normal(size=dimensions) + noise
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
    is_candidate = np.zeros((400, 400), bool)
    similarities[:, :split] = similarities[split or 400 :] = 0
    for row, candidates in find_candidate_pairs(
        quantize(vectors, np.arange(400)), split, 0.9
    ):
        is_candidate[row, candidates] = True
    assert is_candidate[similarities >= 0.9].all()
    assert similarities[is_candidate].min() > 0.87


@pytest.mark.parametrize("block_size", [25, 8192])
def test_groups_match_brute_force_connected_components(spark, block_size):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(12, 8)).repeat(12, 0) + 0.35 * rng.normal(size=(144, 8))
    ).tolist()
    vectors += [vectors[0]] * 70
    angles = [0, math.acos(0.9 + 1e-9), -math.acos(0.9 - 1e-9)]
    vectors += [[math.cos(angle), math.sin(angle)] for angle in angles]
    vectors += [[1e300, 0.0], [1e-300, 0.0]]
    vectors += [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 0.0]] * 2
    id_edge_cases = [
        (None, vectors[20]),
        (None, None),
        (3, vectors[3]),
        (3, vectors[99]),
    ]
    rows = [*enumerate(vectors), *id_edge_cases]
    expected = Counter()
    for i, component in enumerate(
        find_connected_components([vector for _, vector in rows], _is_similar)
    ):
        degree = sum(_is_similar(rows[i][1], rows[j][1]) for j in component - {i})
        min_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        expected[
            rows[i][0], degree, min_id, min_id is not None and rows[i][0] == min_id
        ] += 1
    result = group_similar_vectors(make_df(spark, rows, SCHEMA), block_size=block_size)
    assert Counter(result.collect()) == expected
