"""Check near-duplicate components against a brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pigeonhole.llm import chosen_paths
from pigeonhole.llm.chosen_paths import ChosenPathConfig
from pigeonhole.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING
from tests.llm.corpus import (
    find_connected_components,
    doc,
    make_df,
    edge_case_docs,
    random_words,
)


def _expected_rows(docs):
    words = [(text or "").encode().lower().split() for _, text, *_ in docs]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)) if w} for w in words
    ]
    components = find_connected_components(
        shingle_sets, lambda a, b: 0 < 3 * (len(a) + len(b)) <= 7 * len(a & b)
    )
    rows = Counter()
    for (doc_id, *_), shingles, component in zip(docs, shingle_sets, components):
        min_id = min(
            (docs[n][0] for n in component if docs[n][0] is not None), default=None
        )
        rows[
            doc_id, len(shingles), min_id, doc_id is not None and doc_id == min_id
        ] += 1
    return rows


def _apply_random_edits(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


def _make_docs(texts):
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [doc(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


def test_matches_brute_force_on_threshold_pairs_chains_and_edge_cases(spark):
    # A pair sharing 75 of 100 shingles meets the threshold; one sharing 74 does not.
    pairs = [
        random_words(n, length) for n in range(300) for length in (104, 79 - n % 2)
    ]
    chain = [
        random_words(-1000, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    case_variants = [["Few", "WORDS"], ["few\twords"], ["É"], ["é"], ["no id"]]
    docs = _make_docs(pairs + chain + case_variants) + edge_case_docs()
    assert Counter(
        group_near_duplicates(make_df(spark, docs)).collect()
    ) == _expected_rows(docs)


def test_oversized_nodes_lose_no_matches_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_BUDGET_SETTING, 0)
    copies = [_apply_random_edits(random_words(1, 150), n, n % 9) for n in range(120)]
    with_shared_prefix = [
        random_words(2, 40) + random_words(100 + n // 2, 60) + random_words(n, n % 2)
        for n in range(240)
    ]
    docs = _make_docs(copies + with_shared_prefix + [random_words(3, 20)] * 150)
    result = group_near_duplicates(make_df(spark, docs), ChosenPathConfig(leaf_size=32))
    assert Counter(result.collect()) == _expected_rows(docs)


def test_large_cluster_is_compared_with_non_members_but_not_itself(spark, monkeypatch):
    block_pairs = chosen_paths.block_pairs
    block_row_counts = []

    def block_pairs_spy(members):
        block_row_counts.append(block_pairs(members).count())
        return block_pairs(members)

    monkeypatch.setattr(chosen_paths, "block_pairs", block_pairs_spy)
    copies = [random_words(1, 80) + random_words(n, 4) for n in range(10, 1510)]
    # The first non-member matches exactly one of the copies; the second matches none.
    non_members = [
        doc(-1, " ".join(copies[7] + random_words(2, 26))),
        doc(-2, " ".join(random_words(1, 120))),
    ]
    config = ChosenPathConfig(leaf_size=64)
    result = group_near_duplicates(
        make_df(spark, _make_docs(copies) + non_members), config
    )
    assert dict(result.groupBy("component_id").count().collect()) == {-1: 1501, -2: 1}
    assert block_row_counts[0] < 1.1 * len(copies) * config.trees * config.branches


def test_deduplication_keeps_one_row_per_component(spark):
    near_duplicates = [
        doc(n, " ".join([*random_words(1, 80), str(n)])) for n in (7, None, 3, 3)
    ]
    docs = make_df(spark, [*edge_case_docs(), *near_duplicates, doc(-2, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        {*edge_case_docs(), near_duplicates[2]}
    )


def test_higher_recall_uses_more_trees_and_a_looser_filter():
    low_recall = ChosenPathConfig(recall=0.9)
    high_recall = ChosenPathConfig()
    assert (low_recall.branches, low_recall.trees, high_recall.trees) == (2, 2, 5)
    assert 96 > low_recall.least_agreement > high_recall.least_agreement


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(make_df(spark, []), ChosenPathConfig(threshold=75))
