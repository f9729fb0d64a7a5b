"""Tests for fetching documents when the key table is too large to broadcast."""

from __future__ import annotations

import pytest

from pigeonhole.llm.documents import document_key, fetch_documents, apply_bloom_filter
from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING
from tests.llm.corpus import doc, make_df, edge_case_docs


@pytest.mark.parametrize(("budget", "most_rows"), [(0, 10_000), (4800, 1200)])
def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, configure, budget, most_rows
):
    configure(BROADCAST_BUDGET_SETTING, budget)
    df = spark.range(10_000).toDF("key")
    keys_df = spark.range(0, 10_000, 10).toDF("key")
    filtered_keys = [row.key for row in apply_bloom_filter(df, keys_df).collect()]
    assert set(filtered_keys) >= set(range(0, 10_000, 10))
    assert len(filtered_keys) <= most_rows


@pytest.mark.parametrize("budget", [0, 1000, 10**6])
def test_fetches_each_requested_document_once_for_any_broadcast_budget(
    spark, configure, budget
):
    configure(BROADCAST_BUDGET_SETTING, budget)
    rows = (
        [doc(n, f"text {n}") for n in range(200)]
        + [doc(0, "a hot row")] * 100
        + edge_case_docs()
    )
    docs = make_df(spark, rows)
    key = document_key("text")
    keys_df = (
        docs.filter("coalesce(doc_id, 0) < 50")
        .groupBy(key)
        .count()
        .toDF("key", "repeats")
    )
    fetched = [
        row.document[:4] for row in fetch_documents(keys_df, docs, key).collect()
    ]
    expected = {row for row in rows if (row[0] or 0) < 50}
    assert len(fetched) == len(expected) and set(fetched) == expected
