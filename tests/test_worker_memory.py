"""Tests that Python worker memory usage stays close to the input size. All test text is synthetic."""

from __future__ import annotations

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from pigeonhole.operators.block_scores import BlockScorer, best_labels
from pigeonhole.operators.naive_bayes import fit
from pigeonhole.operators.scoring import prepare_scoring_inputs
from pigeonhole.operators.term_sums import compute_partial_sums
from pigeonhole.operators.variants import SINGLE_MODEL_FAMILY, ModelFamily, ModelVariant
from tests.test_scaling import make_word_bags


def test_variants_differing_only_in_smoothing_share_weights(spark):
    bags = make_word_bags(spark, ["a"] * 3)
    family = ModelFamily([ModelVariant(smoothing=alpha) for alpha in (0.1, 1, 10)])
    _, model_df = prepare_scoring_inputs(bags, fit(bags, family))
    assert [len(row.shares) for row in model_df.filter("term = 'a'").collect()] == [3]


def test_scorer_does_not_expand_all_model_rows_at_once():
    num_terms, num_labels = 50_000, 30
    offsets = np.arange(num_terms + 1) * num_labels
    flat_values = {
        "label_keys": np.tile(np.arange(num_labels), num_terms),
        "learned": np.ones(num_terms * num_labels, bool),
        "shares": 1.0 + np.arange(num_terms * num_labels),
    }
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_values.items()
    }
    shared_stats = {
        "variant": 0,
        "issue_count": 1,
        "log_prior": 0.0,
        "unseen_log_likelihood": 0.0,
    }
    label_stats = [
        {"label": f"l{n}", "label_key": n, **shared_stats} for n in range(num_labels)
    ]
    tables = [
        pa.table({"term": np.arange(num_terms), **list_cols}),
        pa.table({"figures": label_stats}),
    ]
    model_rows = pa.concat_tables(tables, promote_options="default")
    entry_type = pa.struct({"term": pa.int64(), "occurrences": pa.int64()})
    bags = pa.table(
        {
            "bag": pa.array([[(num_terms - 1, 1)]], pa.list_(entry_type)),
            "tested_by": [[True]],
        }
    )
    tracemalloc.start()
    try:
        (prediction,) = best_labels(
            BlockScorer(bags, model_rows, SINGLE_MODEL_FAMILY), 1
        ).to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert prediction["predicted"] == "l29"
    assert prediction["score"] == pytest.approx(
        np.log1p(num_terms * num_labels * num_labels)
    )
    assert peak_bytes < 1.5 * model_rows.nbytes


def _resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_worker_releases_memory_after_partial_aggregation(spark, monkeypatch):
    term_counts = spark.createDataFrame([], "term string, uses long")
    monkeypatch.setattr(
        type(term_counts), "mapInArrow", lambda _df, func, _schema: func
    )
    aggregate_batches = compute_partial_sums(term_counts, ["term"])

    def generate_batches(num_rows):
        for start in range(0, num_rows, 10_000):
            values = pa.array(np.arange(start, start + 10_000))
            yield pa.record_batch({"term": values.cast(pa.string()), "uses": values})

    assert sum(map(len, aggregate_batches(generate_batches(10_000)))) == 10_000
    pa.default_memory_pool().release_unused()
    baseline_mb = _resident_megabytes()
    assert sum(map(len, aggregate_batches(generate_batches(1_500_000)))) == 1_500_000
    assert _resident_megabytes() - baseline_mb < 50
