"""Check that sketch estimates stay within their error bounds of the exact values."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pigeonhole.plans import estimates
from tests.brute_force import bag, is_labelled, label


@pytest.fixture(scope="module")
def bags_by_label(sample):
    bags = defaultdict(list)
    for record in filter(is_labelled, sample["issues"]):
        bags[label(record)].append(bag(record))
    return bags


def test_vocabulary_size(spark, sample_dir, bags_by_label):
    groups = {(False, name): bags for name, bags in bags_by_label.items()}
    groups[True, ""] = [terms for bags in bags_by_label.values() for terms in bags]
    rows = estimates.approx_vocabulary_size(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        bags = groups[row.is_total, row.label]
        assert (row.issue_count, row.occurrences) == (
            len(bags),
            sum(map(Counter.total, bags)),
        )
        assert row.distinct_terms == pytest.approx(len(set().union(*bags)), rel=0.03)


def test_frequent_terms(spark, sample, sample_dir):
    counts = sum(map(bag, sample["issues"]), Counter())
    threshold = counts.total() / 1000
    rows = estimates.approx_frequent_terms(spark, sample_dir).collect()
    assert (
        {row.term for row in rows}
        >= {term for term in counts if counts[term] >= threshold}
        > {""}
    )
    for row in rows:
        assert counts[row.term] >= threshold / 2
        assert row.estimated_occurrences == pytest.approx(
            counts[row.term], abs=threshold / 2
        )
        assert row.total_occurrences == counts.total()


def test_bag_length_quantiles(spark, sample_dir, bags_by_label):
    def compute_exact_stats(name, bags):
        lengths = sorted(map(Counter.total, bags))
        quantiles = [
            lengths[(percent * len(lengths) - 1) // 100] for percent in (50, 90, 99)
        ]
        return (name, len(lengths), lengths[-1], *quantiles)

    rows = estimates.approx_bag_length_quantiles(spark, sample_dir).collect()
    assert sorted(rows) == sorted(
        compute_exact_stats(name, bags) for name, bags in bags_by_label.items()
    )
