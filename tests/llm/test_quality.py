"""Tests for quality filtering: hand-computed metrics, rule ordering and short-circuiting."""

from __future__ import annotations

from pigeonhole.llm.quality import (
    DEFAULT_RULES,
    RuleProfile,
    Rule,
    TextMetrics,
    apply_quality_rules,
    order_rules,
    profile_rules,
)
from tests.llm.corpus import doc, make_df, edge_case_docs, random_words

CLEAN_WORDS = random_words(0, 100)
# Each case is built to fail only the rule named by its key.
LOW_QUALITY_CASES = {
    "too_short": CLEAN_WORDS[:49],
    "repeated_phrases": CLEAN_WORDS + CLEAN_WORDS[:40],
    "repeated_lines": [*CLEAN_WORDS, "\nsubscribe-to-the-newsletter" * 8],
    "many_symbols": [*CLEAN_WORDS, "#" * 11],
    "few_letters": [*CLEAN_WORDS, *map(str, range(50))],
    "odd_words": [word * 6 for word in CLEAN_WORDS],
    None: [*CLEAN_WORDS[:48], "\nmenu\nmenu"],
}


def test_text_metrics():
    metrics = TextMetrics("a a a a é#\n \nb\u00a0c <\r\n \nb\u00a0c <\r\nb\u00a0c <")
    assert (metrics.n_words, metrics.word_chars, metrics.n_symbols) == (11, 18, 4)
    assert (metrics.n_dup_lines, metrics.n_repeat_words, metrics.n_letter_words) == (
        1,
        10,
        8,
    )


def test_each_rule_rejects_its_low_quality_case(spark):
    docs = [
        doc(1, " ".join(words), lang=rule) for rule, words in LOW_QUALITY_CASES.items()
    ]
    rows = apply_quality_rules(make_df(spark, docs)).collect()
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (rule, not rule) for rule in LOW_QUALITY_CASES
    ]


def test_cascade_matches_evaluating_all_rules_on_edge_cases(spark):
    rows = apply_quality_rules(
        make_df(spark, edge_case_docs()), measures=["n_words"], sample_size=3
    ).collect()
    assert [row[:4] for row in rows] == edge_case_docs()
    for row in rows:
        assert row.kept != any(
            rule.rejects(TextMetrics(row.text)) for rule in DEFAULT_RULES
        )
        assert row.n_words == len((row.text or "").encode().split())


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, bool) for name in ("slow", "cheap", "overlapping", "idle")]
    outcomes = {
        frozenset({0}): 50,
        frozenset({1, 2}): 30,
        frozenset({1}): 5,
        frozenset(): 15,
    }
    ordered = order_rules(rules, RuleProfile([10, 1, 1, 0.5], outcomes))
    assert [rule.name for rule in ordered] == ["cheap", "slow", "idle", "overlapping"]


def test_expensive_rule_runs_last_and_skips_rejected_rows(spark):
    docs = make_df(spark, [doc(n, "x" * (n % 2)) for n in range(20)])
    rules = [
        Rule("costly", lambda _: sum(range(10**5))),
        Rule("cheap", lambda metrics: metrics.n_words),
    ]
    assert profile_rules(docs, rules).outcomes == {
        frozenset({0}): 10,
        frozenset({0, 1}): 10,
    }
    rows = apply_quality_rules(docs, rules).collect()
    assert [row.rejected_by for row in rows] == ["costly", "cheap"] * 10
