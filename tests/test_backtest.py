"""Tests for expanding-window models, each trained on all earlier periods."""

from __future__ import annotations

from pigeonhole.operators import backtest
from pigeonhole.operators.staging import materialize
from tests.test_scaling import make_word_bags


def test_term_history_is_shuffled_and_materialized_once(spark, monkeypatch, capsys):
    plans = []

    def materialize_spy(df):
        if "term" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(backtest, "materialize", materialize_spy)
    model = backtest.fit_expanding_window(
        make_word_bags(spark, ["a a b", "a c", "a b"]), "id"
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
    term_counts = model.terms.select("id", "term", "ctf_0").collect()
    assert sorted(term_counts) == [(1, "a", 2), (2, "a", 3), (2, "b", 1)]
