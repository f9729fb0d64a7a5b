"""Tests for bags of words that keep separate term counts for each token list."""

from __future__ import annotations

from pyspark.sql import functions as F

from pigeonhole.operators.bags import build_itemized_bags


def test_counts_terms_per_token_list_without_shuffle(spark, capsys):
    token_columns = {
        "left": F.expr("array_repeat('a', int(id % 3))"),
        "right": F.expr("if(id % 2 = 1, array(string(id), 'a'), array())"),
    }
    bags = build_itemized_bags(spark.range(0, 2500, 1, 1), ["id"], token_columns)
    bags.explain()
    assert "Exchange" not in capsys.readouterr().out
    rows = bags.collect()
    assert len(rows) == 2500
    for n, lengths, bag in rows:
        term_counts = [(str(n), (0, n % 2)), ("a", (n % 3, n % 2))]
        assert sorted(bag) == [item for item in term_counts if any(item[1])]
        assert lengths == (n % 3, n % 2 * 2)
