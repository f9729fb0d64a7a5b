"""Tests that skew-aware operators match their standard Spark equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pigeonhole.operators.components import connected_components
from pigeonhole.operators.groups import with_row_number, with_lag
from pigeonhole.operators.joins import BROADCAST_BUDGET_SETTING, lookup_join
from pigeonhole.operators.staging import materialize_with_size
from pigeonhole.plans.crashes import crash_families
from pigeonhole.plans.quality import flag_known_terms
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a third null and a third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 900, 1, 6).selectExpr("id", key_expr)


@pytest.mark.parametrize("budget", [0, 500, 10**6])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join_at_any_budget(
    spark, configure, skewed, budget, how
):
    configure(BROADCAST_BUDGET_SETTING, budget)
    lookup_df = spark.range(600).selectExpr("id AS key", "string(id) AS name")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(lookup_join(skewed, lookup_df, ["key"], how), expected)


def test_lookup_join_keeps_hot_key_spread_across_partitions(spark, configure, skewed):
    configure(BROADCAST_BUDGET_SETTING, 500)
    joined_df = lookup_join(skewed, spark.range(600).toDF("key"), ["key"], "left")
    partition_counts = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] == 50


def test_flag_known_terms_keeps_hot_unknown_term_spread_across_partitions(
    spark, configure
):
    configure(BROADCAST_BUDGET_SETTING, 500)
    bag_expr = (
        "transform(array('bot', string(id)), term -> named_struct('term', term)) AS bag"
    )
    known_terms = spark.range(0, 900, 2).selectExpr("string(id) AS term")
    flagged_df = flag_known_terms(
        spark.range(0, 900, 1, 6).selectExpr(bag_expr), known_terms
    )
    partition_counts = flagged_df.groupBy("term", F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] == 150
    assert dict(flagged_df.groupBy("is_known").count().collect()) == {
        True: 450,
        False: 1350,
    }


def test_materialized_size_includes_nested_strings(spark):
    df = spark.range(10).selectExpr(
        "array(named_struct('text', repeat('é', 1000))) AS nested"
    )
    assert 20_000 < materialize_with_size(df).size_in_bytes < 22_000


def test_range_partitioned_row_number_matches_window_function(configure, skewed):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = skewed.fillna(0)
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "place": F.row_number().over(window.orderBy("id")) - 1,
            "size": F.count("*").over(window),
        }
    )
    result = with_row_number(df, "place", ["key"], ["id"], size="size")
    assert_same_rows(result, collect_rows(expected))
    assert (
        result.filter("key = 0").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_lag_crosses_partitions_but_not_groups(configure, skewed):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = skewed.fillna(0)
    expected = df.withColumn(
        "before", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_lag(df, ["key"], ["id"], "id", "before"), collect_rows(expected)
    )


def test_connected_components_handles_long_chains_in_random_order(spark):
    nodes = random.Random(0).sample(range(200), 200)
    chains = [nodes[:150], nodes[150:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components = connected_components(
        spark.createDataFrame([*edges, (999, 999)], "a int, b int")
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(components.collect()) == sorted(expected.items())


def test_crash_families_match_brute_force(spark, sample, sample_dir):
    families = []
    for record in sample["issues"]:
        if frames := brute_force.extract_frames(record["description"] or ""):
            members, tokens = {record["record_id"]}, set(frames) - {""}
            for family in [family for family in families if family[1] & tokens]:
                families.remove(family)
                members, tokens = members | family[0], tokens | family[1]
            families.append((members, tokens))
    expected = [(member, min(ids), len(ids)) for ids, _ in families for member in ids]
    assert sorted(crash_families(spark, sample_dir).collect()) == sorted(expected)
