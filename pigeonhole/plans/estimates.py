"""Jobs that estimate token bag statistics in one pass, without shuffling terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.records import fill_null
from pigeonhole.functions.tokens import ISSUE_FIELDS
from pigeonhole.operators.bags import build_token_lists
from pigeonhole.operators.staging import materialize, repartition_small_input
from pigeonhole.sources.tables import read_labelled_issues, read_issues

# 2**15 registers give a standard error of 0.6%.
_HLL_BITS = 15
# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def _explode_term_occurrences(issues: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode tokens into ``term`` and its zero-based ``place``; both are null for an empty bag."""
    occurrence = F.posexplode_outer("tokens").alias("place", "term")
    return build_token_lists(issues, *keep_cols).select(*keep_cols, occurrence)


def _merge_group_id() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS


def _vocabulary_merge_aggregates() -> list[Column]:
    return [
        fill_null(F.sum("issue_count"), 0).alias("issue_count"),
        fill_null(F.sum("occurrences"), 0).alias("occurrences"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per subsystem and overall, to size a model before training.

    Returns one row per label, plus an ``is_total`` row. Only ``distinct_terms`` is approximate.
    """
    # Hash the terms first, because the HLL sketch ignores empty strings.
    term_hash = F.when(F.isnotnull("term"), F.xxhash64("term"))
    partial_sketches = (
        _explode_term_occurrences(read_labelled_issues(spark, data_dir), "label")
        .groupBy("label", _merge_group_id())
        .agg(
            F.count_if(fill_null("place", 0) == 0).alias("issue_count"),
            F.count("term").alias("occurrences"),
            F.hll_sketch_agg(term_hash, _HLL_BITS).alias("sketch"),
        )
    )
    per_label = materialize(
        partial_sketches.groupBy("label").agg(*_vocabulary_merge_aggregates())
    )
    merged = per_label.agg(*_vocabulary_merge_aggregates())
    overall = merged.selectExpr("true AS is_total", "'' AS label", "*")
    combined = overall.unionByName(per_label.withColumn("is_total", F.lit(False)))
    return combined.withColumn("distinct_terms", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the terms with a relative frequency of at least ``1 / one_in``.

    The sketch's error is less than 25% of that threshold. Filtering at 75% of the threshold
    therefore retains every qualifying term and excludes all terms below 50% of it.
    """
    max_items_tracked = 12 * one_in
    sketch = F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
        "sketch"
    )
    partial_sketches = (
        _explode_term_occurrences(read_issues(spark, data_dir))
        .filter(F.isnotnull("term"))
        .groupBy(_merge_group_id())
        .agg(F.count("*").alias("size"), sketch)
    )
    # Group by a constant so that an input without terms yields no rows, not an untyped sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("size").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(F.col("count") >= F.col("total") * (0.75 / one_in))
        .selectExpr(
            "item AS term",
            "count AS estimated_occurrences",
            "total AS total_occurrences",
        )
    )


def approx_bag_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bag length quantiles per subsystem, since bag length scales every term weight.

    Lengths have low cardinality, so an exact histogram is smaller than a sketch.
    """
    length = sum(field.token_count() for field in ISSUE_FIELDS).alias("length")
    lengths = repartition_small_input(read_labelled_issues(spark, data_dir)).select(
        "label", length
    )
    label_window = Window.partitionBy("label")
    window_cols = {
        "issue_count": F.sum("count").over(label_window),
        "up_to_here": F.sum("count").over(label_window.orderBy("length")),
    }
    histogram = lengths.groupBy("label", "length").count().withColumns(window_cols)
    quantiles = [
        F.expr(
            f"min(length) FILTER (WHERE 100 * up_to_here >= {p} * issue_count) AS p{p}"
        )
        for p in (50, 90, 99)
    ]
    max_length = F.max("length").alias("max_length")
    return histogram.groupBy("label", "issue_count").agg(max_length, *quantiles)
