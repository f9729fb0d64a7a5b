"""Source mixing to target weights, using pivotal dependent rounding.

A source's target gives each of its documents the same expected number of copies. Rounding these
independently would accumulate error and miss the target. The pivotal method (Deville and Tillé,
1998) instead pairs two fractional values and transfers mass, in words, until one is integral,
choosing the direction at random so that both expectations are preserved. Each node of a reduction
tree repeats this until at most one fractional value remains, then passes it to its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.documents import (
    document_key,
    fetch_documents,
    repeat_rows,
    word_count,
)
from pigeonhole.operators.groups import with_row_number
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)


class MixConfig(NamedTuple):
    """Size and sampling settings for a data mix.

    Attributes:
        share: Word count of the mix, as a multiple of the corpus word count.
        max_copies: Maximum number of copies of a source or document.
        seed: Random seed. The same seed and documents give the same mix under any partitioning.
        fan_in: Mean number of fractional values rounded by each tree node.
    """

    share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 4096


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("place") % len(weights)).cast("int")
    )
    indexed_sources = with_row_number(sources, "place", order=["unnamed", "source"])
    return indexed_sources.select("source", weight.alias("weight"))


def _allocate_word_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing excess until no source is over its cap."""
    max_words = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (config.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def pivotal_round(
    mass: np.ndarray, size: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one mass to 0 or its size, preserving the sum and each expectation."""
    mass = mass.copy()
    while len(fractional_indices := np.flatnonzero((mass > 0) & (mass < size))) > 1:
        left = fractional_indices[:-1:2]
        right = fractional_indices[1::2]
        pair_mass = mass[left] + mass[right]
        left_max = np.minimum(size[left], pair_mass)
        right_max = np.minimum(size[right], pair_mass)
        left_min = pair_mass - right_max
        increase_left = (
            rng.random(len(left)) * (left_max - left_min) < mass[left] - left_min
        )
        mass[left] = np.where(increase_left, left_max, left_min)
        mass[right] = np.where(increase_left, pair_mass - left_max, right_max)
    return mass


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("draw")
    rng = np.random.default_rng(node["draw"].to_numpy().view(np.uint64))
    mass = pivotal_round(node["mass"].to_numpy(), node["size"].to_numpy(), rng)
    return node.set_column(node.schema.get_field_index("mass"), "mass", [mass])


def _round_by_tree(units: DataFrame, max_units: int, fan_in: int) -> DataFrame:
    """Round ``mass`` by tree reduction until each source has at most one fractional unit."""
    rounded_dfs, units_per_node = [], fan_in
    while True:
        node = F.pmod("draw", F.ceil(F.col("units") / units_per_node))
        with_node = units.withColumn("node", node)
        units = with_node.groupBy("source", "node").applyInArrow(
            _round_node, with_node.schema
        )
        if units_per_node >= max_units:
            return reduce(DataFrame.unionByName, rounded_dfs, units)
        units = materialize(units)
        is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
        rounded_dfs.append(units.filter(~is_fractional))
        units = units.filter(is_fractional)
        units_per_node = units_per_node * fan_in


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix, without shuffling text.

    Each source's last fractional value is rounded to the nearest integer, so its sampled word count
    is within half a document of its ``target``. A null source is treated as its own source.
    Documents without words and sources without a weight get no copies. Rows with the same id,
    source and text (compared null-safely) count as ``repeats`` of one document, and ``copies`` is
    the total across them. Empty input returns no rows.

    Args:
        docs: Rows with ``doc_id``, ``source`` and ``text``. Other columns are not read.
        weights: The ``weight`` of each ``source``.

    Returns:
        One row per distinct document: ``key``, ``doc_id``, ``source``, ``size`` in words,
        ``repeats``, ``source_size``, ``target`` and ``copies``.
    """
    if config.fan_in < 2:
        raise ValueError(
            f"A node must round at least two fractions, not {config.fan_in}"
        )
    # Wrap the join key in a struct to make the joins null-safe.
    source_key = F.struct("source").alias("origin")
    key = document_key("source", "text").alias("key")
    doc_sizes = docs.select(key, source_key, word_count().alias("size"))
    units = materialize(
        doc_sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("repeats"))
    )
    source_totals = units.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.count("*").alias("units"),
    )
    source_weights = weights.groupBy(source_key).agg(F.sum("weight").alias("weight"))
    weighted = source_totals.join(source_weights.hint("merge"), "origin", "left")
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    expected_copies = sampling_rate * F.col("repeats")
    unrounded = lookup_join(
        units, _allocate_word_targets(sources, config), ["origin"]
    ).select(
        *["key", "origin.source", "size", "repeats", "source_size", "target", "units"],
        F.floor(expected_copies).alias("whole_copies"),
        ((expected_copies - F.floor(expected_copies)) * F.col("size")).alias("mass"),
        F.xxhash64(F.lit(config.seed), "key").alias("draw"),
    )
    rounded = _round_by_tree(
        unrounded, sources.agg(F.max("units")).first()[0] or 0, config.fan_in
    )
    return rounded.selectExpr(
        *["key", "key.doc_id", "source", "size", "repeats", "source_size", "target"],
        "whole_copies + CAST(2 * mass > size AS INT) AS copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample documents to the copy counts from :func:`plan_mix`, keeping all columns."""
    sampled_keys = (
        plan_mix(docs, weights, config)
        .filter("copies > 0")
        .select("key", "repeats", "copies")
    )
    sampled_docs = fetch_documents(sampled_keys, docs, document_key("source", "text"))
    return repeat_rows(sampled_docs, "copies").select("document.*")
