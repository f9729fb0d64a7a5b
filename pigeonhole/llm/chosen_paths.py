"""Candidate generation for the chosen-path set similarity join.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node samples a few MinHash functions and, for each one, routes every set to the child for its
minwise token. Similar sets therefore tend to share a path. A node that is small, or whose sets are
too similar for branching to separate them, is compared exhaustively on the sets' sketches.

The DataFrames here have one row per set per node: ``node``, the set's ``serial``, ``n_shingles``
and ``sketch``, and a ``family``. Sets in the same family are already known to be connected, so only
pairs from different families are *unresolved*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.batches import iter_key_groups
from pigeonhole.llm.shingles import find_clusters
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize, materialize_with_size
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_BYTES = 128
_SHINGLES_PER_BLOCK = 2**20
_MAX_DEPTH = 16


class ChosenPathConfig(NamedTuple):
    """Similarity and recall settings for the near-duplicate search.

    Attributes:
        threshold: Minimum Jaccard similarity for a pair to match.
        width: Number of words per shingle.
        recall: Minimum probability of finding a pair exactly at the threshold.
        leaf_size: A node is small if it has no more unresolved pairs per set than one of this size.
            Larger nodes that must be compared exhaustively are split into blocks of this size.
        seed: Seed for the MinHash functions.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.9999
    leaf_size: int = 1024
    seed: int = 0

    @property
    def branches(self) -> int:
        """MinHash functions per node, enough for a matching pair's shared paths to multiply."""
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        """Number of trees needed to use at most half of the false-negative budget."""
        miss_prob = 0.0
        for _ in range(_MAX_DEPTH + 1):
            miss_prob = (1 - self.threshold * (1 - miss_prob)) ** self.branches
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch bytes, using at most half of the false-negative budget."""
        hit, miss = self.threshold, 1 - self.threshold
        probs = (
            math.comb(SKETCH_BYTES, matches)
            * hit**matches
            * miss ** (SKETCH_BYTES - matches)
            for matches in range(SKETCH_BYTES)
        )
        return sum(
            miss_prob <= (1 - self.recall) / 2 for miss_prob in accumulate(probs)
        )


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, SKETCH_BYTES
    )


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1)


def _estimate_similarity(
    nodes: pa.Array, families: pa.Array, sketches: pa.Array
) -> pa.Array:
    """Estimate each set's similarity to the next in its node; null without an unresolved pair."""
    node = nodes.to_numpy()
    family = families.to_numpy()
    sketch = _to_sketch_matrix(sketches)
    order = np.argsort(node, kind="stable")
    left, right = order[:-1], order[1:]
    is_unresolved = (node[left] == node[right]) & (family[left] != family[right])
    left = left[is_unresolved]
    right = right[is_unresolved]
    similarity = np.full(len(node), np.nan)
    similarity[left] = _count_sketch_matches(sketch[left], sketch[right]) / SKETCH_BYTES
    return pa.array(similarity, mask=np.isnan(similarity))


def _required_block_count(
    config: ChosenPathConfig, n_sets: Column, n_shingles: Column
) -> Column:
    """Return the number of blocks needed for any two to fit in one task, including their texts."""
    n_blocks = F.ceil(
        F.greatest(n_sets / config.leaf_size, n_shingles / _SHINGLES_PER_BLOCK)
    )
    return F.least(n_blocks, n_sets)


def _plan_unresolved_nodes(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return the nodes with unresolved pairs, each with a ``branch`` flag and a tiling plan.

    A ``main_family`` that spans more than one block gets its own ``main_blocks``, which are never
    compared with each other. All other sets share the node's ``blocks``.
    """
    similarity = F.arrow_udf(_estimate_similarity, "double")("node", "family", "sketch")
    by_family = members.withColumn("likeness", similarity).groupBy("node", "family")
    family_stats = by_family.agg(
        F.count("*").alias("sets"),
        F.sum("n_shingles").alias("shingles"),
        F.sum("likeness").alias("likeness"),
        F.count("likeness").alias("probes"),
    )
    family_blocks = _required_block_count(
        config, F.col("sets"), F.col("shingles")
    ).alias("blocks")
    large_family = F.when(
        family_blocks > 1, F.struct(family_blocks, "sets", "shingles", "family")
    )
    node_stats = family_stats.groupBy("node").agg(
        F.count("*").alias("families"),
        F.sum("sets").alias("sets"),
        F.sum("shingles").alias("shingles"),
        F.sum(F.col("sets") ** 2).alias("closed_pairs"),
        F.zeroifnull(F.try_divide(F.sum("likeness"), F.sum("probes"))).alias(
            "likeness"
        ),
        F.max(large_family).alias("main"),
    )
    pairs_per_set = F.col("sets") - F.col("closed_pairs") / F.col("sets")
    # Each branch keeps a pair together with probability equal to its similarity.
    pair_retention = config.branches * F.col("likeness")
    other_counts = [
        F.col(name) - F.zeroifnull(f"main.{name}") for name in ("sets", "shingles")
    ]
    return node_stats.filter("families > 1").select(
        "node",
        ((pairs_per_set > config.leaf_size) & (pair_retention < 0.8)).alias("branch"),
        _required_block_count(config, *other_counts).alias("blocks"),
        F.zeroifnull("main.blocks").alias("main_blocks"),
        F.col("main.family").alias("main_family"),
    )


def _expand_child_nodes(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    def child_id(branch: int) -> Column:
        branch_hash = F.xxhash64("node", F.lit(branch))
        token = F.substring(
            "sketch", F.pmod(branch_hash, F.lit(SKETCH_BYTES)).cast("int") + 1, 1
        )
        return F.xxhash64(branch_hash, token)

    return members.withColumn(
        "node", F.explode(F.array(*map(child_id, range(config.branches))))
    )


def build_leaves(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Expand all trees level by level and return the leaf members with their tiling plan."""
    leaves, columns = [], members.columns
    for depth in range(1, _MAX_DEPTH + 1):
        nodes = materialize_with_size(_plan_unresolved_nodes(members, config))
        planned = lookup_join(members, nodes, ["node"])
        if depth == _MAX_DEPTH or not nodes.rows.filter("branch").count():
            break
        leaves.append(planned.filter("NOT branch"))
        members = materialize(
            _expand_child_nodes(planned.filter("branch").select(*columns), config)
        )
    return reduce(DataFrame.unionByName, leaves, planned).drop("branch")


def _block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node", "serial"), F.col(blocks))


def block_pairs(members: DataFrame) -> DataFrame:
    """Assign leaf members to a ``tile`` for each block pair that may contain an unresolved pair."""
    is_main = F.col("family").eqNullSafe(F.col("main_family"))
    block = F.when(is_main, F.col("blocks") + _block_id("main_blocks")).otherwise(
        _block_id("blocks")
    )
    n_paired_blocks = F.col("blocks") + F.when(is_main, 0).otherwise(
        F.col("main_blocks")
    )
    exploded = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    tile = F.xxhash64("node", F.least(block, "other"), F.greatest(block, "other"))
    side = F.signum(block - F.col("other")).cast("int")
    return exploded.withColumns({"tile": tile, "side": side})


def assign_diagonal_tiles(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each member to its own block's ``tile``, so it is compared within that block only."""
    n_blocks = _required_block_count(config, F.count("*"), F.sum("n_shingles")).alias(
        "blocks"
    )
    joined = lookup_join(members, members.groupBy("node").agg(n_blocks), ["node"])
    return joined.withColumns(
        {"tile": F.xxhash64("node", _block_id("blocks")), "side": F.lit(0)}
    )


def _cluster_tile_sketches(
    tile: pa.RecordBatch, threshold: float, min_matches: int
) -> Iterator[np.ndarray]:
    serials = tile["serial"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    families = tile["family"].to_numpy()
    sides = tile["side"].to_numpy()
    sketches = _to_sketch_matrix(tile["sketch"])
    min_sizes = np.floor(sizes * threshold)

    def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
        mask = (sides[others] == -sides[row]) & (families[others] != families[row])
        mask &= (sizes[others] >= min_sizes[row]) & (sizes[row] >= min_sizes[others])
        mask[mask] = (
            _count_sketch_matches(sketches[others[mask]], sketches[row]) >= min_matches
        )
        return mask

    return (
        np.sort(serials[cluster])
        for cluster in find_clusters(len(serials), is_candidate)
    )


def find_candidate_clusters(tiled: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compare the sketches in each tile and return the ``serials`` of each candidate cluster.

    A cluster is no larger than a tile. Clusters found by multiple trees are deduplicated.
    """
    threshold = config.threshold
    min_matches = config.least_agreement

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = iter_key_groups(batches, "tile")
        clusters = (
            c
            for tile in tiles
            for c in _cluster_tile_sketches(tile, threshold, min_matches)
        )
        for chunk in batched(clusters, 1024):
            yield pa.record_batch({"serials": pa.array(chunk, pa.list_(pa.int64()))})

    projected = tiled.select("tile", "side", "serial", "family", "n_shingles", "sketch")
    sorted_by_tile = projected.repartition("tile").sortWithinPartitions("tile")
    return sorted_by_tile.mapInArrow(
        cluster_partition, "serials array<long>"
    ).distinct()
