"""Near-duplicate vector detection using tiled int8 dot products with a strict error bound.

A unit vector ``u`` is stored as ``scale * codes`` plus the norm ``e_u`` of its quantization error.
By the Cauchy-Schwarz inequality, the cosine similarity of ``u`` and ``v`` is at most the dot
product of their quantized forms plus ``e_u + e_v + e_u * e_v``. Blocks of codes are compared in
tiles, one per block pair. Only vectors whose bound reaches the threshold are fetched at full
precision, and only those pairs are recomputed. There are no false negatives, and the number of
tiles is quadratic in the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.duplicate_groups import (
    group_by_fingerprint,
    is_representative,
    with_component_leaders,
)
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CODE_BYTES_PER_BLOCK = 2**22
_ROWS_PER_PRODUCT = 256
_TILES_PER_TASK = 4
# Allows for rounding error in the bound itself, which is partly computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_TILE_KEYS = ("dimensions", "low", "high")


def _quantized_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [
            ("serial", "<i8"),
            ("scale", "<f4"),
            ("error", "<f4"),
            ("codes", "i1", (dimensions,)),
        ]
    )


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def quantize(vectors: np.ndarray, serials: np.ndarray) -> np.ndarray:
    """Normalize and quantize each vector to a record of int8 ``codes``, scale and error."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    records = np.empty(len(unit_vectors), _quantized_dtype(unit_vectors.shape[1]))
    records["serial"] = serials
    records["scale"] = np.abs(unit_vectors).max(axis=1) / 127
    scales = records["scale"].astype(float)[:, None]
    records["codes"] = np.rint(unit_vectors / scales)
    records["error"] = np.linalg.norm(unit_vectors - scales * records["codes"], axis=1)
    return records


def find_candidate_pairs(
    records: np.ndarray, split: int, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield record indices with the later indices whose cosine similarity may reach the threshold.

    Records before ``split`` are paired with the rest. If ``split`` is 0, all pairs are considered.
    """
    # Floats represent these integer products exactly and have faster matrix routines.
    dtype = np.float32 if records["codes"].shape[1] * 127**2 < 2**24 else np.float64
    codes, scales, errors = (
        records[name].astype(dtype) for name in ("codes", "scale", "error")
    )
    end = split or len(records)
    for offset in range(0, end, _ROWS_PER_PRODUCT):
        rows = slice(offset, min(offset + _ROWS_PER_PRODUCT, end))
        start = split or offset
        products = codes[rows] @ codes[start:].T
        products *= scales[start:]
        if not split:
            products[np.tril_indices(len(products))] = -np.inf
        cutoffs = threshold - _ROUNDING_TOLERANCE - errors[rows]
        error_factors = 1 + errors[rows]
        may_match = (
            scales[rows] * products.max(axis=1) + error_factors * errors[start:].max()
            >= cutoffs
        )
        for row in np.flatnonzero(may_match):
            bounds = (
                scales[offset + row] * products[row]
                + error_factors[row] * errors[start:]
            )
            if len(candidates := np.flatnonzero(bounds >= cutoffs[row])):
                yield offset + row, start + candidates


def _quantize_block(block: pa.Table) -> pa.Table:
    records = quantize(_to_scaled_matrix(block["vector"]), block["serial"].to_numpy())
    metadata = block.select(["dimensions", "block", "blocks"]).slice(0, 1)
    return metadata.append_column("records", pa.array([records.tobytes()]))


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the vectors in a tile's one or two blocks that may have a match in that tile."""
    dtype = _quantized_dtype(tile["dimensions"][0].as_py())
    blocks = [
        np.frombuffer(block.as_py(), dtype)
        for block in tile.sort_by("block")["records"]
    ]
    records = np.concatenate(blocks)
    split = len(records) - len(blocks[-1])
    is_candidate = np.zeros(len(records), bool)
    for row, neighbors in find_candidate_pairs(records, split, threshold):
        is_candidate[row] = is_candidate[neighbors] = True
    indices = np.flatnonzero(is_candidate)
    candidates = tile.select(_TILE_KEYS).take(np.zeros_like(indices))
    candidates = candidates.append_column(
        "serial", pa.array(records["serial"][indices])
    )
    return candidates.append_column("before_split", pa.array(indices < split))


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's degree (``links``) and minimum connected serial in the tile."""
    tile = tile.sort_by([("before_split", "descending"), ("serial", "ascending")])
    serials = tile["serial"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_scaled_matrix(tile["vector"])
    split = int(tile["before_split"].to_numpy().sum())
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros_like(serials)
    roots = serials.copy()
    for row, neighbors in find_candidate_pairs(
        quantize(vectors, serials), split, threshold
    ):
        cosines = vectors[neighbors] @ vectors[row] / (norms[neighbors] * norms[row])
        neighbors = neighbors[cosines >= threshold]
        degrees[row] += copies[neighbors].sum()
        degrees[neighbors] += copies[row]
        if (roots[neighbors] != roots[row]).any():
            merged_roots = np.unique(np.append(roots[neighbors], roots[row]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"serial": serials, "links": degrees, "least": roots}).filter(
        degrees > 0
    )


def _build_tiles(groups: DataFrame, block_size: int) -> DataFrame:
    """Pack each quantized block into one row and replicate it for every tile it belongs to.

    Blocks are smaller than ``block_size`` when needed to give every task several tiles.
    """
    vectors = groups.select("serial", "vector", F.size("vector").alias("dimensions"))
    blocks_per_row = F.greatest(
        F.lit(1 / block_size), F.col("dimensions") / _CODE_BYTES_PER_BLOCK
    )
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_blocks = F.lit(math.sqrt(2 * _TILES_PER_TASK * n_partitions))
    n_blocks = F.greatest(
        F.count("*") * blocks_per_row,
        F.least(F.count("*") / _ROWS_PER_PRODUCT, target_blocks),
    )
    block_counts = vectors.groupBy("dimensions").agg(F.ceil(n_blocks).alias("blocks"))
    with_block_ids = lookup_join(vectors, block_counts, ["dimensions"]).withColumn(
        "block", F.pmod(F.xxhash64("serial"), F.col("blocks"))
    )
    blocks = with_block_ids.groupBy("dimensions", "block").applyInArrow(
        _quantize_block, "dimensions int, block long, blocks long, records binary"
    )
    pairs = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return pairs.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _find_tile_edges(groups: DataFrame, threshold: float, block_size: int) -> DataFrame:
    def prefilter(tile: pa.Table) -> pa.Table:
        return _find_tile_candidates(tile, threshold)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, threshold)

    schema = "dimensions int, low long, high long, serial long, before_split boolean"
    candidates = (
        _build_tiles(groups, block_size)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(prefilter, schema)
    )
    joined = candidates.join(
        groups.select("serial", "vector", "copies").hint("merge"), "serial"
    )
    return joined.groupBy(*_TILE_KEYS).applyInArrow(
        verify, "serial long, links long, least long"
    )


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int = 8192
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. A component's id is its minimum ``vec_id``, and rows with that id are
    kept. Vectors of different dimensions are not linked. A vector that is null, empty, zero, or has
    a null or non-finite element has no links.

    Identical vectors are compared once and count as links of each other, as do duplicate rows. A
    row with a null id is linked like any other but never kept. Other columns are not read. Empty
    input produces no rows.
    """
    if not -1 < threshold <= 1:
        raise ValueError(f"The threshold must be in (-1, 1], not {threshold}")
    vector = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    hashes = [F.xxhash64(F.lit(salt), vector).alias(salt) for salt in ("high", "low")]
    fingerprint = F.when(is_valid, F.struct(*hashes)).alias("fingerprint")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), fingerprint
    )
    groups = group_by_fingerprint(
        vectors,
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )

    edges = materialize(_find_tile_edges(groups, threshold, block_size))
    degrees = edges.groupBy("serial").agg(F.sum("links").alias("links"))
    with_degrees = groups.join(degrees.hint("merge"), "serial", "left").selectExpr(
        "serial",
        "fingerprint",
        "least_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    with_leaders = with_component_leaders(
        with_degrees, edges.selectExpr("serial AS a", "least AS b"), "least_id"
    )
    components = with_leaders.select("fingerprint", "n_links", "leader")
    result = lookup_join(
        vectors.drop("vector"), components, ["fingerprint"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
    )
    return result.select("*", is_representative("vec_id"))
