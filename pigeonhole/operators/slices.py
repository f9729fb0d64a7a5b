"""Score bags against a model whose vocabulary is hash-partitioned into slices.

Block-based scoring fetches a term's row once per block, and rows grow with the training data. Here
each task holds one slice of one variant and streams the matching terms of many blocks through it.
Scores are additive over terms, so the partial scores from all slices are then summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.functions.memory import with_memory_release
from pigeonhole.operators.block_scores import BlockScorer, best_labels, rank_labels
from pigeonhole.operators.parcels import (
    from_bytes,
    pack_sliced_bags,
    to_bytes,
    unpack_bags,
)
from pigeonhole.operators.variants import ModelFamily
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Each (bag, slice) pair emits a score per label. Above this many per bag, block lookups shuffle less.
MAX_SLICE_VISITS = 48
# Load on one slice, in bag partitions' worth of terms, above which another replica pays off.
_PARTITIONS_PER_REPLICA = 8

_PARTIAL_SCORES_SCHEMA = "variant int, serial long, slice int, labels array<string>, scores binary, bags binary"


class SliceGrid(NamedTuple):
    """Layout of the scoring tasks: one per combination of variant, slice and replica."""

    variants: int
    slices: int
    copies: int

    @classmethod
    def sized_for(
        cls, bags: DataFrame, num_variants: int, num_slices: int, test_fraction: float
    ) -> SliceGrid:
        """Create a grid with enough replicas for a variant that tests ``test_fraction`` of bags."""
        partitions_per_slice = bags.rdd.getNumPartitions() * test_fraction / num_slices
        return cls(
            num_variants,
            num_slices,
            max(math.ceil(partitions_per_slice / _PARTITIONS_PER_REPLICA), 1),
        )

    def slice_of(self, term_sql: str) -> str:
        """Build SQL that hashes a term to its slice index."""
        return f"int(pmod(xxhash64({term_sql}), {self.slices}))"


def _iter_scorers(
    batches: Iterator[pa.RecordBatch], family: ModelFamily
) -> Iterator[tuple[int, BlockScorer]]:
    """Yield the slice index and a scorer for each parcel. Model rows must precede the parcels."""
    model_batches = []
    for batch in batches:
        num_model_rows = batch["parcel"].null_count
        if num_model_rows or not model_batches:
            model_batches.append(batch.slice(0, num_model_rows).drop_columns("parcel"))
        for row_index in range(num_model_rows, len(batch)):
            variant = batch["variant"][row_index]
            bags = unpack_bags(batch["parcel"].slice(row_index, 1))
            bags = bags.append_column("variant", pa.repeat(variant, len(bags)))
            model_rows = pa.Table.from_batches(model_batches)
            terms = pc.struct_field(pc.list_flatten(bags["bag"]), "term")
            model_rows = model_rows.filter(
                pc.or_(
                    pc.is_in(model_rows["term"], terms), model_rows["term"].is_null()
                )
            )
            yield batch["slice"][row_index].as_py(), BlockScorer(
                bags, model_rows, family
            )


def _compute_partial_scores(scorer: BlockScorer, slice_index: int) -> pa.RecordBatch:
    """Compute a parcel's partial scores for one slice. Only slice 0 includes priors and bags."""
    (variant,) = scorer.variants
    test_mask = scorer.tested(variant)
    is_first_slice = slice_index == 0
    scores = scorer.scores(scorer.evidence(variant), with_priors=is_first_slice)[
        test_mask
    ]
    serialized_bags = (
        to_bytes(scorer.bags.filter(test_mask)) if is_first_slice else None
    )
    columns = {
        "variant": pa.array([variant], pa.int32()),
        "serial": pa.array([scorer.bags["serial"][0].as_py()], pa.int64()),
        "slice": pa.array([slice_index], pa.int32()),
        "labels": pa.array(
            [scorer.labels(variant)["label"].to_pylist()], pa.list_(pa.string())
        ),
        "scores": pa.array([scores.tobytes()], pa.binary()),
        "bags": pa.array([serialized_bags], pa.binary()),
    }
    return pa.record_batch(columns)


def _sum_and_rank_scores(partial_scores: pa.Table, count: int) -> pa.Table:
    partial_scores = partial_scores.sort_by("slice")
    bags = from_bytes(partial_scores["bags"][0].as_buffer())
    labels = partial_scores["labels"][0].values
    scores = sum(
        np.frombuffer(slice_scores.as_py()) for slice_scores in partial_scores["scores"]
    )
    scores = scores.reshape(len(bags), len(labels))
    return pa.concat_tables(
        rank_labels(bags, labels, scores, partial_scores["variant"][0].as_py(), count)
    )


def rank_in_slices(
    bags: DataFrame,
    terms: DataFrame,
    labels: DataFrame,
    family: ModelFamily,
    grid: SliceGrid,
    count: int,
    schema: StructType,
) -> DataFrame:
    """Compute :func:`~pigeonhole.operators.scoring.rank_labels` with slice-based scoring.

    Args:
        bags: Bags with a ``serial`` number and one flag per variant in ``tested_by``.
        terms: One sparse row per ``variant`` and ``term``.
        labels: Label statistics (``figures``) per ``variant`` and label.
    """
    all_slices_sql = f"explode(sequence(0, {grid.slices - 1})) AS slice"
    model_rows = (
        terms.selectExpr("*", f"{grid.slice_of('term')} AS slice")
        .unionByName(labels.selectExpr("*", all_slices_sql), allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {grid.copies - 1})) AS copy")
    )
    slice_ids = F.expr(f"transform(bag.term, term -> {grid.slice_of('term')})")
    parcels = pack_sliced_bags(bags, slice_ids, grid.slices).selectExpr(
        "* EXCEPT (serial)", f"int(shiftright(serial, 33) % {grid.copies}) AS copy"
    )
    partition_id = F.expr(f"(copy * {grid.slices} + slice) * {grid.variants} + variant")
    partitioned = (
        model_rows.unionByName(parcels, allowMissingColumns=True)
        .repartitionById(math.prod(grid), partition_id)
        .sortWithinPartitions(F.isnotnull("parcel"))
    )
    iter_scorers = partial(_iter_scorers, family=family)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, scorer in iter_scorers(batches):
            yield from best_labels(scorer, count).to_batches()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_index, scorer in iter_scorers(batches):
            yield _compute_partial_scores(scorer, slice_index)

    def sum_and_rank(group: pa.Table) -> pa.Table:
        return _sum_and_rank_scores(group, count)

    if grid.slices == 1:
        return partitioned.mapInArrow(with_memory_release(rank_partition), schema)
    partial_scores = partitioned.mapInArrow(
        with_memory_release(score_partition), _PARTIAL_SCORES_SCHEMA
    )
    colocated_scores = partial_scores.repartition(math.prod(grid), "variant", "serial")
    return colocated_scores.groupBy("variant", "serial").applyInArrow(
        sum_and_rank, schema
    )
