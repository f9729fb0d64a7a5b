"""Block-wise join of bags to a term table.

Neither side fits on one machine, and a plain join on the term would be heavily skewed by common
words. Instead, the bags are split into blocks of bounded size, and each block looks up its distinct
terms once. A join fetches the matching table rows, and a cogroup pairs them with the block.
The table need not be broadcast, and each term is looked up at most once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.functions.memory import release_memory, with_memory_release
from pigeonhole.operators.joins import get_broadcast_budget
from pigeonhole.operators.parcels import pack_bags, unpack_bags
from pigeonhole.operators.staging import (
    materialize,
    materialize_with_metrics,
    release_unused,
    term_tasks,
)
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Larger blocks duplicate fewer term table rows, but need more memory per task.
BLOCK_SIZE_SETTING = "spark.pigeonhole.bagsPerBlock"
DEFAULT_BLOCK_SIZE = 8192
# Byte limit applied separately to a block's bags and to its term table rows.
BLOCK_BUDGET_SETTING = "spark.pigeonhole.blockBytes"
DEFAULT_BLOCK_BUDGET = 128 * 2**20
# Byte limit for broadcasting the table's largest rows instead of shuffling them to every block.
COMMON_BUDGET_SETTING = "spark.pigeonhole.commonRowBytes"
DEFAULT_COMMON_BUDGET = 64 * 2**20


def _get_block_size(bags: DataFrame) -> int:
    return int(bags.sparkSession.conf.get(BLOCK_SIZE_SETTING, str(DEFAULT_BLOCK_SIZE)))


def get_block_budget(bags: DataFrame) -> int:
    """Return the per-task byte limit, applied separately to bags and to term table rows."""
    return int(
        bags.sparkSession.conf.get(BLOCK_BUDGET_SETTING, str(DEFAULT_BLOCK_BUDGET))
    )


def _place(bags: DataFrame) -> Column:
    """Return a bag's zero-based offset within its block."""
    return F.expr(f"serial % {2**33} % {_get_block_size(bags)}")


def _with_block_id(bags: DataFrame) -> DataFrame:
    return bags.withColumn("block", F.col("serial") - _place(bags))


def assign_blocks(bags: DataFrame) -> DataFrame:
    """Materialize bags with a ``serial`` row ID and a ``block`` ID, without a shuffle."""
    return materialize(
        _with_block_id(bags.withColumn("serial", F.monotonically_increasing_id()))
    )


def _bag_bytes(bags: DataFrame) -> Column:
    """Estimate a bag's in-memory size, whether it has one count per term or several."""
    occurrences_type = bags.schema["bag"].dataType.elementType["occurrences"].dataType
    extra_slots = (
        1 + len(occurrences_type) if isinstance(occurrences_type, StructType) else 0
    )
    text_bytes = F.octet_length(
        F.concat_ws("", F.col("bag.term").cast("array<string>"))
    )
    return 32 + text_bytes + F.size("bag").cast("long") * (32 + 8 * extra_slots)


def _tiers(row_bytes: DataFrame) -> list[tuple[int, int]]:
    """Return (max row size, row count) for each of at most 256 size tiers, largest first."""
    tiers = row_bytes.groupBy(F.ceil(4 * F.log2("bytes"))).agg(
        F.max("bytes"), F.count("*")
    )
    return sorted(
        ((max_bytes, count) for _, max_bytes, count in tiers.collect()), reverse=True
    )


def _max_rows_within_budget(tiers: Sequence[tuple[int, int]], budget: int) -> float:
    """Return how many table rows fit the budget in the worst case, taking the largest first."""
    num_rows = 0
    for max_bytes, count in tiers:
        if max_bytes * count > budget:
            return max(num_rows + budget // max_bytes, 1)
        num_rows = num_rows + count
        budget = budget - max_bytes * count
    return math.inf


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the ``term`` lists, deduplicating across consecutive bags of the same block."""
    chunks = (
        batch.filter(pc.equal(batch["block"], block))
        for batch in batches
        for block in batch["block"].unique()
    )
    for _, block_chunks in groupby(chunks, lambda chunk: chunk["block"][0]):
        term_lists = pa.Table.from_batches(block_chunks)
        keys = term_lists.drop_columns("term").take(
            pc.list_parent_indices(term_lists["term"])
        )
        rows = keys.append_column("term", pc.list_flatten(term_lists["term"]))
        yield from rows.group_by(rows.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


class Blocks:
    """Bags grouped into blocks, which are measured and split if they exceed the byte budget.

    After splitting, only a single-bag block can exceed the budget.

    Args:
        bags: Any subset of the rows returned by :func:`assign_blocks`.
        row_bytes: The key of each row that blocks can fetch, and an upper bound on its ``bytes``.
        by: Additional columns to group blocks by. They are also used as join keys for term
            lookups if the term table has them.

    Attributes:
        bags: The bags with their final ``block`` IDs.
        keys: One row per block, with its key columns.
        term_tasks: The number of tasks used for term lookups.
    """

    def __init__(
        self, bags: DataFrame, row_bytes: DataFrame, by: Sequence[str] = ()
    ) -> None:
        self._by = by
        self._key = [*by, "block"]
        self._row_bytes = row_bytes
        budget = get_block_budget(bags)
        # Reset block IDs, since previously scored bags may still carry sub-block IDs.
        bags = _with_block_id(bags)
        self._tiers = _tiers(row_bytes)
        term_load = F.size("bag") / _max_rows_within_budget(self._tiers, budget)
        worst_load = F.greatest(_bag_bytes(bags) / budget, term_load)
        sizes = bags.groupBy(*self._key).agg(
            F.sum(_bag_bytes(bags)).alias("bytes"), F.sum(worst_load).alias("load")
        )
        # A block ID's upper 31 bits hold its source partition, and the rest its row offset there.
        partition_id = F.shiftright("block", 33)
        block_index = F.expr(f"block % {2**33} DIV {_get_block_size(bags)}")
        sizes, metrics = materialize_with_metrics(
            sizes,
            F.sum("bytes"),
            F.max("load"),
            F.max(partition_id),
            F.max(block_index),
        )
        self._wanted_bytes, max_load, max_partition_id, max_block_index = (
            metric or 0 for metric in metrics
        )
        self._home = (block_index * (max_partition_id + 1) + partition_id).cast("int")
        self._partitions = (max_block_index + 1) * (max_partition_id + 1)
        self.term_tasks = term_tasks(bags)
        self._is_small = self._wanted_bytes <= get_broadcast_budget(bags)
        self.bags = self._cut_to_fit(bags, budget) if max_load > 1 else bags
        self.keys = sizes.select(*self._key)
        self._homes = None
        if self.bags is not bags:
            self.keys = materialize(self.bags.select(*self._key).distinct())
            # The unpartitioned window only sees one narrow row per downstream task.
            target_partition = F.row_number().over(Window.orderBy("block")) - 1
            assignments = (
                self.keys.select("block")
                .distinct()
                .withColumn("home", target_partition)
            )
            self._homes, (self._partitions,) = materialize_with_metrics(
                assignments, F.count("*")
            )
        if self._wanted_bytes > budget:
            release_unused(bags.sparkSession)

    def common_above(self, size_factor: float = 1) -> int | None:
        """Return the ``bytes`` threshold above which to broadcast rows, or None if none qualify.

        The largest rows belong to common terms, which nearly every block looks up.

        Args:
            size_factor: A row's size in the broadcast, as a multiple of its ``bytes``.
        """
        budget = self.bags.sparkSession.conf.get(
            COMMON_BUDGET_SETTING, str(DEFAULT_COMMON_BUDGET)
        )
        remaining = (
            0
            if self._is_small
            else min(int(budget), self._wanted_bytes / 16) / size_factor
        )
        for index, (max_bytes, count) in enumerate(self._tiers):
            remaining -= max_bytes * count
            if remaining < 0:
                return max_bytes if index else None
        return 0 if self._tiers else None

    def _wanted(self, bags: DataFrame) -> DataFrame:
        """Return each block's terms, with duplicates only if its bags are not contiguous."""
        schema = bags.selectExpr(*self._key, "explode_outer(bag.term) AS term").schema
        term_lists = bags.select(*self._key, "bag.term")
        return term_lists.mapInArrow(
            with_memory_release(_distinct_terms), schema.toNullable()
        )

    def _term_key(self, terms: DataFrame) -> list[str]:
        return [name for name in (*self._by, "term") if name in terms.columns]

    def _overloaded(
        self, bags: DataFrame, budget: int, is_splittable: Column
    ) -> DataFrame:
        """Return blocks whose bags or rows exceed the budget, with a split count in ``_pieces``."""
        # Hash collisions are safe here: they can only overestimate a block's size.
        digest = F.xxhash64(*self._term_key(self._row_bytes)).alias("digest")
        sizes = self._row_bytes.select(digest, F.col("bytes").alias("fetched"))
        term_sizes = self._joined(
            self._wanted(bags).select(*self._key, digest), sizes, ["digest"]
        )
        bag_sizes = bags.withColumn("held", _bag_bytes(bags))
        load = F.greatest(F.sum("held"), F.sum("fetched")) / budget
        # Add headroom: sub-blocks share terms, so together they fetch more than the original block.
        num_splits = F.when((load > 1) & is_splittable, F.ceil(1.25 * load)).alias(
            "_pieces"
        )
        combined = bag_sizes.unionByName(term_sizes, allowMissingColumns=True)
        return materialize(
            combined.groupBy(*self._key).agg(num_splits).filter("_pieces IS NOT NULL")
        )

    def _cut_to_fit(self, bags: DataFrame, budget: int) -> DataFrame:
        """Split only blocks that actually exceed the budget, as each split duplicates common rows.

        A bag's sub-block is derived from its ``serial``, so no bag is shuffled or rematerialized.
        """
        oversized = self._overloaded(bags, budget, F.count("held") > 1)
        if oversized.isEmpty():
            return bags
        bags = bags.withColumns({"_place": _place(bags), "_stride": F.lit(1)})
        while not oversized.isEmpty():
            num_splits = F.coalesce("_pieces", F.lit(1))
            updates = {
                "block": F.col("block")
                + F.col("_place") % num_splits * F.col("_stride"),
                "_place": F.floor(F.col("_place") / num_splits),
                "_stride": F.col("_stride") * num_splits,
            }
            with_splits = bags.join(F.broadcast(oversized), self._key, "left")
            bags = with_splits.withColumns(updates).select(*bags.columns)
            sorted_bags = bags.sortWithinPartitions("block")
            oversized = self._overloaded(
                sorted_bags, budget, F.max("_place") > F.min("_place")
            )
        return sorted_bags.drop("_place", "_stride")

    def look_up(self, terms: DataFrame) -> DataFrame:
        """Look up each block's terms in a table with one row per ``term``."""
        return self._joined(self._wanted(self.bags), terms, self._term_key(terms))

    def _joined(
        self, lookups: DataFrame, terms: DataFrame, key: list[str]
    ) -> DataFrame:
        """Deduplicate ``lookups`` and join them to ``terms``, scaling parallelism to the input."""
        lookups = lookups.repartition(self.term_tasks, *key).distinct()
        # Broadcast the lookups of a small ticket batch, so the table is scanned without a shuffle.
        if self._is_small:
            return F.broadcast(lookups).join(terms, key)
        return lookups.hint("merge").join(terms.repartition(self.term_tasks, *key), key)

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        rows: DataFrame,
        schema: StructType | str,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Cogroup the bags and ``rows`` by block key, and apply ``func`` to each block.

        ``enrich`` can add broadcast data to the rows after they are shuffled to their block.
        """

        def process_block(packed_bags: pa.Table, block_rows: pa.Table) -> pa.Table:
            result = func(unpack_bags(packed_bags["parcel"]), block_rows)
            release_memory()
            return result

        # Re-alias the columns so the cogroup can distinguish them from those of the bags.
        aliased = rows.toDF(*rows.columns)
        packed = pack_bags(self.bags, self._key)
        key = ["home", "block", *self._by]
        grouped = enrich(self._at_home(aliased)).groupBy(*key)
        return (
            self._at_home(packed)
            .groupBy(*key)
            .cogroup(grouped)
            .applyInArrow(process_block, schema)
        )

    def _at_home(self, df: DataFrame) -> DataFrame:
        """Repartition rows so that each block or sub-block gets its own partition.

        Blocks are few and large, so hash partitioning would overload some tasks and idle others.
        A task sorts its entire input, so sub-blocks only stay within budget in separate tasks.
        """
        if self._homes is None:
            assigned = df.withColumn("home", self._home)
        else:
            assigned = df.join(
                F.broadcast(self._homes.toDF("block", "home")), "block", "left"
            )
        return assigned.repartitionById(self._partitions, "home")
