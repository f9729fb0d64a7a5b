"""Split a corpus into contiguous shards of nearly equal byte size.

Documents are range-partitioned and sorted, and each partition computes prefix sums of their sizes.
The partition totals convert these to global offsets, which are split at equal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize_as_table
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _partition_prefix_sums(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each row's byte offset and row offset within its partition."""
    bytes_seen = rows_seen = 0
    for batch in sizes:
        batch_sizes = batch.to_numpy()
        offsets = [
            bytes_seen + np.cumsum(batch_sizes) - batch_sizes,
            rows_seen + np.arange(len(batch_sizes)),
        ]
        yield pa.StructArray.from_arrays(offsets, ["bytes", "rows"])
        bytes_seen += int(batch_sizes.sum())
        rows_seen += len(batch_sizes)


def _materialize_sorted_ranges(docs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the documents, then materialize them to fix the partition bounds."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    # The unique id lets duplicate rows spread across several partitions.
    sort_key = F.struct(*order_by, F.xxhash64("text"), F.monotonically_increasing_id())
    keyed = docs.select(
        F.struct("*").alias("document"), size.alias("size"), sort_key.alias("place")
    )
    partitioned = keyed.repartitionByRange("place").sortWithinPartitions("place")
    local_offsets = F.arrow_udf(_partition_prefix_sums, "bytes long, rows long")(
        "size"
    ).alias("before")
    return materialize_as_table(
        partitioned.select(
            "document", "size", local_offsets, F.spark_partition_id().alias("range")
        )
    )


def assign_shards(
    docs: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a consecutive zero-based ``slot`` within the shard.

    The size is the text's UTF-8 byte length plus one for a separator, so 1 for null or empty text.
    Each document goes to the shard containing its midpoint. Shard sizes therefore differ from the
    mean by at most the largest document, and a document larger than that mean can leave a shard
    empty.

    Shards and slots follow ``order_by``, with nulls first and ties broken by a hash of the text.
    Duplicate texts and rows each get their own slot. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    partitioned = _materialize_sorted_ranges(docs, order_by)
    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("range")
    partition_offsets = totals.select(
        "range",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("first_byte"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("first_row"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    doubled_midpoint = "CAST(2 * (first_byte + before.bytes) + size AS DECIMAL(20))"
    assigned = lookup_join(partitioned, partition_offsets, ["range"]).selectExpr(
        "document",
        "size",
        f"CAST({doubled_midpoint} * {num_shards} DIV (2 * all_bytes) AS INT) AS shard",
        "first_row + before.rows AS position",
    )
    shard_offsets = assigned.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    document = (
        F.col("document")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first_position"))
    )
    return (
        lookup_join(assigned, shard_offsets, ["shard"])
        .select(document.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by ``shard``.

    The rows are already sorted, so no shuffle is needed and many tasks can write one large shard.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
