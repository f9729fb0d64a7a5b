"""Serialize bags into compressed Arrow batches ("parcels") to reduce shuffle size.

Adjacent bags share most of their terms, and dictionary encoding stores each term once per parcel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from pigeonhole.functions.memory import with_memory_release
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)


def pack_bags(bags: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group each Arrow batch by ``key_cols``, returning each key and its bags as a ``parcel``."""
    key_cols = list(key_cols)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            groups = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "list")]
            )
            for row_indices in groups["_row_list"]:
                group = batch.take(row_indices.values)
                yield group.select(key_cols).slice(0, 1).append_column(
                    "parcel", [_serialize_bags(group)]
                )

    schema = StructType(
        [*bags.select(*key_cols).schema, *StructType.fromDDL("parcel binary")]
    )
    return _split_bag_column(bags).mapInArrow(with_memory_release(pack_batches), schema)


def pack_sliced_bags(bags: DataFrame, slice_ids: Column, slice_count: int) -> DataFrame:
    """Serialize each batch of test bags into a ``parcel`` per ``variant`` and vocabulary ``slice``.

    A variant's parcels with the same ``serial`` contain the same bags in the same order.

    Args:
        bags: Bags with a ``serial`` number and one flag per variant in ``tested_by``.
        slice_ids: Array with the slice index of each term in a bag, from 0 to ``slice_count - 1``.
    """

    def pack_slices(batch: pa.RecordBatch) -> pa.RecordBatch:
        slices = (
            [batch]
            if slice_count == 1
            else (_select_term_slice(batch, i) for i in range(slice_count))
        )
        columns = {
            "serial": pa.repeat(batch["serial"][0], slice_count),
            "slice": np.arange(slice_count, dtype=np.int32),
            "parcel": [_serialize_bags(term_slice) for term_slice in slices],
        }
        return pa.record_batch(columns)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            test_mask = (
                batch["tested_by"]
                .flatten()
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            test_mask = test_mask.reshape(len(batch), -1)
            test_fractions = test_mask.mean(axis=0)
            # Variants that test most of the bags share the full batch, so it is serialized once.
            packed_batch = pack_slices(batch) if test_fractions.max() > 0.5 else None
            for variant in np.flatnonzero(test_fractions):
                rows = (
                    packed_batch
                    if test_fractions[variant] > 0.5
                    else pack_slices(batch.filter(test_mask[:, variant]))
                )
                yield rows.append_column(
                    "variant", np.full(slice_count, variant, np.int32)
                )

    tagged_bags = bags if slice_count == 1 else bags.withColumn("_slices", slice_ids)
    schema = "serial long, slice int, parcel binary, variant int"
    return _split_bag_column(tagged_bags).mapInArrow(
        with_memory_release(pack_batches), schema
    )


def _split_bag_column(bags: DataFrame) -> DataFrame:
    return bags.selectExpr(
        "* EXCEPT (bag)", "bag.term _terms", "bag.occurrences _counts"
    )


def _select_term_slice(bags: pa.RecordBatch, slice_index: int) -> pa.RecordBatch:
    slice_ids = bags["_slices"]
    term_indices = np.flatnonzero(slice_ids.flatten().to_numpy() == slice_index)
    offsets = np.searchsorted(
        term_indices, slice_ids.offsets.to_numpy() - slice_ids.offsets[0].as_py()
    )
    sliced_bags = bags.drop_columns(["_slices", "_terms", "_counts"])
    for name in ("_terms", "_counts"):
        list_array = pa.ListArray.from_arrays(
            offsets, bags[name].flatten().take(term_indices)
        )
        sliced_bags = sliced_bags.append_column(name, list_array)
    return sliced_bags


def to_bytes(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize rows to a zstd-compressed Arrow IPC stream. See :func:`from_bytes`."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def from_bytes(buffer: pa.Buffer) -> pa.Table:
    """Deserialize an Arrow IPC stream written by :func:`to_bytes`."""
    return pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _serialize_bags(bags: pa.RecordBatch) -> bytes:
    terms = bags["_terms"]
    encoded_terms = pa.ListArray.from_arrays(
        terms.offsets, terms.values.dictionary_encode()
    )
    return to_bytes(bags.drop_columns("_terms").append_column("_terms", encoded_terms))


def _deserialize_bags(parcel: pa.Buffer) -> pa.RecordBatch:
    (bags,) = from_bytes(parcel).to_batches()
    terms, counts = bags["_terms"], bags["_counts"]
    fields = [terms.flatten().dictionary_decode(), counts.flatten()]
    items = pa.StructArray.from_arrays(fields, ["term", "occurrences"])
    bag_array = pa.ListArray.from_arrays(
        pc.subtract(terms.offsets, terms.offsets[0]), items
    )
    return bags.drop_columns(["_terms", "_counts"]).append_column("bag", bag_array)


def unpack_bags(parcels: pa.ChunkedArray) -> pa.Table:
    """Deserialize one or more parcels into a table with ``bag`` as its last column."""
    bags = pa.Table.from_batches(
        [_deserialize_bags(parcel.as_buffer()) for parcel in parcels]
    )
    return bags.combine_chunks()
