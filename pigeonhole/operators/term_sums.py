"""Partial aggregation for summing by term and other keys, partitioned by term, in one shuffle.

A plain aggregation shuffles by the full grouping key, so a window partitioned by term would need a
second shuffle. Repartitioning by term up front would cause skew, sending every occurrence of a
common word to one task. Rows are therefore pre-aggregated within each partition first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from pigeonhole.functions.memory import release_memory, with_memory_release
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_BUFFER_BYTES = 24 * 2**20
_MAX_CARRYOVER_BYTES = 18 * 2**20


def _sum_by_key(
    table: pa.Table, key_cols: list[str], value_cols: list[str]
) -> pa.Table:
    sums = table.group_by(key_cols, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return sums.select(
        key_cols + [f"{name}_sum" for name in value_cols]
    ).rename_columns(key_cols + value_cols)


def compute_partial_sums(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute map-side partial sums of all non-key columns, which must be bigint or double.

    Sums are carried across batches while they stay small, so a task emits a frequent key only once.
    """
    key_cols, value_cols = list(key_cols), [
        name for name in df.columns if name not in key_cols
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(_sum_by_key(pa.table(batch), key_cols, value_cols))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= _MAX_BUFFER_BYTES:
                buffer = [_sum_by_key(pa.concat_tables(buffer), key_cols, value_cols)]
                buffer_bytes = buffer[0].nbytes
                release_memory()
                if buffer_bytes > _MAX_CARRYOVER_BYTES:
                    yield from buffer.pop().to_batches()
                    buffer_bytes = 0
        if buffer:
            yield from _sum_by_key(
                pa.concat_tables(buffer), key_cols, value_cols
            ).to_batches()

    return df.mapInArrow(
        with_memory_release(aggregate_batches),
        df.select(*key_cols, *value_cols).schema.toNullable(),
    )
