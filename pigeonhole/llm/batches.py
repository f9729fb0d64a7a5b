"""Helpers for processing Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)


def iter_bounded_slices(
    texts: pa.Array, most_bytes: int = 2**20, most_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of a column bounded by byte size and row count. An oversized text gets its own slice."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(byte_lengths, dtype=np.int64)])
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of consecutive rows with the same integer key, even across batch boundaries.

    With many small groups, this is much cheaper than one JVM-to-Python call per group.
    """
    group_batches, current_key = [], None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, stop in pairwise(
            [0, *boundaries.tolist(), len(keys)] if len(keys) else []
        ):
            if group_batches and keys[start] != current_key:
                yield _joined(group_batches)
                group_batches = []
            current_key = keys[start]
            group_batches.append(batch.slice(start, stop - start))
    if group_batches:
        yield _joined(group_batches)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with everything it references, so the caller must ensure its size is bounded.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            # Workers are reused across jobs, so release memory left over from the previous job.
            gc.collect()
            pa.default_memory_pool().release_unused()
            state["tool"] = pickle.loads(state["build"])()
        return state["tool"]

    return get_or_create


def _append_chunk(column: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    """Append a chunk without copying the column, except to merge with a small trailing chunk."""
    chunks = column.chunks
    if chunks and len(chunks[-1]) < 2**16:
        new_chunk = pa.concat_arrays([chunks.pop(), new_chunk])
    return pa.chunked_array([*chunks, new_chunk])


class WordCache:
    """Memoize an expensive per-word function until the cache reaches ``most_bytes``.

    Once the cache is full, uncached words are recomputed on each call, so the limit never affects results.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], most_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.chunked_array([], pa.string())
        self._values = pa.chunked_array([], compute([]).type)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        encoded = words.cast(pa.string()).dictionary_encode()
        pa.default_memory_pool().release_unused()
        distinct_words = encoded.dictionary
        # Build the lookup table from the batch, which is smaller than the cache.
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_values = self._compute(new_words.to_pylist())
        values = pa.concat_arrays(
            [*self._values.filter(match_indices.is_valid()).chunks, new_values]
        )
        if self._words.nbytes + self._values.nbytes < self._most_bytes:
            self._words = _append_chunk(self._words, new_words)
            self._values = _append_chunk(self._values, new_values)
        value_indices = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return values.take(value_indices[encoded.indices.to_numpy()])
