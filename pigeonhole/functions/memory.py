"""Helpers to release Python worker memory after a UDF finishes.

Spark reuses workers across tasks and needs one for each Python operator chained in a task. Their
allocators retain freed memory, so each worker would otherwise stay at its peak memory usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

ArrowMapFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(func: ArrowMapFunc) -> ArrowMapFunc:
    """Wrap a ``mapInArrow`` function to call :func:`release_memory` after its last batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return run
