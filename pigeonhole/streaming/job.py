"""Streaming jobs with exactly-once table writes across restarts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pigeonhole.schemas import TABLE_SCHEMAS
from pigeonhole.session import is_local
from pigeonhole.sources.filesystem import escape_glob
from pigeonhole.sources.workspace import MAIN_TABLE, Dataset

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Transform = Callable[[DataFrame], DataFrame]
# Reads the rows that previous batches wrote to a table, given its name and schema.
HistoryReader = Callable[[str, StructType], DataFrame]
BatchSplitter = Callable[[DataFrame, HistoryReader], Mapping[str, DataFrame]]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _as_main_table(rows: DataFrame, _earlier: HistoryReader) -> dict[str, DataFrame]:
    return {MAIN_TABLE: rows}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any options the session has not set."""
    # Late data is always accepted, so state is never evicted. RocksDB keeps it off the heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Spark never coalesces stateful partitions and would open 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class BatchLog:
    """A log of a job's committed micro-batches, numbered consecutively from 0.

    Compaction is tiered: every ``fan_in``-th batch also includes the batches since the previous
    compaction, every ``fan_in``-th compacted batch does the same one level up, and so on. All rows
    can therefore be read from a few batches, located by ID without a directory listing, and each
    row is rewritten only once per level.
    """

    spark: SparkSession
    folder: str
    fan_in: int

    def batch(self, batch_id: int) -> Dataset:
        """Return the dataset that stores the given batch."""
        return Dataset(self.spark, f"{self.folder}/batches/{batch_id}")

    def __len__(self) -> int:
        bound = 1
        while self.batch(bound - 1).exists():
            bound *= 2
        return bisect_left(
            range(bound), True, bound // 2, key=lambda n: not self.batch(n).exists()
        )

    def first_held_by(self, batch_id: int) -> int:
        """Return the ID of the earliest batch whose rows are included in the given batch."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span

    def read(
        self, start: int, stop: int, table: str, schema: StructType | None
    ) -> DataFrame:
        """Read the rows written to a table by the batches in ``[start, stop)``."""
        paths = []
        while stop > start:
            paths.append(escape_glob(f"{self.batch(stop - 1).latest().path}/{table}"))
            stop = self.first_held_by(stop - 1)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition in which each step is a plain function of a DataFrame.

    Each micro-batch writes only its own changes to a :class:`BatchLog`, keyed by batch ID. Writes
    are idempotent: a committed batch that Spark replays after a failure is skipped. The stored
    rows form a changelog; use :meth:`result` to get the current table.

    Attributes:
        name: Name of the job's folder in a workspace.
        source: Name of the tracker table to stream from.
        on_stream: Transform applied to the stream. Stateful operators belong here.
        on_batch: Transform applied to each micro-batch. Must read the whole batch exactly once.
        tables: Splits a transformed batch into output tables.
        merge: Compacts stored rows of the main table into fewer rows with the same schema.
        merge_others: Compaction functions for the other tables, keyed by table name.
        present: Transforms the merged rows into the job's result.
        merge_every: Number of batches compacted into one. Must be at least 2 and must not change
            for an existing folder.
    """

    name: str
    source: str
    on_stream: Transform = _identity
    on_batch: Transform = _identity
    tables: BatchSplitter = _as_main_table
    merge: Transform = _identity
    merge_others: Mapping[str, Transform] = field(default_factory=dict)
    present: Transform = _identity
    merge_every: int = 64

    def start(
        self, stream_df: DataFrame, folder: str, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the job in ``folder``, forwarding ``trigger`` to the stream writer."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store_batch(batch_df, batch_id, folder)

        writer = (
            self.on_stream(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", f"{folder}/progress")
        with _state_store_defaults(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def store_batch(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        """Atomically commit all tables of a micro-batch, unless it is already committed."""
        log = BatchLog(batch_df.sparkSession, folder, self.merge_every)
        if log.batch(batch_id).exists():
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        tables = self.tables(self.on_batch(batch_df), partial(log.read, 0, batch_id))
        first_batch_id = log.first_held_by(batch_id)
        merge_fns = {MAIN_TABLE: self.merge, **self.merge_others}
        with log.batch(batch_id).new_version() as version:
            for name, df in tables.items():
                if first_batch_id < batch_id:
                    previous_df = log.read(first_batch_id, batch_id, name, df.schema)
                    df = merge_fns.get(name, _identity)(previous_df.unionByName(df))
                version.write(df, name)

    def stored(
        self, spark: SparkSession, folder: str, table: str = MAIN_TABLE
    ) -> DataFrame:
        """Return a table's committed, unmerged rows. The result is empty before the first batch."""
        log = BatchLog(spark, folder, self.merge_every)
        if num_batches := len(log):
            return log.read(0, num_batches, table, None)
        empty_df = self.on_stream(spark.createDataFrame([], TABLE_SCHEMAS[self.source]))
        return self.tables(self.on_batch(empty_df), partial(log.read, 0, 0))[table]

    def result(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the result over all committed batches. Safe to call while the job is running."""
        return self.present(self.merge(self.stored(spark, folder)))
