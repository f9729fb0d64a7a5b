"""Helpers for materializing intermediate results, estimating sizes and repartitioning inputs."""

from __future__ import annotations

import gc
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pigeonhole.session import new_scratch_path, get_shared_folder
from pigeonhole.sources.filesystem import estimate_input_size, get_input_size

# Exploded into term rows, issues take about 50 times their Parquet size.
TEXT_BUDGET_SETTING = "spark.pigeonhole.textBytesPerTask"
DEFAULT_TEXT_BUDGET = 8 * 2**20

_BYTES_PER_TASK = 64 * 2**20
# Parquet files can only be split at row group boundaries.
_LARGE_ROW_GROUP_BYTES = 512 * 2**20
_NARROW_TYPE_BYTES = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4}


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame and its uncompressed size."""

    rows: DataFrame
    size_in_bytes: int


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and the error compounds over iterative joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files and checkpoints.

    Spark detects them only on garbage collection, which may never run during an iterative job.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, as_table: bool = False
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and compute the given aggregates in the same pass."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(aggregates))]
    observed = df.observe(
        observation, *[agg.alias(name) for agg, name in zip(aggregates, names)]
    )
    materialized = materialize_as_table(observed) if as_table else materialize(observed)
    metrics = observation.get
    return materialized, [metrics[name] for name in names]


def materialize_with_size(df: DataFrame) -> SizedDataFrame:
    """Materialize ``df`` and estimate its size in the same pass."""
    materialized, (size_in_bytes,) = materialize_with_metrics(
        df, estimate_total_bytes(df)
    )
    return SizedDataFrame(materialized, size_in_bytes)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    size_exprs = [
        f"8L + {_variable_size_sql(f'`{f.name}`', f.dataType) or 0}" for f in df.schema
    ]
    return F.expr(f"coalesce(sum(8 + {' + '.join(size_exprs)}), 0)")


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for a value's variable-length size in bytes; None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, MapType):
        return _variable_size_sql(f"to_json({expr})", StringType())
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        ]
        return " + ".join([str(8 + 8 * len(field_sizes)), *filter(None, field_sizes)])
    if isinstance(data_type, ArrayType):
        element_size = _variable_size_sql("item", data_type.elementType)
        if element_size:
            return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + 8 + {element_size}), 0)"
        element_width = _NARROW_TYPE_BYTES.get(data_type.elementType.simpleString(), 8)
        return f"coalesce(16 + {element_width}L * array_size({expr}), 0)"
    return None


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input with few files across all cores before expensive per-row work.

    Inputs guaranteed to saturate the cluster are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_size(df, most_files=num_cores - 1)
    if input_bytes is None or input_bytes >= num_cores * _LARGE_ROW_GROUP_BYTES:
        return df
    return df.repartition(
        num_cores * (1 + input_bytes // (num_cores * _BYTES_PER_TASK))
    )


def estimate_text_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed for the issues' terms to fit in memory.

    The estimate is based on input file size. Materialized inputs use their current partition count.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_size(df)
    bytes_per_task = int(spark.conf.get(TEXT_BUDGET_SETTING, str(DEFAULT_TEXT_BUDGET)))
    num_partitions = (
        df.rdd.getNumPartitions()
        if input_bytes is None
        else math.ceil(input_bytes / bytes_per_task)
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def term_tasks(df: DataFrame) -> int:
    """Like :func:`estimate_text_partitions`, for tasks that buffer terms twice (to sum and sort)."""
    return (
        2 * estimate_text_partitions(df)
        - df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_text_size(df: DataFrame) -> DataFrame:
    """Repartition large file inputs according to :func:`estimate_text_partitions`.

    Other inputs fall back to :func:`repartition_small_input`.
    """
    num_partitions = estimate_text_partitions(df) if estimate_input_size(df) else 0
    is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions) if is_large else repartition_small_input(df)
