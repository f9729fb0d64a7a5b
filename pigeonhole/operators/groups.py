"""Skew-tolerant aggregation, top-N, row numbering and lag within groups.

A plain window sends a whole group to one task. These operators aggregate before the shuffle, or
range-partition the groups, so they scale even when one group holds most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize


def sum_by_group(df: DataFrame, *by: str) -> DataFrame:
    """Sum all non-key columns for each group, keeping their names."""
    sums = [
        F.expr(f"sum(`{name}`) AS `{name}`") for name in df.columns if name not in by
    ]
    return df.groupBy(*by).agg(*sums)


def latest(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Return the last row of each group by ``order``, along with any group ``aggregates``."""
    value_cols = [name for name in df.columns if name not in by]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    grouped = df.groupBy(*by).agg(latest_row, *aggregates)
    return grouped.select(
        *["_winner.*" if name == "_winner" else name for name in grouped.columns]
    )


def most_frequent(value_col: str, count: str, over: WindowSpec | None = None) -> Column:
    """Aggregate to the non-null value with the highest ``count``, taking the smallest on a tie."""
    mode = F.min(F.when(F.isnotnull(value_col), F.struct(-F.col(count), value_col)))
    return (mode if over is None else mode.over(over))[value_col]


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= count)


def with_row_number(
    df: DataFrame,
    output_col: str,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group as the bigint ``output_col``.

    Each task numbers its own partition. Only per-partition row counts are brought together, to
    compute each partition's starting offset.

    Args:
        by: Grouping columns, which must not be null.
        order: Sort columns that together are unique within a group, since ties share a partition.
            If omitted, the numbering is arbitrary and the rows are not shuffled.
        size: Name of an optional extra column holding the group's row count.
    """
    if order:
        df = df.repartitionByRange(*by, *order)
    if by or order:
        df = df.sortWithinPartitions(*by, *order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    with_ids = materialize(df.withColumns(id_columns))

    partition_stats = with_ids.groupBy(*by, "_range").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    group_window = Window.partitionBy(*by)
    rows_before = F.sum("rows").over(group_window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        *by,
        "_range",
        (rows_before - F.col("first_serial")).alias("_shift"),
        F.sum("rows").over(group_window).alias("_size"),
    )
    return lookup_join(with_ids, offsets, [*by, "_range"]).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias(output_col),
        *([F.col("_size").alias(size)] if size else []),
    )


def with_lag(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``; null for each group's first row."""
    numbered = with_row_number(df, "_place", order=[*by, *order])
    lagged = numbered.select(
        *by, (F.col("_place") + 1).alias("_place"), F.col(value_col).alias(output_col)
    )
    return numbered.join(lagged, [*by, "_place"], "left").select(
        *df.columns, output_col
    )
