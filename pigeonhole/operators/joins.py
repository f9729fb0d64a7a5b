"""Joins for skewed data, where a few hot keys account for most of the rows.

Terms, projects and requested tickets are all skewed this way. Lookup rows for the hottest keys are
broadcast, up to a measured byte budget, so rows with these keys are never shuffled. Only the
evenly distributed long tail goes through a shuffle join. The result is the same as a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.staging import (
    SizedDataFrame,
    materialize,
    materialize_with_size,
    estimate_total_bytes,
)

BROADCAST_BUDGET_SETTING = "spark.pigeonhole.broadcastBytes"
DEFAULT_BROADCAST_BUDGET = 32 * 2**20


def get_broadcast_budget(df: DataFrame) -> int:
    """Return the maximum number of bytes that one join may broadcast."""
    return int(
        df.sparkSession.conf.get(
            BROADCAST_BUDGET_SETTING, str(DEFAULT_BROADCAST_BUDGET)
        )
    )


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size fits the budget, otherwise a sort-merge join.

    Without a hint, Spark relies on a size estimate that ignores the fan-out of exploded arrays.
    """
    return df.hint(
        "broadcast" if size_in_bytes <= get_broadcast_budget(df) else "merge"
    )


def _hot_key_threshold(lookup: DataFrame, frequency_col: str) -> int:
    """Return the lowest power-of-two frequency cutoff whose rows fit the budget; 0 if all fit."""
    bits = F.length(F.bin(frequency_col)).alias("bits")
    tiers = (
        lookup.groupBy(bits).agg(estimate_total_bytes(lookup)).collect()
    )  # At most 64 rows.
    remaining = get_broadcast_budget(lookup)
    for bit_count, size in sorted(tiers, reverse=True):
        remaining -= size
        if remaining < 0:
            return 2**bit_count
    return 0


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, broadcasting the hot keys.

    Both sides are read more than once, so they should be stored or materialized.

    Args:
        frequency_col: Non-null ``lookup`` column that counts or estimates the key's rows in ``df``.
        how: ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    on = list(on)
    threshold = _hot_key_threshold(lookup, frequency_col)
    if threshold == 0:
        return df.join(F.broadcast(lookup), on, how)

    hot = lookup.filter(F.col(frequency_col) >= threshold)
    cold = lookup.filter(F.col(frequency_col) < threshold)
    # Null keys never match, and shuffling them would send them all to one partition.
    has_null_key = reduce(or_, [F.isnull(name) for name in on])
    hot_joined = df.join(F.broadcast(hot), on, how).filter(
        F.isnotnull(frequency_col) | has_null_key
    )
    long_tail = df.filter(~has_null_key).join(
        F.broadcast(hot.select(*on)), on, "left_anti"
    )
    return hot_joined.unionByName(long_tail.join(cold.hint("merge"), on, how))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size that has one row per key.

    A side is measured as it is materialized, and broadcast if it is small. Otherwise the key
    frequencies of ``df`` are computed for a :func:`skew_join`.
    """
    on = list(on)
    lookup, size = (
        lookup if isinstance(lookup, SizedDataFrame) else materialize_with_size(lookup)
    )
    if size <= get_broadcast_budget(lookup):
        return df.join(F.broadcast(lookup), on, how)
    df, size = materialize_with_size(df)
    if how == "inner" and size <= get_broadcast_budget(df):
        return F.broadcast(df).join(lookup, on)
    with_counts = (
        df.groupBy(*on)
        .agg(F.count("*").alias("_demand"))
        .join(lookup.hint("merge"), on, how)
    )
    return skew_join(df, materialize(with_counts), on, "_demand", how).drop("_demand")
