"""Pre- and post-processing shared by both kinds of near-duplicate search.

Rows with identical content form a *group*, which is compared only once regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.components import connected_components
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize, materialize_as_table


def group_by_fingerprint(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize one row per non-null ``fingerprint``, each with a unique ``serial``."""
    groups = (
        df.filter(F.isnotnull("fingerprint")).groupBy("fingerprint").agg(*aggregates)
    )
    return materialize_as_table(
        groups.withColumn("serial", F.monotonically_increasing_id())
    )


def with_component_leaders(
    groups: DataFrame, edges: DataFrame, rank_col: str
) -> DataFrame:
    """Add ``leader``, the minimum ``rank_col`` in the connected component of each ``serial``."""
    roots = connected_components(edges).withColumnRenamed("node", "serial")
    joined = groups.join(roots.hint("merge"), "serial", "left")
    with_roots = materialize(joined.withColumn("root", F.coalesce("root", "serial")))
    leaders = with_roots.groupBy("root").agg(
        F.min(rank_col).alias("leader"), F.count("*").alias("classes")
    )
    with_leaders = lookup_join(
        with_roots, leaders.filter("classes > 1").drop("classes"), ["root"], "left"
    )
    return with_leaders.withColumn("leader", F.coalesce("leader", rank_col)).drop(
        "root"
    )


def is_representative(id_col: str) -> Column:
    """Return whether a row's id equals its component id; false for a null id."""
    return F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)).alias(
        "kept"
    )
