"""Jobs that relate tickets through their stack traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import filled, is_labelled, label, fill_null
from pigeonhole.functions.text import stack_frames
from pigeonhole.operators.components import connected_components
from pigeonhole.operators.groups import most_frequent
from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize
from pigeonhole.sources.tables import read_issues


def _label_or_null() -> Column:
    return F.when(is_labelled(), label()).alias("label")


def _read_crashes(
    spark: SparkSession, data_dir: str, *keep_cols: Column | str
) -> DataFrame:
    """Return ``keep_cols`` and ``frames`` for issues whose description contains stack frames."""
    non_empty_traces = F.filter(
        F.array(stack_frames(F.col("description"))), lambda frames: F.size(frames) > 0
    )
    return materialize(
        read_issues(spark, data_dir).select(
            *keep_cols, F.explode(non_empty_traces).alias("frames")
        )
    )


def crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets by their leading stack frames, and find each group's most frequent subsystem.

    Returns one row per ``signature``: the first five product frames in a description, in order.
    ``top_subsystem`` is null if none of the group's tickets is labelled.
    """
    crashes = _read_crashes(
        spark,
        data_dir,
        filled("project").alias("project"),
        filled("reporter.short_name").alias("login"),
        F.when(F.col("created") > 0, F.col("created")).alias("created"),
        _label_or_null(),
    ).withColumn("signature", F.array_join("frames", "\n"))
    groups = crashes.groupBy("signature").agg(
        F.count("*").alias("issue_count"),
        F.count_distinct("project").alias("project_count"),
        F.count_distinct("login").alias("reporter_count"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
    top_subsystem = most_frequent("label", "count").alias("top_subsystem")
    subsystem_by_signature = (
        crashes.groupBy("signature", "label")
        .count()
        .groupBy("signature")
        .agg(top_subsystem)
    )
    return groups.join(subsystem_by_signature.hint("merge"), "signature")


def frame_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which subsystem owns each stack frame from the labelled tickets.

    Returns one row per frame token. ``top_share`` is the most frequent subsystem's share of the
    labelled tickets that contain the frame.
    """
    frames = F.array_union(
        stack_frames(F.col("summary")), stack_frames(F.col("description"))
    )
    labelled_count = F.when(F.isnotnull("label"), F.col("count"))
    return (
        read_issues(spark, data_dir)
        .select(_label_or_null(), F.explode(frames).alias("token"))
        .groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("issue_count"),
            fill_null(F.sum(labelled_count), 0).alias("labelled_count"),
            F.count("label").alias("label_count"),
            most_frequent("label", "count").alias("top_subsystem"),
            (F.max(labelled_count) / F.sum(labelled_count)).alias("top_share"),
        )
    )


def crash_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crash tickets into families: connected components linked by shared stack frames.

    Each frame is represented by the first ticket that contains it, and only those tickets are graph
    nodes. The graph therefore scales with distinct frames, not with duplicate crashes. Returns one
    row per record with a stack trace, where ``family_id`` is the family's minimum ``record_id``.
    """
    crashes = _read_crashes(spark, data_dir, "record_id")
    frame = F.explode_outer(F.array_remove(F.array_distinct("frames"), "")).alias(
        "frame"
    )
    record_frames = crashes.select("record_id", frame)
    representatives = record_frames.groupBy("frame").agg(
        F.min("record_id").alias("first_id")
    )
    tickets = materialize(
        lookup_join(record_frames, representatives, ["frame"], "left")
        .groupBy("record_id")
        .agg(F.collect_set("first_id").alias("nodes"), F.min("first_id").alias("node"))
    )
    components = connected_components(
        tickets.selectExpr("node AS a", "explode(nodes) AS b")
    )
    members = lookup_join(tickets.drop("nodes"), components, ["node"], "left").select(
        "record_id", F.coalesce("root", "node", "record_id").alias("family_id")
    )
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return lookup_join(members, family_sizes, ["family_id"]).select(
        *members.columns, "family_size"
    )
