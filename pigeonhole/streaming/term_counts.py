"""Per-subsystem term counts, updated incrementally as tickets are filed, edited and relabelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import filled, is_labelled, label, fill_null
from pigeonhole.operators.bags import explode_bags, build_token_bags
from pigeonhole.operators.groups import sum_by_group
from pigeonhole.operators.joins import broadcast_if_small
from pigeonhole.operators.staging import (
    materialize,
    materialize_with_metrics,
    estimate_total_bytes,
)
from pigeonhole.operators.tickets import latest_snapshots
from pigeonhole.schemas import MODEL_COLUMNS, TICKET_KEY
from pigeonhole.sources.workspace import MAIN_TABLE
from pigeonhole.streaming.feeds import run_incremental_job
from pigeonhole.streaming.job import HistoryReader, StreamJob

_VERSIONS_TABLE = "versions"


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    return sum_by_group(changes, "label", "term").filter(
        "occurrences != 0 OR ticket_count != 0"
    )


def _compute_batch_changes(
    newest: DataFrame, earlier: HistoryReader
) -> dict[str, DataFrame]:
    """Return a batch's snapshot upserts and the resulting term count deltas."""
    incoming, (key_bytes,) = materialize_with_metrics(
        newest, estimate_total_bytes(newest.select(*TICKET_KEY))
    )
    incoming_keys = broadcast_if_small(incoming.select(*TICKET_KEY), key_bytes)
    history = earlier(_VERSIONS_TABLE, incoming.schema).join(
        incoming_keys, list(TICKET_KEY), "left_semi"
    )
    snapshot_struct = F.struct("updated", "update_id", *MODEL_COLUMNS).alias("held")
    existing = latest_snapshots(history).select(*TICKET_KEY, snapshot_struct)
    is_newer = F.struct(filled("updated"), "update_id") > F.struct(
        fill_null("held.updated", 0), "held.update_id"
    )
    joined = incoming.join(existing.hint("merge"), list(TICKET_KEY), "left")
    upserts = materialize(joined.filter(F.isnull("held") | is_newer))

    additions = upserts.selectExpr("1 AS sign", "updated", "update_id", *MODEL_COLUMNS)
    signed_versions = additions.union(
        upserts.filter(F.isnotnull("held")).selectExpr("-1", "held.*")
    )
    terms = explode_bags(
        build_token_bags(signed_versions.filter(is_labelled()), "sign", label())
    )
    delta_exprs = ["sign * occurrences AS occurrences", "sign AS ticket_count"]
    deltas = _sum_count_deltas(terms.selectExpr("label", "term", *delta_exprs))
    return {MAIN_TABLE: deltas, _VERSIONS_TABLE: upserts.drop("held")}


TERM_COUNTS = StreamJob(
    name="term_counts",
    source="issue_updates",
    on_stream=lambda updates: updates.select(
        *TICKET_KEY, "updated", "update_id", *MODEL_COLUMNS
    ),
    on_batch=latest_snapshots,
    tables=_compute_batch_changes,
    merge=_sum_count_deltas,
    merge_others={_VERSIONS_TABLE: latest_snapshots},
)


def stream_term_counts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Maintain term counts per subsystem over the latest snapshot of each labelled ticket.

    A newer snapshot retracts the counts of the one it replaces. Each batch tokenizes only the new
    and replaced snapshots.
    """
    return run_incremental_job(spark, TERM_COUNTS, data_dir, workspace, source)
