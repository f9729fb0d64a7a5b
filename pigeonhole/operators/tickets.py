"""Select the current version of each ticket from its stored records and feed snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.records import filled, has_subsystem_id, fill_null
from pigeonhole.operators.groups import latest
from pigeonhole.operators.staging import materialize, estimate_text_partitions
from pigeonhole.schemas import MODEL_COLUMNS, RECORD_COLUMNS, TICKET_KEY


def has_ticket_key() -> Column:
    """Return whether both ticket key columns are non-null."""
    return F.isnotnull("project") & F.isnotnull("issue_number")


def find_issue(issues: DataFrame, project: str, issue_number: int) -> DataFrame:
    """Return a ticket's latest record, if any. The key filter is pushed down to the scan."""
    records = issues.filter(
        (F.col("project") == project) & (F.col("issue_number") == issue_number)
    )
    return records.orderBy(filled("updated").desc(), F.desc("record_id")).limit(1)


def latest_snapshots(updates: DataFrame, *totals: Column) -> DataFrame:
    """Return each ticket's latest snapshot, with ``totals`` aggregated over all its snapshots."""
    return latest(updates, TICKET_KEY, [filled("updated"), "update_id"], *totals)


def get_new_labelled_tickets(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest snapshot of each ticket not in ``issues``, if it has a subsystem id."""
    snapshots = latest_snapshots(
        updates.select(*TICKET_KEY, "update_id", "updated", *MODEL_COLUMNS)
    )
    existing_keys = issues.select(*TICKET_KEY).distinct()
    return snapshots.filter(has_subsystem_id()).join(
        existing_keys, list(TICKET_KEY), "left_anti"
    )


def range_partition_by_group(issues: DataFrame, *group_cols: Column) -> DataFrame:
    """Range-partition and sort issues by group: one task for a small group, many for a large one.

    Large groups are split by the provenance columns, such as ``record_id``.
    """
    keys = {f"_group_{index}": column for index, column in enumerate(group_cols)}
    provenance_cols = [name for name in issues.columns if name not in RECORD_COLUMNS]
    partitioned = issues.withColumns(keys).repartitionByRange(
        estimate_text_partitions(issues), *keys, *provenance_cols
    )
    return partitioned.sortWithinPartitions(*keys, *provenance_cols).drop(*keys)


def range_partition_by_project(issues: DataFrame) -> DataFrame:
    """Materialize the model inputs, partitioned by project via :func:`range_partition_by_group`."""
    model_inputs = issues.select("record_id", *TICKET_KEY, *MODEL_COLUMNS)
    return materialize(range_partition_by_group(model_inputs, F.col("project")))


def _to_ticket_versions(
    records: DataFrame, source_id_col: str, outcome: str
) -> DataFrame:
    provenance_cols = [
        F.lit(outcome).alias("outcome"),
        F.col(source_id_col).alias("source_id"),
    ]
    return records.select(*RECORD_COLUMNS, *provenance_cols)


def _version_precedence() -> list[Column]:
    """Return sort keys preferring the latest update, then snapshots, then the highest id."""
    return [filled("updated"), F.col("outcome") != "kept", F.col("source_id")]


def build_ticket_table(issues: DataFrame) -> DataFrame:
    """Return the latest record per ticket, with its ``source_id`` and ``outcome`` set to "kept"."""
    versions = _to_ticket_versions(issues.filter(has_ticket_key()), "record_id", "kept")
    return latest(versions, TICKET_KEY, _version_precedence())


def merge_snapshots(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert snapshots into a table from :func:`build_ticket_table`.

    The result is independent of snapshot order, batching and duplicates. ``outcome`` becomes
    "updated" where a snapshot replaces a stored record, and is "inserted" for tickets that appear
    only in the feed. Tickets without a snapshot bypass the aggregation.
    """
    update_keys = updates.select(*TICKET_KEY).distinct()
    candidates = tickets.join(update_keys, list(TICKET_KEY), "left_semi").unionByName(
        _to_ticket_versions(updates, "update_id", "inserted")
    )
    was_stored = F.bool_or(F.col("outcome") != "inserted").alias("was_stored")
    outcome = F.expr("if(was_stored AND outcome != 'kept', 'updated', outcome)")
    merged = latest(
        candidates, TICKET_KEY, _version_precedence(), was_stored
    ).withColumn("outcome", outcome)
    return tickets.join(update_keys, list(TICKET_KEY), "left_anti").unionByName(
        merged.drop("was_stored")
    )


def build_ticket_history(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all stored records and deduplicated snapshots, with two flags.

    ``is_stored`` marks the stored records, and ``is_current`` marks the versions that
    :func:`merge_snapshots` would keep. These are selected using only keys and timestamps, to avoid
    sorting the text columns.
    """
    versions = _to_ticket_versions(issues, "record_id", "kept").unionByName(
        _to_ticket_versions(
            updates.dropDuplicates(["update_id"]), "update_id", "inserted"
        )
    )
    provenance_cols = ["outcome", "source_id"]
    keys = versions.filter(has_ticket_key()).select(
        *TICKET_KEY, "updated", *provenance_cols
    )
    current_versions = latest(keys, TICKET_KEY, _version_precedence()).select(
        *provenance_cols, F.lit(True).alias("is_current")
    )
    return versions.join(current_versions, provenance_cols, "left").select(
        *RECORD_COLUMNS,
        (F.col("outcome") == "kept").alias("is_stored"),
        fill_null("is_current", False).alias("is_current"),
    )
