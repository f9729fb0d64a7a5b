"""Column expressions for typed issue records: defaults, labels, ids, folds and dates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pigeonhole.functions.caching import built_once

# The tracker's placeholder for an untriaged ticket. A missing subsystem field defaults to
# "NoSubsystem" instead, which is treated as a regular label.
UNLABELLED = "No Subsystem"

FOLD_COUNT = 11

# Default values for missing fields.
DEFAULTS = {
    "project": "NoProject",
    "issue_number": -1,
    "summary": "",
    "description": "",
    "created": 0,
    "updated": 0,
    "updater.short_name": "NoName",
    "updater.full_name": "NoFullName",
    "reporter.short_name": "NoName",
    "reporter.full_name": "NoFullName",
    "votes": -1,
    "subsystem.name": "NoSubsystem",
    "subsystem.id": "",
    "issue_type.name": "NoType",
    "issue_type.id": "",
    "priority.name": "NoPriority",
    "priority.id": "",
    "issue_state.name": "NoState",
    "issue_state.id": "",
}

_MILLIS_PER_DAY = 86_400_000
_MILLIS_TO_YEAR_10000 = 253_402_300_800_000


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def filled(path: str) -> Column:
    """A field such as ``subsystem.name``, with its default in place of null."""
    return fill_null(path, DEFAULTS[path])


def _fill_person_nulls(person: Column) -> Column:
    return F.struct(
        *[fill_null(person[n], "").alias(n) for n in ("short_name", "full_name")]
    )


def _fill_comment_nulls(comment: Column) -> Column:
    return F.struct(
        _fill_person_nulls(comment["author"]).alias("author"),
        fill_null(comment["text"], "").alias("text"),
        fill_null(comment["created"], 0).alias("created"),
        fill_null(comment["deleted"], False).alias("deleted"),
    )


def build_nested_columns(get_value: Callable[[str], Column]) -> dict[str, Column]:
    """Build the record's non-array columns by calling ``get_value`` on each path in DEFAULTS."""

    def build_col(name: str) -> Column:
        if name in DEFAULTS:
            return get_value(name)
        paths = [path for path in DEFAULTS if path.startswith(f"{name}.")]
        return F.struct(
            *[get_value(path).alias(path.partition(".")[2]) for path in paths]
        )

    return {
        name: build_col(name)
        for name in dict.fromkeys(p.partition(".")[0] for p in DEFAULTS)
    }


@built_once
def filled_record() -> dict[str, Column]:
    """Return all record columns with nulls filled at every depth, for ``DataFrame.withColumns``."""
    return {
        **build_nested_columns(filled),
        "assignees": F.transform(
            F.coalesce("assignees", F.array()), _fill_person_nulls
        ),
        "comments": F.transform(F.coalesce("comments", F.array()), _fill_comment_nulls),
    }


def label() -> Column:
    """Return the subsystem name as the training label."""
    return filled("subsystem.name").alias("label")


def has_subsystem_name() -> Column:
    """Return whether the record is eligible for fold assignment."""
    return filled("subsystem.name") != UNLABELLED


def has_subsystem_id() -> Column:
    """Return whether a prediction can be evaluated against the record's subsystem id."""
    return filled("subsystem.id") != UNLABELLED


def is_labelled() -> Column:
    """Return whether the record is usable for training; otherwise it needs triage. Never null."""
    return has_subsystem_name() & has_subsystem_id()


def in_project(project: str | None) -> Column:
    """Build a project filter that supports predicate pushdown. None matches all projects."""
    if project is None:
        return F.lit(True)
    is_match = F.col("project") == project
    return (
        is_match | F.isnull("project") if project == DEFAULTS["project"] else is_match
    )


def display_id() -> Column:
    """Return the human-readable ticket id, such as ``CORE-7``."""
    number = filled("issue_number").cast("string")
    return F.concat_ws("-", filled("project"), number).alias("display_id")


def ticket_fold() -> Column:
    """Assign a fold by hashing the ticket id, so duplicates of a ticket share the same fold."""
    digest = F.conv(F.substring(F.md5(display_id()), 1, 7), 16, 10).cast("int")
    return (digest % FOLD_COUNT).alias("fold")


def deterministic_randint(key: str, num_buckets: int, seed: int) -> Column:
    """Hash a unique key column to a uniformly distributed integer in ``[0, num_buckets)``.

    Unlike ``rand()``, the result is stable across task retries and changes in row order.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_buckets)).cast("int")


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(millis / _MILLIS_PER_DAY).cast("int"))


def sent_date() -> Column:
    """Return the UTC date on which a snapshot was sent."""
    return utc_date(F.unix_millis("sent_at")).alias("sent_date")


def has_creation_date() -> Column:
    """Check that ``created`` is non-null, greater than its default of 0 and before year 10000."""
    return (F.col("created") > 0) & (F.col("created") < _MILLIS_TO_YEAR_10000)


def non_deleted_comments() -> Column:
    """Return ``login`` and ``created`` for each non-deleted comment, without reading its text."""
    comments = F.arrays_zip(
        F.col("comments.author.short_name").alias("login"),
        "comments.created",
        "comments.deleted",
    )
    return F.filter(
        F.coalesce(comments, F.array()), lambda c: ~fill_null(c["deleted"], False)
    )


def assignee_logins() -> Column:
    """Return the record's distinct, non-empty assignee logins."""
    return F.array_distinct(F.filter("assignees.short_name", lambda login: login != ""))
