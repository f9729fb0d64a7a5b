"""Parse XML responses in a ``body`` column into typed, validated issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.issue_xml import first_fault, typed_record
from pigeonhole.functions.records import fill_null
from pigeonhole.functions.xml_parsing import parse_page_elements, parse_root_element
from pigeonhole.schemas import RECORD_COLUMNS


class InvalidPagesError(ValueError):
    """Raised when a strict load encounters a malformed page or an invalid issue."""


def _has_no_body() -> Column:
    return fill_null(F.octet_length("body"), 0) == 0


def explode_issue_elements(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per child ``element`` of a page's root, with a one-based ``issue_position``.

    An unparseable page produces one row at position 0, with the reason in ``page_fault``.
    """
    parsed = pages.select(
        *keep_cols,
        _has_no_body().alias("is_blank"),
        parse_page_elements("body").alias("elements"),
    )
    page_error = F.when(F.col("is_blank"), "no_body").when(
        F.isnull("elements"), "malformed"
    )
    return (
        parsed.select(*keep_cols, page_error.alias("page_fault"), "elements")
        .select(
            *keep_cols,
            "page_fault",
            F.posexplode_outer("elements").alias("index", "element"),
        )
        .filter("page_fault IS NOT NULL OR index IS NOT NULL")
        .selectExpr(
            *keep_cols,
            "coalesce(index + 1, 0) AS issue_position",
            "page_fault",
            "element",
        )
    )


def validate_issues(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert :func:`explode_issue_elements` rows to typed records and validate them.

    Errors are reported in ``reason`` and ``bad_value``; ``reason`` is null for a valid issue.
    See :func:`filter_valid` and :func:`filter_rejected`.
    """
    elements = explode_issue_elements(pages, *keep_cols).withColumn(
        "fault", first_fault()
    )
    reason = F.coalesce("page_fault", "fault.reason").alias("reason")
    return elements.select(
        *keep_cols, "issue_position", *typed_record(), reason, "fault.bad_value"
    )


def filter_valid(validated_issues: DataFrame) -> DataFrame:
    """Return the valid issues from the output of :func:`validate_issues`."""
    return validated_issues.filter(F.isnull("reason")).drop("reason", "bad_value")


def filter_rejected(validated_issues: DataFrame) -> DataFrame:
    """Return the pages and issues to quarantine from the output of :func:`validate_issues`."""
    return validated_issues.filter(F.isnotnull("reason")).drop(*RECORD_COLUMNS)


def require_valid(validated_issues: DataFrame) -> None:
    """Raise :class:`InvalidPagesError` if any page or issue was rejected."""
    first_rejected = filter_rejected(validated_issues).first()
    if first_rejected:
        raise InvalidPagesError(
            f"The pages cannot be loaded whole, see {first_rejected.asDict()}"
        )


def validate_fetches(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Validate responses whose root should be an issue, returning one row each with a ``status``.

    The record columns are null unless the status is ``ok``. For ``invalid``, ``reason`` and
    ``bad_value`` describe the error.
    """
    parsed = responses.select(
        *keep_cols,
        _has_no_body().alias("is_blank"),
        parse_root_element("body").alias("element"),
    )
    status = (
        F.when(F.col("is_blank"), "no_body")
        .when(F.isnull("element"), "malformed")
        .when(F.col("element.tag") != "issue", "not_an_issue")
        .when(F.isnotnull("fault"), "invalid")
        .otherwise("ok")
    )
    return (
        parsed.withColumn("fault", first_fault())
        .withColumn("status", status)
        .withColumn(
            "record", F.when(F.col("status") == "ok", F.struct(*typed_record()))
        )
        .select(*keep_cols, "status", "record.*", "fault.*")
    )
