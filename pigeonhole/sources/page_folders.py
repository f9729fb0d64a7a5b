"""Read and write issues as folders of XML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.issue_xml import (
    set_utf8_declaration,
    rendered_issue,
    render_page,
    strip_invalid_xml_chars,
)
from pigeonhole.functions.records import filled, filled_record
from pigeonhole.operators.groups import with_row_number
from pigeonhole.operators.joins import broadcast_if_small
from pigeonhole.operators.pages import validate_issues
from pigeonhole.operators.staging import materialize_with_size, repartition_small_input
from pigeonhole.schemas import PAGE_SIZE
from pigeonhole.sources.files import read_xml_folder, write_files

_FILES_PER_FOLDER = 100_000


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the issues in a folder's XML pages, each with its source ``path``."""
    return validate_issues(read_xml_folder(spark, folder), "path")


def write_response_files(responses: DataFrame, folder: str) -> DataFrame:
    """Write each non-empty response to a file and return its ``page_id`` and file ``name``."""
    shard = F.expr(f"page_id DIV {_FILES_PER_FOLDER}")
    files = responses.filter("body != ''").select(
        "page_id",
        F.format_string("%d/%d.xml", shard, "page_id").alias("name"),
        set_utf8_declaration("body").alias("body"),
    )
    return write_files(files, folder)


def _project_folder() -> Column:
    """Return the project code, or its SHA-256 digest if it is not a safe folder name."""
    project = F.col("project")
    is_path_safe = project.rlike(r"^[A-Z0-9]{1,40}\z")
    return F.when(is_path_safe, project).otherwise(F.sha2(project, 256))


def write_page_folder(issues: DataFrame, folder: str) -> DataFrame:
    """Write issues to ``<project>/<offset>.xml``, 1000 per page, by issue number and ``record_id``.

    Nulls are replaced with defaults, and invalid XML characters are removed.
    Only the keys are sorted and then joined back, so ``record_id`` must be unique.
    Return the ``page_offset`` and ``name`` of each file.
    """
    normalized = issues.withColumns(
        {
            "project": strip_invalid_xml_chars(filled("project")),
            "issue_number": filled("issue_number"),
        }
    )
    keys = normalized.select("project", "issue_number", "record_id")
    ranked_keys = with_row_number(
        keys, "place", by=["project"], order=["issue_number", "record_id"]
    )
    row_numbers = broadcast_if_small(
        *materialize_with_size(ranked_keys.select("record_id", "place"))
    )
    ranked_issues = repartition_small_input(normalized).join(row_numbers, "record_id")
    entries = ranked_issues.withColumns(filled_record()).select(
        "project",
        (F.col("place") - F.col("place") % PAGE_SIZE).alias("page_offset"),
        F.struct("place", rendered_issue().alias("xml")).alias("entry"),
    )
    pages = entries.groupBy("project", "page_offset").agg(
        render_page(F.sort_array(F.collect_list("entry"))["xml"]).alias("body")
    )
    file_name = F.format_string("%s/%d.xml", _project_folder(), "page_offset")
    return write_files(
        pages.select("page_offset", file_name.alias("name"), "body"), folder
    )
