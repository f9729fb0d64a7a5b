"""Jobs that parse the tracker's raw XML responses into tables, and export tables back to XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.issue_xml import MAPPED_FIELD_NAMES
from pigeonhole.functions.records import DEFAULTS, display_id, in_project
from pigeonhole.functions.xml_parsing import page_issue_count
from pigeonhole.operators.groups import latest
from pigeonhole.operators.pages import (
    filter_valid,
    validate_fetches,
    validate_issues,
    explode_issue_elements,
    filter_rejected,
    require_valid,
)
from pigeonhole.operators.staging import materialize, repartition_small_input
from pigeonhole.schemas import RECORD_COLUMNS, TICKET_KEY
from pigeonhole.sources.files import read_files
from pigeonhole.sources.landing import LandingZone
from pigeonhole.sources.page_folders import write_page_folder, write_response_files
from pigeonhole.sources.tables import read_issues, read_table
from pigeonhole.sources.workspace import get_dataset, resolve_workspace_folder

CRAWLED_ISSUES_DATASET = "crawled_issues"


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "issue_pages"))


def get_landing_zone(spark: SparkSession, workspace: str | None) -> LandingZone:
    """Return the workspace's landing zone for crawls."""
    return LandingZone(spark, f"{resolve_workspace_folder(spark, workspace)}/landing")


def sync_landing_zone(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> LandingZone:
    """Sync the workspace's landing zone with the downloaded pages and return it."""
    zone = get_landing_zone(spark, workspace)
    zone.land(read_table(spark, data_dir, "issue_pages"))
    return zone


def land_issue_pages(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Land each crawl as a folder of XML files, and list the files with their issue counts.

    Only the latest response per offset is used. Complete folders are not rewritten. A crawl is
    landed up to its end, or up to its first missing or malformed page. ``issue_count`` is read
    from the written file and includes invalid issues.
    """
    pages = sync_landing_zone(spark, data_dir, workspace).pages()
    return pages.select(
        "crawl_id",
        "page_offset",
        "page_id",
        F.format_string("%d.xml", "page_offset").alias("file_name"),
        page_issue_count("body").alias("issue_count"),
    )


def resume_page_landing(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Resume an interrupted landing, and report the next offset to fetch for each crawl.

    Returns one row per crawl, even if no pages were landed. ``status`` gives the reason it stopped
    at ``stop_offset``: the crawl is ``complete``, or that page is ``missing`` or ``malformed``.
    """
    return sync_landing_zone(spark, data_dir, workspace).crawl_status()


def load_issue_pages(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    strict: bool = False,
    project: str | None = None,
) -> DataFrame:
    """Archive every response as an XML file, and load the archive into the typed issue table.

    Invalid pages and issues are quarantined, or fail the load in ``strict`` mode. Returns one row
    per valid issue element, keyed by ``page_id`` and ``issue_position``. Tickets are not
    deduplicated, and missing fields get their defaults, so none is null. If ``project`` is given,
    only responses to requests for that project are read, and only its tickets are stored.
    """
    responses = read_table(spark, data_dir, "issue_pages").filter(in_project(project))
    with get_dataset(
        spark, workspace, "loaded_issues", project
    ).new_version() as version:
        archive_dir = f"{version.path}/pages"
        files = read_files(
            write_response_files(repartition_small_input(responses), archive_dir),
            archive_dir,
        )
        empty_responses = responses.filter("body IS NULL OR body = ''").select(
            "page_id"
        )
        pages = files.unionByName(empty_responses, allowMissingColumns=True)
        validated = materialize(validate_issues(pages, "page_id"))
        if strict:
            require_valid(validated)
        version.write(filter_rejected(validated), "quarantine")
        return version.write(filter_valid(validated).filter(in_project(project)))


def _read_validated_issues(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    return validate_issues(_read_responses(spark, data_dir), "page_id", *keep_cols)


def quarantine_bad_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine every invalid page and issue, with the rejection reason and the offending text.

    A ``strict`` run still writes the quarantine table, then fails unless it is empty. A rejected
    page is reported at position 0, as ``no_body`` or ``malformed``. A rejected issue is reported
    with its first numeric or boolean field that fails to parse.
    """
    rejected = filter_rejected(_read_validated_issues(spark, data_dir))
    quarantine = get_dataset(spark, workspace, "page_quarantine").publish(rejected)
    if strict:
        require_valid(quarantine)
    return quarantine


def merge_crawled_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    project: str | None = None,
) -> DataFrame:
    """Deduplicate overlapping pages and repeated crawls to the latest valid record per ticket.

    Records are ranked by ``updated``, then by fetch time. The latest is stored in full, with the
    ticket's copy, version and crawl counts. Invalid issues, and those without a project or number,
    are quarantined. If ``project`` is given, only its tickets are kept, regardless of source page.
    """
    missing_project, missing_number = (
        F.col(name) == DEFAULTS[name] for name in TICKET_KEY
    )
    reason = F.coalesce(
        "reason", F.when(missing_project | missing_number, "no_ticket_key")
    )
    validated = materialize(
        _read_validated_issues(spark, data_dir, "crawl_id", "fetched_at").withColumn(
            "reason", reason
        )
    )
    valid_issues = filter_valid(validated).filter(in_project(project))
    deduplicated = latest(
        valid_issues, TICKET_KEY, ["updated", "fetched_at", "page_id", "issue_position"]
    )
    counts = valid_issues.groupBy(*TICKET_KEY).agg(
        F.count("*").alias("copy_count"),
        F.count_distinct("updated").alias("version_count"),
        F.count_distinct("crawl_id").alias("crawl_count"),
    )
    published = get_dataset(spark, workspace, CRAWLED_ISSUES_DATASET, project).publish(
        deduplicated.join(counts.hint("merge"), list(TICKET_KEY)),
        quarantine=filter_rejected(validated),
    )
    return published.selectExpr(
        *TICKET_KEY,
        "page_id",
        "updated",
        "summary",
        "subsystem.name AS subsystem_name",
        "copy_count",
        "version_count",
        "crawl_count",
    )


def parse_fetched_issues(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Parse the responses to single-ticket requests into typed issues, each with a status.

    Returns one row per response. ``status`` is ``no_body``, ``malformed``, ``not_an_issue``,
    ``invalid`` or ``ok``. Only ``ok`` rows have a record, which is taken from the response body
    rather than the request. All other rows are also written to quarantine.
    """
    fetches = repartition_small_input(read_table(spark, data_dir, "issue_fetches"))
    validated = materialize(validate_fetches(fetches, "fetch_id"))
    is_ok = F.col("status") == "ok"
    display_id_col = F.when(is_ok, display_id()).alias("display_id")
    return get_dataset(spark, workspace, "fetched_issues").publish(
        validated.select("fetch_id", "status", display_id_col, *RECORD_COLUMNS),
        quarantine=validated.filter(~is_ok).drop(*RECORD_COLUMNS),
    )


def xml_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the raw issues, and flag which are mapped to the typed schema.

    Returns one row per field name, covering both valid and invalid issues. It counts how often the
    field is repeated within an issue, multi-valued or empty, all of which the loader must handle.
    """
    elements = explode_issue_elements(_read_responses(spark, data_dir))
    # Sort each issue's fields by name so duplicates can be detected from the preceding elements.
    sorted_fields = elements.selectExpr(
        """sort_array(transform(element.fields, f -> struct(
               f.name AS name, f.value_count > 1 AS is_multiple, f.value = '' AS is_empty
           ))) AS fields"""
    )
    flagged_fields = sorted_fields.selectExpr(
        """inline(transform(fields, (f, i) -> struct(
               f AS field,
               f.name <=> get(fields, i - 1).name AS is_repeat,
               f.name <=> get(fields, i - 2).name AS is_further_repeat
           )))"""
    )
    field_stats = flagged_fields.groupBy(F.col("field.name").alias("field_name")).agg(
        F.count("*").alias("field_count"),
        F.expr("count_if(NOT is_repeat) AS issue_count"),
        F.expr("count_if(is_repeat AND NOT is_further_repeat) AS repeated_count"),
        F.count_if("field.is_multiple").alias("multi_value_count"),
        F.count_if("field.is_empty").alias("empty_count"),
    )
    return field_stats.withColumn(
        "mapped", F.col("field_name").isin(MAPPED_FIELD_NAMES)
    )


def _explode_list_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    issues = filter_valid(_read_validated_issues(spark, data_dir))
    entries = F.posexplode(column).alias("index", "entry")
    return issues.select("page_id", "issue_position", display_id(), entries)


def xml_issue_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per assignment from the valid issues in the raw pages.

    An assignment is one Assignee field. Multiple values are concatenated into a single login
    without a full name.
    """
    return _explode_list_column(spark, data_dir, "assignees").selectExpr(
        "page_id",
        "issue_position",
        "index + 1 AS assignee_position",
        "display_id",
        "entry.*",
    )


def xml_issue_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per comment, deleted or not, from the valid issues in the raw pages.

    Comments are numbered in document order. One invalid comment causes the whole issue to be
    rejected, including its other comments.
    """
    return _explode_list_column(spark, data_dir, "comments").selectExpr(
        "page_id",
        "issue_position",
        "index + 1 AS comment_position",
        "display_id",
        "entry.author.short_name AS author",
        "entry.author.full_name AS author_full_name",
        "entry.text AS comment_text",
        "entry.created",
        "entry.deleted",
    )


def export_issue_pages(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export issues as XML pages of 1000, one folder per project, and list the exported issues.

    Every record is exported in issue number order, with nulls replaced by defaults. Text is
    preserved except for characters that are illegal in XML. The result is read back from the files.
    """
    with get_dataset(spark, workspace, "exported_pages").new_version() as version:
        output_dir = f"{version.path}/pages"
        files = version.write(
            write_page_folder(read_issues(spark, data_dir), output_dir)
        )
    return validate_issues(read_files(files, output_dir), "page_offset").selectExpr(
        "project",
        "page_offset",
        "issue_position",
        "issue_number",
        "summary",
        "description",
        "subsystem.name AS subsystem_name",
        "size(assignees) AS assignee_count",
        "comments.text AS comment_texts",
    )
