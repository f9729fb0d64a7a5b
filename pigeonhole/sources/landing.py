"""Landing zone that stores paginated crawl responses as folders of XML files.

A crawl requests offsets 0, 1000, 2000 and so on, until the tracker returns at most one line. Its
pages are landed up to that point, or up to the first missing or malformed page::

    <folder>/pages/crawl_id=7/0.xml, 1000.xml, ...
    <folder>/pages/crawl_id=7/_COMPLETE     written only if the crawl is complete
    <folder>/ledger/                        landed pages and each crawl's stop offset

A newer response can lower the stop offset of an incomplete crawl. Pages from that offset onward are
then moved from the crawl's folder to ``superseded``, next to the new ledger.

The ledger is committed after the page files and is the source of truth for readers. Partial output
from an interrupted run is never read, and the next run writes only missing or incorrect files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.issue_xml import set_utf8_declaration
from pigeonhole.functions.records import fill_null
from pigeonhole.functions.xml_parsing import is_well_formed, page_issue_count
from pigeonhole.operators.groups import latest
from pigeonhole.operators.joins import broadcast_if_small, lookup_join
from pigeonhole.operators.staging import materialize_with_size, repartition_small_input
from pigeonhole.schemas import PAGE_SIZE
from pigeonhole.session import register_pickle_by_value
from pigeonhole.sources import filesystem
from pigeonhole.sources.files import read_files, archive_files, write_files
from pigeonhole.sources.workspace import Dataset

register_pickle_by_value(__name__)

COMPLETE_MARKER = "_COMPLETE"
_LEDGER_SCHEMA = (
    "crawl_id bigint, page_offset int, page_id bigint, is_landed boolean, status string"
)
_IS_END_OF_CRAWL = "status = 'complete' AND NOT is_landed"


def _stop_reason() -> Column:
    """Return the reason a response would stop its crawl, or null if the page can be landed."""
    return (
        F.when(F.isnull("body"), "missing")
        .when(~F.col("body").rlike(r"(?s)\n."), "complete")
        .when(~is_well_formed("body"), "malformed")
    )


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per crawl and offset, deduplicating without reading ``body``."""
    recency_window = Window.partitionBy("crawl_id", "page_offset").orderBy(
        F.desc("fetched_at"), F.desc("page_id")
    )
    ranked = responses.select(
        "page_id", F.row_number().over(recency_window).alias("age")
    )
    superseded = broadcast_if_small(
        *materialize_with_size(ranked.filter("age > 1").select("page_id"))
    )
    return responses.join(superseded, "page_id", "left_anti")


def _find_stale_pages(crawl: dict, files: list[str]) -> list[str]:
    """Return the page files at or past the stop offset, unless the folder is marked complete."""
    offsets = [
        int(name[:-4])
        for name in files
        if name.endswith(".xml") and name[:-4].isdecimal()
    ]
    stale_files = [
        f"{offset}.xml" for offset in offsets if offset >= crawl["page_offset"]
    ]
    return [] if COMPLETE_MARKER in files else stale_files


def plan_landing(responses: DataFrame) -> DataFrame:
    """Build the ledger: one row per page to land, plus one for each crawl's stop offset.

    ``status`` is the crawl's stop reason: ``complete``, ``missing`` or ``malformed``.
    """
    offset = F.col("page_offset")
    classified = repartition_small_input(_get_latest_responses(responses)).select(
        "crawl_id", offset, "fetched_at", "page_id", _stop_reason().alias("stop")
    )
    # Detect gaps: offset 0 and the offset after each response default to "missing".
    expected_offsets = responses.select(
        "crawl_id",
        F.explode(F.array(F.lit(0), F.try_add(offset, F.lit(PAGE_SIZE)))).alias(
            "page_offset"
        ),
        F.lit("missing").alias("stop"),
    )
    page_aligned = classified.unionByName(
        expected_offsets, allowMissingColumns=True
    ).filter((offset >= 0) & (offset % PAGE_SIZE == 0))
    latest_per_offset = latest(
        page_aligned, ["crawl_id", "page_offset"], ["fetched_at", "page_id"]
    )

    # Offsets are 32-bit multiples of 1000, so a window partition has at most 2.2M narrow rows.
    first_stop = F.min(F.when(F.isnotnull("stop"), F.struct("page_offset", "stop")))
    return (
        latest_per_offset.withColumn(
            "first_stop", first_stop.over(Window.partitionBy("crawl_id"))
        )
        .filter("page_offset <= first_stop.page_offset")
        .selectExpr(
            "crawl_id",
            "page_offset",
            "page_id",
            "page_offset < first_stop.page_offset AS is_landed",
            "first_stop.stop AS status",
        )
    )


def _file_name() -> Column:
    return F.format_string("crawl_id=%d/%d.xml", "crawl_id", "page_offset").alias(
        "name"
    )


def build_page_files(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the file ``name`` and ``body`` of each page that the ledger marks as landed."""
    landed_ids = ledger.filter("is_landed").select("page_id")
    landed_responses = repartition_small_input(responses).join(
        landed_ids, "page_id", "left_semi"
    )
    return landed_responses.select(
        _file_name(), set_utf8_declaration("body").alias("body")
    )


@dataclass(frozen=True)
class LandingZone:
    """A folder of landed crawl pages and the ledger that tracks them."""

    spark: SparkSession
    folder: str

    @property
    def pages_folder(self) -> str:
        """The root path of the per-crawl folders."""
        return f"{self.folder}/pages"

    @property
    def _ledgers(self) -> Dataset:
        return Dataset(self.spark, f"{self.folder}/ledger")

    def ledger(self) -> DataFrame:
        """Read the latest committed ledger. See :func:`plan_landing`."""
        return self._ledgers.latest().read(schema=_LEDGER_SCHEMA)

    def land(self, responses: DataFrame) -> None:
        """Land all crawls not yet marked complete. The input must include all their responses."""
        pages_folder_existed = filesystem.exists(self.spark, self.pages_folder)
        with self._ledgers.new_version() as version:
            if self._ledgers.exists():
                responses, unchanged_entries = self._split_off_settled(responses)
                ledger = version.write(
                    plan_landing(responses).unionByName(unchanged_entries)
                )
            else:
                ledger = version.write(plan_landing(responses))
            write_files(build_page_files(ledger, responses), self.pages_folder)

        if pages_folder_existed:
            stop_offsets = ledger.filter("NOT is_landed").selectExpr(
                "*", "'crawl_id=' || crawl_id AS name"
            )
            archive_files(
                stop_offsets,
                self.pages_folder,
                f"{version.path}/superseded",
                _find_stale_pages,
            )
        marker_name = F.format_string(
            f"crawl_id=%d/{COMPLETE_MARKER}", "crawl_id"
        ).alias("name")
        markers = ledger.filter(_IS_END_OF_CRAWL).select(
            marker_name, F.lit("").alias("body")
        )
        write_files(markers, self.pages_folder)

    def _split_off_settled(self, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the responses of incomplete crawls and the ledger rows of all other crawls."""
        ledger = self.ledger()
        completed_ids = ledger.filter(_IS_END_OF_CRAWL).select("crawl_id")
        pending_ids = (
            responses.select("crawl_id")
            .distinct()
            .join(completed_ids, "crawl_id", "left_anti")
        )
        pending_responses = lookup_join(responses, pending_ids, ["crawl_id"])
        return pending_responses, ledger.join(pending_ids, "crawl_id", "left_anti")

    def pages(self, complete_only: bool = False) -> DataFrame:
        """Return the ledger row of each landed page, with its file content as ``body``.

        If ``complete_only`` is set, incomplete crawls are excluded.
        """
        landed = self.ledger().filter("is_landed").select("*", _file_name())
        selected = landed.filter("status = 'complete'") if complete_only else landed
        return read_files(selected, self.pages_folder)

    def crawl_status(self) -> DataFrame:
        """Return each crawl's ``status``, ``stop_offset`` (next to fetch), and landed counts."""
        stop_offsets = (
            self.ledger()
            .filter("NOT is_landed")
            .select("crawl_id", "status", "page_offset")
        )
        issue_counts = self.pages().select(
            "crawl_id", "status", page_issue_count("body").alias("issues")
        )
        return (
            stop_offsets.unionByName(issue_counts, allowMissingColumns=True)
            .groupBy("crawl_id", "status")
            .agg(
                F.max("page_offset").alias("stop_offset"),
                F.count("issues").alias("landed_pages"),
                fill_null(F.sum("issues"), 0).alias("landed_issues"),
            )
        )
