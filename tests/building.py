"""Test data builders for tickets, XML responses and tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pigeonhole.functions.text import INTERNAL_PACKAGES
from pigeonhole.schemas import RECORD_COLUMNS, TABLE_SCHEMAS

OWN_PACKAGE = f"demo.{INTERNAL_PACKAGES[0]}"
END_OF_CRAWL = "<issues/>\n"


def at_hour(count: float) -> datetime:
    """Return the timestamp ``count`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=count)


def person(login: str | None) -> dict:
    return {"short_name": login, "full_name": login and login.title()}


def name_id_pair(name: str | None) -> dict:
    return {"name": name, "id": name}


def comment(
    login: str | None, text: str | None, created: int | None, deleted=False
) -> dict:
    return {
        "author": person(login),
        "text": text,
        "created": created,
        "deleted": deleted,
    }


def stack_trace(*methods: str) -> str:
    """Build a stack trace with one internal package frame per method."""
    return "\n".join(f"\tat {OWN_PACKAGE}.{method}(File.java:1)" for method in methods)


def _make_record(issue_number: int, label: str | None, fields: dict) -> dict:
    base_fields = {
        "project": "ODD",
        "issue_number": issue_number,
        "subsystem": label and name_id_pair(label),
    }
    return {**dict.fromkeys(RECORD_COLUMNS), **base_fields, **fields}


def issue(record_id: int, label: str | None = None, **fields: object) -> dict:
    """Build an ``issues`` row. The issue number defaults to ``record_id``."""
    return {"record_id": record_id, **_make_record(record_id, label, fields)}


def snapshot(
    update_id: int, issue_number: int, at: float, label: str | None, **fields: object
) -> dict:
    """Build an ``issue_updates`` row. ``at`` is the send time in hours (see :func:`at_hour`)."""
    return {
        "update_id": update_id,
        "sent_at": at_hour(at),
        **_make_record(issue_number, label, fields),
    }


def response(
    page_id: int, crawl_id: int, offset: int, body: str | None, at: float = 0
) -> dict:
    """Build an ``issue_pages`` row."""
    request = {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "project": "ODD",
        "page_offset": offset,
    }
    return {**request, "fetched_at": at_hour(at), "body": body}


def issue_xml(markup: str = "", **fields: object) -> str:
    """Build an issue element with one value per named field, followed by any extra markup."""
    fields_xml = "".join(
        f'<field name="{name}"><value>{escape(str(value))}</value></field>'
        for name, value in fields.items()
    )
    return f"<issue>{fields_xml}{markup}</issue>"


def page_xml(*issues: str) -> str:
    return "\n".join(["<issues>", *issues, "</issues>"])


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named tracker table."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every tracker table as Parquet, empty unless rows are given, and return the folder."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
