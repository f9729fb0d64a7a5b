"""Expressions to convert issue XML to typed records, validate it and serialize records to XML.

An issue consists of named fields followed by comments::

    <issue id="CORE-7">
      <field name="summary"><value>Caret jumps</value></field>
      <field name="Subsystem"><value>Editor</value><valueId>Editor</valueId></field>
      <field name="Assignee"><value fullName="Ann Example">ann</value></field>
      <comment author="ann" authorFullName="Ann Example" text="Again" created="17" deleted="false"/>
    </issue>

The conversion and validation expressions expect a parsed element in the ``element`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pigeonhole.functions.caching import built_once
from pigeonhole.functions.records import (
    DEFAULTS,
    display_id,
    build_nested_columns,
    fill_null,
)
from pigeonhole.schemas import RECORD_TYPES

# Maps each record path to its XML field name and the child element that contains the text.
XML_FIELDS = {
    "project": ("projectShortName", "value"),
    "issue_number": ("numberInProject", "value"),
    "summary": ("summary", "value"),
    "description": ("description", "value"),
    "created": ("created", "value"),
    "updated": ("updated", "value"),
    "updater.short_name": ("updaterName", "value"),
    "updater.full_name": ("updaterFullName", "value"),
    "reporter.short_name": ("reporterName", "value"),
    "reporter.full_name": ("reporterFullName", "value"),
    "votes": ("votes", "value"),
    "subsystem.name": ("Subsystem", "value"),
    "subsystem.id": ("Subsystem", "valueId"),
    "issue_type.name": ("Type", "value"),
    "issue_type.id": ("Type", "valueId"),
    "priority.name": ("Priority", "value"),
    "priority.id": ("Priority", "valueId"),
    "issue_state.name": ("State", "value"),
    "issue_state.id": ("State", "valueId"),
}
ASSIGNEE_FIELD = "Assignee"
MAPPED_FIELD_NAMES = sorted(
    {ASSIGNEE_FIELD, *(name for name, _ in XML_FIELDS.values())}
)

# Integer fields in validation order, with the data type that each value must fit in.
INTEGER_RANGES = {
    "issue_number": "int",
    "created": "bigint",
    "updated": "bigint",
    "votes": "int",
}

_FORBIDDEN_IN_XML = r"[^\x20-\x{FFFD}\x{10000}-\x{10FFFF}\t\n\r]"
# XML parsers normalize an unescaped CR to LF, and line breaks and tabs in attributes to spaces.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTRIBUTE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;", "\n": "&#10;", "\t": "&#9;"}


def _field_text(path: str) -> Column:
    """Return the text of the first XML field matching a record path, or null if there is none."""
    name, child = XML_FIELDS[path]
    index = F.array_position("element.fields.name", name).cast("int") - 1
    return F.get("element.fields", index)[child]


def _is_integer(text: Column, data_type: str) -> Column:
    # A cast alone would also accept leading and trailing whitespace.
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast(data_type).isNotNull()


def _is_boolean(text: Column) -> Column:
    return text.rlike(r"(?i)^(?:true|false)\z")


def _person_struct(short_name: Column, full_name: Column) -> Column:
    return F.struct(short_name.alias("short_name"), full_name.alias("full_name"))


def _parse_field(path: str) -> Column:
    text = _field_text(path)
    value = text.try_cast(RECORD_TYPES[path]) if path in INTEGER_RANGES else text
    return fill_null(value, DEFAULTS[path])


def _parse_assignee(field: Column) -> Column:
    full_name = F.when(field["value_count"] == 1, field["first_full_name"]).otherwise(
        ""
    )
    return _person_struct(field["value"], full_name)


def _parse_comment(comment: Column) -> Column:
    return F.struct(
        _person_struct(comment["author"], comment["authorFullName"]).alias("author"),
        comment["text"].alias("text"),
        comment["created"].try_cast("bigint").alias("created"),
        comment["deleted"].try_cast("boolean").alias("deleted"),
    )


@built_once
def typed_record() -> list[Column]:
    """Convert an element to the 15 record columns. Defaults apply only to missing fields."""
    assignee_fields = F.filter(
        "element.fields", lambda field: field["name"] == ASSIGNEE_FIELD
    )
    columns = {
        **build_nested_columns(_parse_field),
        "assignees": F.transform(assignee_fields, _parse_assignee),
        "comments": F.transform("element.comments", _parse_comment),
    }
    return [column.alias(name) for name, column in columns.items()]


@built_once
def first_fault() -> Column:
    """Return the first validation error as ``struct<reason, bad_value>``, or null if valid."""
    bad_values = {}
    for path, data_type in INTEGER_RANGES.items():
        text = _field_text(path)
        bad_values[XML_FIELDS[path][0]] = F.when(~_is_integer(text, data_type), text)
    bad_times = F.filter(
        "element.comments.created", lambda text: ~_is_integer(text, "bigint")
    )
    bad_flags = F.filter("element.comments.deleted", lambda text: ~_is_boolean(text))
    bad_values.update(
        comment_created=F.get(bad_times, 0), comment_deleted=F.get(bad_flags, 0)
    )

    def build_error(reason: str, value: Column) -> Column:
        error = F.struct(F.lit(reason).alias("reason"), value.alias("bad_value"))
        return F.when(value.isNotNull(), error)

    return F.coalesce(
        *[build_error(reason, value) for reason, value in bad_values.items()]
    )


def strip_invalid_xml_chars(text: Column | str) -> Column:
    """Remove characters that are not allowed in XML 1.0."""
    return F.regexp_replace(text, _FORBIDDEN_IN_XML, "")


def _escape_xml(value: Column, escapes: dict[str, str]) -> Column:
    text = value.cast("string")
    for character, escape in escapes.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _format_xml(
    template: str, *values: Column, escapes: dict[str, str] = _ATTRIBUTE_ESCAPES
) -> Column:
    return F.format_string(template, *[_escape_xml(value, escapes) for value in values])


def _render_field(name: str) -> Column:
    children = {
        path: child for path, (field, child) in XML_FIELDS.items() if field == name
    }
    content = "".join(f"<{child}>%s</{child}>" for child in children.values())
    template = f'  <field name="{name}">{content}</field>'
    return _format_xml(template, *map(F.col, children), escapes=_TEXT_ESCAPES)


def _render_assignee(person: Column) -> Column:
    template = (
        f'  <field name="{ASSIGNEE_FIELD}"><value fullName="%s">%s</value></field>'
    )
    return _format_xml(template, person["full_name"], person["short_name"])


def _render_comment(comment: Column) -> Column:
    template = '  <comment author="%s" authorFullName="%s" text="%s" created="%s" deleted="%s"/>'
    author = comment["author"]
    attributes = [comment[name] for name in ("text", "created", "deleted")]
    return _format_xml(template, author["short_name"], author["full_name"], *attributes)


@built_once
def rendered_issue() -> Column:
    """Serialize a row's record columns as an ``issue`` element. They must not contain nulls."""
    field_names = dict.fromkeys(name for name, _ in XML_FIELDS.values())
    element = F.concat_ws(
        "\n",
        _format_xml('<issue id="%s">', display_id()),
        *map(_render_field, field_names),
        F.transform("assignees", _render_assignee),
        F.transform("comments", _render_comment),
        F.lit("</issue>"),
    )
    return strip_invalid_xml_chars(element)


def render_page(issues: Column) -> Column:
    """Wrap an array of rendered issues in a complete XML document."""
    header = F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<issues>')
    return F.concat_ws("\n", header, issues, F.lit("</issues>\n"))


def set_utf8_declaration(body: Column | str) -> Column:
    """Replace any non-UTF-8 encoding name in the XML declaration with UTF-8."""
    pattern = (
        r"""^(\x{FEFF}?<\?xml\s[^>]*?encoding\s*=\s*["'])(?!(?i)utf-8)[A-Za-z][\w.-]*"""
    )
    return F.regexp_replace(body, pattern, "$1UTF-8")
