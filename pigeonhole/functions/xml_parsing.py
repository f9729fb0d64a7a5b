"""Parse XML responses into issue elements with an explicit schema.

Spark's ``from_xml`` drops whitespace-only values, keeps only the last text node of mixed content,
and accepts trailing content after the root element. This module instead runs the standard library's
XML 1.0 parser in Arrow UDFs, which is no slower in practice. The UDFs only extract raw content.
Field selection, defaults, casting and validation are done in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pigeonhole.functions.memory import release_memory
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

COMMENT_ATTRIBUTES = ("author", "authorFullName", "text", "created", "deleted")

FIELD = pa.struct(
    {
        "name": pa.string(),
        "value": pa.string(),
        "valueId": pa.string(),
        "value_count": pa.int32(),
        "first_full_name": pa.string(),
    }
)
COMMENT = pa.struct(dict.fromkeys(COMMENT_ATTRIBUTES, pa.string()))
ELEMENT = pa.struct(
    {"tag": pa.string(), "fields": pa.list_(FIELD), "comments": pa.list_(COMMENT)}
)

# Limit the batch size, since parsed Python objects use many times more memory than the raw XML.
_BATCH_BYTES = 2**20


def _try_parse(parser: expat.XMLParserType, document: str | bytes | None) -> bool:
    try:
        parser.Parse(document or "", True)
    except (expat.ExpatError, LookupError, ValueError):
        return False
    return True


def _parse_root(document: str | bytes | None) -> Element | None:
    # Unlike ElementTree's default parser, this one skips namespace processing and keeps raw names.
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    return builder.close() if _try_parse(parser, document) else None


def _concat_text(elements: list[Element]) -> str:
    if len(elements) == 1 and len(elements[0]) == 0:
        return elements[0].text or ""
    return "".join([text for element in elements for text in element.itertext()])


def _extract_field(field: Element) -> tuple:
    values = field.findall("value")
    ids = field.findall("valueId")
    full_name = values[0].get("fullName", "") if values else ""
    return (
        field.get("name", ""),
        _concat_text(values),
        _concat_text(ids),
        len(values),
        full_name,
    )


def _extract_comment(comment: Element) -> tuple:
    return tuple([comment.get(name, "") for name in COMMENT_ATTRIBUTES])


def _extract_element(issue: Element) -> tuple:
    fields = issue.findall("field")
    comments = issue.findall("comment")
    return issue.tag, [*map(_extract_field, fields)], [*map(_extract_comment, comments)]


def _parse_documents(
    bodies: pa.Array, extract: Callable[[Element], object], data_type: pa.DataType
) -> pa.Array:
    """Apply ``extract`` to each document's root, converting results to Arrow in small batches."""
    chunks, values, buffered_size = [], [], 0
    for body in bodies:
        document = body.as_py()
        root = _parse_root(document)
        values.append(None if root is None else extract(root))
        buffered_size += len(document or "")
        if buffered_size >= _BATCH_BYTES:
            chunks.append(pa.array(values, data_type))
            values, buffered_size = [], 0
    return pa.concat_arrays([*chunks, pa.array(values, data_type)])


def _apply_xml_udf(
    body: Column | str, extract: Callable[[Element], object], data_type: pa.DataType
) -> Column:
    def read_xml(bodies: pa.Array) -> pa.Array:
        parsed = _parse_documents(bodies, extract, data_type)
        release_memory()
        return parsed

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and parse twice.
    return F.arrow_udf(read_xml, from_arrow_type(data_type)).asNondeterministic()(body)


def is_well_formed(body: Column | str) -> Column:
    """Check whether a document is well-formed XML, without building a tree."""

    def check_xml(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_try_parse(expat.ParserCreate(), doc.as_py()) for doc in bodies],
            pa.bool_(),
        )

    return F.arrow_udf(check_xml, "boolean").asNondeterministic()(body)


def parse_page_elements(body: Column | str) -> Column:
    """Parse the root's ``issue`` children as :data:`ELEMENT` structs; null for malformed XML."""
    return _apply_xml_udf(
        body,
        lambda root: [*map(_extract_element, root.findall("issue"))],
        pa.list_(ELEMENT),
    )


def page_issue_count(body: Column | str) -> Column:
    """Count the root's ``issue`` children; null for malformed XML."""
    return _apply_xml_udf(body, lambda root: len(root.findall("issue")), pa.int64())


def parse_root_element(body: Column | str) -> Column:
    """Parse the document root as an :data:`ELEMENT` struct; null for malformed XML."""
    return _apply_xml_udf(body, _extract_element, ELEMENT)
