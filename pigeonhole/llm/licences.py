"""Licence detection by hashing canonicalized text, using only native column expressions.

Canonicalization follows the SPDX matching guidelines: it lowercases the text, strips copyright
lines, list markers, punctuation and whitespace, and normalizes equivalent spellings. Any other
difference, even a single word, produces a different digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.llm.known_licences import EQUIVALENT_SPELLINGS, get_licence_texts
from pigeonhole.operators.joins import lookup_join

# Require a symbol, year or placeholder, since a wrapped body line can also start with "copyright".
_COPYRIGHT_LINE = (
    r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*(?:\d{4}|copyright))[^\n]*"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n(©]*+(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
_RIGHTS_RESERVED = "allrightsreserved"


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize the text, keeping a newline before each line."""
    lines = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    lines = F.regexp_replace(lines, _LINE_PREFIX, "\n")
    for old, new in {"&": "and", "https:": "http:", " ": ""}.items():
        lines = _replace_literal(lines, old, new)
    lines = F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = _replace_literal(
            lines, variant.replace(" ", ""), canonical.replace(" ", "")
        )
    return lines


def _join_lines(lines: Column) -> Column:
    """Concatenate the lines and strip "all rights reserved", unless nothing else would remain."""
    joined = _replace_literal(lines, "\n", "")
    return F.coalesce(
        F.nullif(_replace_literal(joined, _RIGHTS_RESERVED, ""), F.lit("")), joined
    )


def _digest(canonical: Column) -> Column:
    return F.sha2(F.nullif(canonical, F.lit("")), 256).alias("digest")


def common_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences and notices as ``licence`` and ``text`` columns."""
    return spark.createDataFrame(get_licence_texts(), "licence string, text string")


def scan_licences(
    docs: DataFrame, known_licences: DataFrame, by_line: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``digest`` and matching ``licence``.

    The licence is null if no known text has the same digest. The digest is also null if the text is
    null or empty after canonicalization. Duplicate rows and null ids are preserved, and other
    columns are not read. Empty input returns no rows. Text is never shuffled.

    Args:
        known_licences: Any number of texts per licence, with the schema of :func:`common_licences`.
            Rows containing a null are ignored. If licences share a text, the first by name is used.
        by_line: Emit an extra row for each line that matches a known text, such as a notice below
            an article. ``line`` is the 1-based line number, or null for the full-text row.
    """
    lines = canonicalize_lines(F.col("text")).alias("lines")
    licence_texts = known_licences.select("licence", lines).select(
        "licence", _join_lines(F.col("lines")).alias("part")
    )
    digests = licence_texts.select("licence", _digest(F.col("part"))).dropna()
    licence_lookup = digests.groupBy("digest").agg(F.min("licence").alias("licence"))

    # Prepend the full text before the leading newline, so it explodes to position 0.
    parts = F.concat(
        _join_lines(F.col("lines")), F.col("lines") if by_line else F.lit("")
    )
    indexed_parts = F.posexplode_outer(F.split(parts, "\n")).alias("line", "part")
    exploded = docs.select("doc_id", lines).select("doc_id", indexed_parts)
    hashed = exploded.select(
        "doc_id", F.nullifzero("line").alias("line"), _digest(F.col("part"))
    )
    joined = lookup_join(hashed, licence_lookup, ["digest"], "left")
    return joined.filter("line IS NULL OR licence IS NOT NULL").select(
        *hashed.columns, "licence"
    )
