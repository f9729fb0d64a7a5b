"""Expressions to extract words, n-grams and stack frames from text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Package names that mark a stack frame as belonging to the tracked product.
INTERNAL_PACKAGES = ("intellij", "jetbrains")
FRAMES_PER_TEXT = 5

_NEITHER_WORD_NOR_SEPARATOR = r"[^\p{L}\p{Nd} \n]+"
# "." excludes CR, U+0085, U+2028 and U+2029 and is much faster than the equivalent character class.
_FRAME_LINE = r"^\s*+at.*\)\z"
_CALLED_METHOD = r"^(?:\s*\r)?(.*)\("


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words. Null input returns an empty array.

    Only spaces and line feeds are delimiters. All other non-alphanumeric characters are removed,
    so ``Foo.bar()`` stays a single token.
    """
    cleaned = F.regexp_replace(
        F.coalesce(text, F.lit("")), _NEITHER_WORD_NOR_SEPARATOR, ""
    )
    normalized = F.replace(F.lower(cleaned), F.lit("\n"), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def phrase(first: Column, second: Column) -> Column:
    """Concatenate two words or phrases with a space."""
    return F.concat(first, F.lit(" "), second)


def ngrams(tokens: Column, n: int) -> Column:
    """Return the n-grams of ``tokens`` as space-separated strings."""
    if n == 1:
        return tokens
    ngram_count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    shifted = [F.slice(tokens, start, ngram_count) for start in range(1, n + 1)]
    return reduce(
        lambda acc, next_tokens: F.zip_with(acc, next_tokens, phrase), shifted
    )


def _contains_internal_package(text: Column) -> Column:
    return reduce(or_, [text.contains(package) for package in INTERNAL_PACKAGES])


def _is_internal_frame(line: Column) -> Column:
    return (
        _contains_internal_package(line) & line.contains("(") & line.rlike(_FRAME_LINE)
    )


def _frame_token(line: Column) -> Column:
    method = F.regexp_extract(line, _CALLED_METHOD, 1)
    return F.replace(F.replace(method, F.lit("(")), F.lit(" at "))


def stack_frames(text: Column) -> Column:
    """Extract a token for each of the first five stack frames from internal packages. Never null.

    A token is the frame's line up to its last opening parenthesis, preserving case and indentation.
    """
    lines = F.slice(
        F.filter(F.split(text, "\n"), _is_internal_frame), 1, FRAMES_PER_TEXT
    )
    return F.when(
        _contains_internal_package(text), F.transform(lines, _frame_token)
    ).otherwise(F.array())
