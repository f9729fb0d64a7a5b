"""General-purpose array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced directly inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def repeat_each(items: Column, times: int) -> Column:
    """Repeat each element ``times`` times consecutively: ``[a, b]`` becomes ``[a, a, b, b]``."""
    if times <= 1:
        return items
    return F.flatten(F.transform(items, lambda item: F.array_repeat(item, times)))


def count_terms(terms: Column) -> Column:
    """Count each distinct term in an array, returning ``array<struct<term, occurrences>>``.

    The array is sorted and run-length encoded within the row, which avoids a shuffle.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        run_boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_terms)),
            lambda i: ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i - 1)),
        )

        def build_term_counts(bounds: Column) -> Column:
            return F.transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda end, i: F.struct(
                    sorted_terms[end - 1].alias("term"),
                    (end - bounds[i]).cast("bigint").alias("occurrences"),
                ),
            )

        return let(run_boundaries, build_term_counts)

    return let(F.sort_array(terms), run_length_encode)
