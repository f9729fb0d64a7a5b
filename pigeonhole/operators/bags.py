"""Bag-of-words representation of tickets, used as model input.

A bags DataFrame has one row per ticket, with ``bag`` (distinct terms and their counts)
and ``bag_length`` (the total token count). Building it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.functions.arrays import count_terms
from pigeonhole.functions.caching import built_once
from pigeonhole.functions.tokens import ISSUE_FIELDS, TextField
from pigeonhole.operators.staging import repartition_by_text_size
from pigeonhole.operators.tickets import range_partition_by_group
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_ROWS = 1024


def build_token_lists(
    issues: DataFrame,
    *keep: Column | str,
    fields: Sequence[TextField] = ISSUE_FIELDS,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return each issue's ``keep`` columns and ``tokens``, with terms repeated by their weight.

    Issues with equal ``order`` values are colocated. If a model aggregates them together, their
    term counts can then be partially aggregated before the shuffle.
    """
    tokens = F.concat(*[field.tokens() for field in fields])
    partitioned = (
        range_partition_by_group(issues, *order)
        if order
        else repartition_by_text_size(issues)
    )
    return partitioned.select(*keep, tokens.alias("tokens"))


def build_token_bags(
    issues: DataFrame,
    *keep: Column | str,
    fields: Sequence[TextField] = ISSUE_FIELDS,
    buckets: int | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``keep`` columns of each issue with its ``bag`` and ``bag_length``.

    If ``buckets`` is set, each term is replaced by its hash bucket (feature hashing).
    For ``order``, see :func:`build_token_lists`.
    """
    token_lists = build_token_lists(issues, *keep, fields=fields, order=order)
    return token_lists.withColumns(_bag_columns(buckets)).drop("tokens")


@built_once
def _bag_columns(buckets: int | None) -> dict[str, Column]:
    tokens = F.col("tokens")
    terms = (
        F.transform(tokens, lambda term: term_bucket(term, buckets))
        if buckets
        else tokens
    )
    return {"bag": count_terms(terms), "bag_length": F.size(tokens).cast("bigint")}


def term_bucket(term: Column | str, buckets: int) -> Column:
    """Return the hash bucket of a term, from 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(term), F.lit(buckets))


def explode_bags(bags: DataFrame) -> DataFrame:
    """Explode each bag into ``term`` and ``occurrences`` rows, keeping the other columns."""
    # With a plain inline, Spark adds an empty-bag filter that tokenizes each text a second time.
    return (
        bags.select("*", F.inline_outer("bag")).drop("bag").filter(F.isnotnull("term"))
    )


def explode_tokens(token_lists: DataFrame) -> DataFrame:
    """Explode each token list into one ``term`` row per token, keeping the other columns."""
    exploded = token_lists.select("*", F.explode_outer("tokens").alias("term"))
    return exploded.drop("tokens").filter(F.isnotnull("term"))


def build_vocabulary(token_lists: DataFrame, *by: str) -> DataFrame:
    """Return each distinct term with its collection term frequency ``ctf`` and ``issue_count``.

    Counting a second, deduplicated copy of each list is cheaper than building the bag.
    """
    stacked = token_lists.selectExpr(
        *by, "stack(2, 0, tokens, 1, array_distinct(tokens)) AS (copy, tokens)"
    )
    totals = [
        F.expr("count_if(copy = 0) AS ctf"),
        F.expr("count_if(copy = 1) AS issue_count"),
    ]
    return explode_tokens(stacked).groupBy(*by, "term").agg(*totals)


def _count_terms_by_part(
    token_lists: pa.ListArray, names: Sequence[str]
) -> pa.ListArray:
    """Count each row's terms by part, given one token list per part in ``names``."""
    parts = token_lists.flatten()
    tokens = parts.flatten().dictionary_encode()
    list_indices = (
        parts.value_parent_indices()
        .filter(tokens.is_valid())
        .to_numpy()
        .astype(np.int64)
    )
    row_ids, part_ids = np.divmod(list_indices, len(names))
    vocab_size = max(len(tokens.dictionary), 1)
    term_ids = tokens.indices.drop_null().to_numpy()
    keys, key_ids = np.unique(row_ids * vocab_size + term_ids, return_inverse=True)
    counts = [
        np.bincount(key_ids[part_ids == i], minlength=len(keys))
        for i in range(len(names))
    ]
    fields = [
        tokens.dictionary.take(keys % vocab_size),
        pa.StructArray.from_arrays(counts, names),
    ]
    items = pa.StructArray.from_arrays(fields, ["term", "occurrences"])
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, np.arange(len(token_lists) + 1) * vocab_size), items
    )


def build_itemized_bags(
    df: DataFrame, keep: Sequence[str], parts: Mapping[str, Column]
) -> DataFrame:
    """Build bags with separate term counts for each of several token lists.

    ``occurrences`` and ``bag_length`` are structs with one count for each of the ``parts``. Models
    that weight the parts differently can then share one pass over the texts.
    """
    names = list(parts)

    def append_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                bags = _count_terms_by_part(chunk["lists"], names)
                yield chunk.drop_columns("lists").append_column("bag", bags)

    token_lists = df.select(*keep, F.array(*parts.values()).alias("lists"))
    lengths = ", ".join(
        f"bigint(size(lists[{i}])) AS {name}" for i, name in enumerate(names)
    )
    with_lengths = token_lists.selectExpr(
        *keep, f"struct({lengths}) AS bag_length", "lists"
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in names)
    bag_schema = StructType.fromDDL(
        f"bag array<struct<term string, occurrences struct<{counts_ddl}>>>"
    )
    return with_lengths.mapInArrow(
        append_bags, StructType([*with_lengths.drop("lists").schema, *bag_schema])
    )
