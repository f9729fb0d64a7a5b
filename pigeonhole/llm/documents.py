"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.joins import get_broadcast_budget
from pigeonhole.operators.staging import materialize_with_metrics, estimate_total_bytes

WORD = r"[^\x20\x09-\x0D]+"
_REPEATS_PER_LIST = 2**16
_BYTES_PER_FILTER_ROW = 24


def word_count() -> Column:
    """Count the tokens in ``text`` separated by ASCII whitespace; 0 for a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def document_key(*content_cols: str) -> Column:
    """Build a compact, non-null key that sorts by ``doc_id``, nulls last.

    Rows with the same id get different keys if they differ in any of ``content_cols``.
    """
    digest = F.xxhash64(*[F.xxhash64(name) for name in content_cols]).alias("digest")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(F.isnull("doc_id").alias("nameless"), doc_id, digest)


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named fields of a struct as columns. Spark evaluates the struct once."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The Bloom filter fits the broadcast budget regardless of the number of keys. Too many keys
    only increase the false-positive rate.
    """
    n_buckets = max(get_broadcast_budget(keys_df) // _BYTES_PER_FILTER_ROW, 1)
    bucket = F.pmod(F.xxhash64("key"), F.lit(n_buckets))
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64(key), {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    mask = F.expr(" | ".join(bits))
    bloom_filter = keys_df.groupBy(bucket.alias("_cell")).agg(
        F.bit_or(mask).alias("_marks")
    )
    might_contain = (F.col("_cell") == bucket) & (
        F.col("_marks").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def fetch_documents(keys_df: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each row of ``keys_df`` to one row of ``docs`` on ``key``, as struct ``document``.

    ``keys_df`` has one row per key, with the number of matching ``docs`` rows in ``repeats``. If it
    fits the broadcast budget, only duplicated documents are shuffled. Otherwise the documents that
    pass a Bloom filter are shuffled once, after map-side deduplication.
    """
    is_duplicate = F.col("repeats") > 1
    keys_df, (size, has_duplicates) = materialize_with_metrics(
        keys_df, estimate_total_bytes(keys_df), F.bool_or(is_duplicate)
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    if size > get_broadcast_budget(keys_df):
        candidates = apply_bloom_filter(keyed_docs, keys_df)
        deduplicated = (
            candidates.dropDuplicates(["key"]) if has_duplicates else candidates
        )
        return deduplicated.join(keys_df.hint("merge"), "key")
    fetched = keyed_docs.join(F.broadcast(keys_df.filter(~is_duplicate)), "key")
    if has_duplicates:
        duplicates = keyed_docs.join(F.broadcast(keys_df.filter(is_duplicate)), "key")
        fetched = fetched.unionByName(duplicates.dropDuplicates(["key"]))
    return fetched


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, adding a zero-based ``repeat`` index."""
    last_index = F.col(count_col) - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(_REPEATS_PER_LIST)
    )
    chunks = df.filter(last_index >= 0).withColumn(
        "repeat", F.explode_outer(chunk_starts)
    )
    indices = F.sequence(
        "repeat", F.least(F.col("repeat") + _REPEATS_PER_LIST - 1, last_index)
    )
    return chunks.withColumn("repeat", F.explode_outer(indices))
