"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"

# Every column name the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "document",
        "size",
        "shard",
        "slot",
        "place",
        "range",
        "before",
        "repeats",
        "repeat",
    ),
    *(
        "copies",
        "weight",
        "score",
        "predicted",
        "toxic",
        "serial",
        "node",
        "kept",
        "n_words",
    ),
    *(
        "lines",
        "line",
        "part",
        "digest",
        "licence",
        "n_tokens",
        "prompt",
        "pool",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "12 345 !?",
    "one",
    "İstanbul ΟΔΟΣ Straße e\u0301 J\u030c, क\u093c. 日本語のテキスト 😀\u00a0x\u2003y\x00z\x1cw",
    "<|endoftext|> <|ENDOFTEXT|> it's 3.14... (a.) <s> ▁▁x",
    "long " + " ".join(f"w{n % 9973}" for n in range(30_000)),
    "x" * 20_000,
)


def sample_folder(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{name}.parquet").to_pylist()


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
):
    return doc_id, text, lang, source


def random_words(seed: int, num_words: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate a random word sequence in which duplicate 5-grams are very unlikely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def edge_case_docs() -> list[tuple]:
    """Return rows with edge-case texts, nulls in each column, duplicate rows and a duplicate ID."""
    rows = [doc(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, start=1)]
    duplicate_row = doc(-20, "this very row is there three times")
    null_rows = [
        doc(None, "no id"),
        doc(None, None, None, None),
        doc(-21, "no labels", None, None),
    ]
    return [
        *rows,
        *[duplicate_row] * 3,
        doc(-20, "the same id with another text"),
        *null_rows,
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that may collide with operators' internal columns."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(list(rows), schema).select("*", *extra_columns)


def find_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[set[int]]:
    """Return each item's connected component as a set of indices, by comparing all pairs."""
    components = [{i} for i in range(len(items))]
    for i in range(len(items)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(items[i], items[j]):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components
