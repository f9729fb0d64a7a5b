"""Text analysis jobs over the words, stems, stack frames and token bags of all tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.records import (
    DEFAULTS,
    has_creation_date,
    fill_null,
    utc_date,
)
from pigeonhole.functions.stemming import stem_words
from pigeonhole.functions.text import ngrams, stack_frames, words
from pigeonhole.functions.tokens import ISSUE_FIELDS, TextField
from pigeonhole.operators.bags import (
    explode_bags,
    build_token_bags,
    build_token_lists,
    explode_tokens,
    build_vocabulary,
)
from pigeonhole.operators.groups import most_frequent
from pigeonhole.operators.staging import repartition_by_text_size
from pigeonhole.sources.tables import read_issues
from pigeonhole.sources.workspace import get_dataset

# Field configuration that upweights the summary and issue type and excludes the reporter.
TITLE_FIRST_FIELDS = (
    TextField("summary", weight=3, longest=3),
    TextField("description", stem=False, longest=1),
    TextField(
        f"coalesce(issue_type.name, '{DEFAULTS['issue_type.name']}')",
        weight=2,
        stem=False,
    ),
)


def _read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the issues and tokenize ``summary`` and ``description`` into word arrays."""
    word_cols = [words(name).alias(name) for name in ("summary", "description")]
    return repartition_by_text_size(read_issues(spark, data_dir)).select(*word_cols)


def _explode_lists(df: DataFrame) -> DataFrame:
    """Explode every array column to one row per ``item``, with the column name in ``origin``."""
    unpivoted = df.unpivot([], df.columns, "origin", "items")
    return unpivoted.select("origin", F.explode("items").alias("item"))


def _count_by_origin(origin: str) -> Column:
    return F.count_if(F.col("origin") == origin)


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in summaries and descriptions, and the issues containing it.

    Words are cleaned and lowercased, but not stemmed or weighted.
    """
    word_lists = _read_word_lists(spark, data_dir)
    word_lists = word_lists.withColumn("issue", F.array_union("summary", "description"))
    count_cols = [
        _count_by_origin(name).alias(f"{name}_count") for name in word_lists.columns
    ]
    return (
        _explode_lists(word_lists).groupBy(F.col("item").alias("word")).agg(*count_cols)
    )


def stem_dictionary(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build and publish a dictionary that maps each distinct word in the tickets to its stem.

    Stems match those used in the token bags. A stem can be empty but is never null.
    """
    word = F.explode(F.concat("summary", "description")).alias("word")
    distinct_words = _read_word_lists(spark, data_dir).select(word).distinct()
    dictionary = distinct_words.withColumn("stem", stem_words("word"))
    return get_dataset(spark, workspace, "stem_dictionary").publish(dictionary)


def stem_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words per stem and select the most frequent one for display in reports.

    Returns one row per stem. ``issue_count`` counts a ticket once, even if several words match.
    """
    stem_lists = (
        _read_word_lists(spark, data_dir)
        .select(F.concat("summary", "description").alias("word"))
        .withColumn("stem", stem_words("word", depth=1))
        .selectExpr(
            "arrays_zip(stem, word) AS occurrence",
            "transform(array_distinct(stem), stem -> struct(stem, string(NULL) AS word)) AS issue",
        )
    )
    word_counts = (
        _explode_lists(stem_lists)
        .groupBy("item.stem", "item.word")
        .agg(
            _count_by_origin("occurrence").alias("occurrences"),
            _count_by_origin("issue").alias("issues"),
        )
    )
    return word_counts.groupBy("stem").agg(
        F.count("word").alias("word_count"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("issues").alias("issue_count"),
        most_frequent("word", "occurrences").alias("display_word"),
    )


def ngram_counts(spark: SparkSession, data_dir: str, longest: int = 3) -> DataFrame:
    """Count occurrences of each n-gram of up to ``longest`` words, and the issues containing it.

    Words are not stemmed. N-grams overlap and span line breaks, but never cross from the summary
    into the description. No minimum frequency is applied.
    """
    ngram_cols = [
        F.concat(ngrams(F.col("summary"), n), ngrams(F.col("description"), n))
        for n in range(1, longest + 1)
    ]
    ngram_lists = F.posexplode(F.array(*ngram_cols)).alias("index", "tokens")
    counts = build_vocabulary(
        _read_word_lists(spark, data_dir).select(ngram_lists), "index"
    )
    return counts.selectExpr(
        "index + 1 AS n", "term AS ngram", "ctf AS occurrences", "issue_count"
    )


def stack_frame_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first five product-code stack frames from each summary and description.

    Returns one row per frame, in order of appearance. Tokens match those used in the token bags.
    """
    texts = read_issues(spark, data_dir).unpivot(
        "record_id", ["summary", "description"], "source_field", "text"
    )
    frames = texts.select(
        "*", F.posexplode(stack_frames(F.col("text"))).alias("index", "token")
    )
    return frames.selectExpr(
        "record_id", "source_field", "index + 1 AS frame_position", "token"
    )


def custom_token_bags(
    spark: SparkSession, data_dir: str, fields: Sequence[TextField] = TITLE_FIRST_FIELDS
) -> DataFrame:
    """List each ticket's terms using configurable text fields, weights, stemming and n-gram lengths.

    Returns one row per record and distinct term, with its ``occurrences`` across all fields and the
    bag length. Empty bags produce no rows.
    """
    bags = build_token_bags(read_issues(spark, data_dir), "record_id", fields=fields)
    return explode_bags(bags).select("record_id", "term", "occurrences", "bag_length")


def issue_token_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticket's classifier features: stems, bigrams, stack frames and reporter.

    Words are repeated by their weight before bigrams are generated, so the summary ``a b`` yields
    each word twice, plus the bigrams ``a a``, ``a b`` and ``b b``.
    """
    return custom_token_bags(spark, data_dir, ISSUE_FIELDS)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new terms per month to measure how quickly a model's vocabulary becomes stale.

    Returns one row per UTC month in which tickets were created. A term is new in the month it first
    appears, and ``new_share`` is the fraction of that month's occurrences that come from new terms.
    """
    dated_issues = read_issues(spark, data_dir).filter(has_creation_date())
    month = F.trunc(utc_date(F.col("created")), "month").alias("month")
    # Both windows run on aggregated data, with one row per month in each window partition.
    terms = (
        explode_tokens(build_token_lists(dated_issues, month))
        .groupBy("term", "month")
        .agg(F.count("*").alias("occurrences"))
        .withColumn(
            "is_new", F.col("month") == F.min("month").over(Window.partitionBy("term"))
        )
    )
    new_occurrences = fill_null(F.sum(F.when(F.col("is_new"), F.col("occurrences"))), 0)
    monthly_stats = (
        terms.unionByName(dated_issues.select(month), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.count_if(F.isnull("term")).alias("issue_count"),
            F.count("term").alias("distinct_terms"),
            F.count_if("is_new").alias("new_terms"),
            F.try_divide(new_occurrences, F.sum("occurrences")).alias("new_share"),
        )
    )
    return monthly_stats.select(
        F.substring(F.col("month").cast("string"), 1, 7).alias("created_month"),
        "issue_count",
        "distinct_terms",
        "new_terms",
        F.sum("new_terms").over(Window.orderBy("month")).alias("vocabulary_size"),
        "new_share",
    )
