"""Data quality checks for the classifier's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.records import (
    filled,
    has_subsystem_id,
    has_subsystem_name,
    is_labelled,
    fill_null,
)
from pigeonhole.functions.text import words
from pigeonhole.functions.tokens import REPORTER
from pigeonhole.operators.bags import (
    explode_bags,
    build_token_bags,
    build_token_lists,
    explode_tokens,
)
from pigeonhole.operators.groups import most_frequent
from pigeonhole.operators.joins import lookup_join, skew_join
from pigeonhole.operators.staging import materialize
from pigeonhole.sources.tables import (
    read_labelled_issues,
    read_issues,
    read_untriaged_issues,
)

_MODEL_INPUTS = {
    "summary": "summary",
    "description": "description",
    "reporter": "reporter.short_name",
    "subsystem_name": "subsystem.name",
    "subsystem_id": "subsystem.id",
}


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and populated values of each classifier input field by project.

    Returns one row per project and field. Defaults apply only to nulls; empty strings are left
    unchanged.
    """
    field_lengths = read_issues(spark, data_dir).select(
        filled("project").alias("project"),
        *[F.octet_length(path).alias(name) for name, path in _MODEL_INPUTS.items()],
    )
    size = F.col("size")
    return (
        field_lengths.unpivot("project", list(_MODEL_INPUTS), "field_name", "size")
        .groupBy("project", "field_name")
        .agg(
            F.count_if(size.isNull()).alias("absent_count"),
            F.count_if(size == 0).alias("empty_count"),
            F.count_if(size > 0).alias("filled_count"),
            (F.count_if(size.isNull()) / F.count("*")).alias("absent_share"),
        )
    )


def label_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which subsystem values qualify as labels and which can never be scored as correct.

    Validation compares the predicted name with the actual id, so an id that matches no label name
    is always scored as incorrect. Returns one row per distinct (name, id) pair.
    """
    by_subsystem = read_issues(spark, data_dir).groupBy(
        filled("subsystem.name").alias("subsystem_name"),
        filled("subsystem.id").alias("subsystem_id"),
        has_subsystem_name().alias("enters_folds"),
        has_subsystem_id().alias("passes_id_filter"),
        is_labelled().alias("is_labelled"),
    )
    label_names = read_labelled_issues(spark, data_dir).selectExpr(
        "label AS subsystem_id", "true AS is_name"
    )
    return lookup_join(
        by_subsystem.count(), label_names.distinct(), ["subsystem_id"], "left"
    ).selectExpr(
        "subsystem_name",
        "subsystem_id",
        "count AS issue_count",
        "enters_folds",
        "passes_id_filter",
        "is_labelled",
        "is_labelled AND is_name IS NOT NULL AS can_be_correct",
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from a more frequent label only by case or surrounding spaces.

    The classifier treats each spelling as a separate class, so they should be fixed in the tracker.
    """
    label_counts = (
        read_labelled_issues(spark, data_dir)
        .groupBy("label")
        .agg(F.count("*").alias("issue_count"))
    )
    normalized_label_window = Window.partitionBy(F.lower(F.trim("label")))
    canonical_cols = {
        "usual_label": most_frequent(
            "label", "issue_count", over=normalized_label_window
        ),
        "usual_count": F.max("issue_count").over(normalized_label_window),
    }
    return label_counts.withColumns(canonical_cols).filter("label != usual_label")


def reporter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reporter tokens and the number of distinct logins that map to each.

    Tokenization normalizes case, whitespace and punctuation, so the model treats ``Ab Cd`` and
    ``ab.cd`` as the same reporter. A login with no letters or digits produces no token.
    """
    by_login = read_issues(spark, data_dir).groupBy(
        filled("reporter.short_name").alias("login"),
        F.expr(REPORTER.source).alias("text"),
    )
    token = F.explode(F.array_distinct(words("text"))).alias("token")
    return (
        by_login.count()
        .select("login", "count", token)
        .groupBy("token")
        .agg(
            F.sum("count").alias("issue_count"),
            F.count("*").alias("login_count"),
            F.min("login").alias("first_login"),
        )
    )


def flag_known_terms(bags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode bags into terms and add an ``is_known`` flag for vocabulary membership.

    Hot keys are detected from the bags, so frequent out-of-vocabulary terms also avoid the shuffle.
    """
    term_counts = explode_bags(bags).groupBy("term").agg(F.count("*").alias("demand"))
    joined = term_counts.join(
        vocabulary.selectExpr("term", "true AS is_known").hint("merge"), "term", "left"
    )
    term_flags = materialize(joined.fillna({"is_known": False}))
    return skew_join(explode_bags(bags), term_flags, ["term"], "demand", "left")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's vocabulary coverage for each untriaged ticket.

    Prediction ignores out-of-vocabulary terms, so low ``coverage`` means little supporting evidence.
    Coverage is the fraction of a bag's occurrences that are in the vocabulary, or null if it is empty.
    """
    vocabulary = explode_tokens(
        build_token_lists(read_labelled_issues(spark, data_dir))
    ).distinct()
    bags = materialize(
        build_token_bags(read_untriaged_issues(spark, data_dir), "record_id")
    )
    known_terms = flag_known_terms(bags, vocabulary).filter("is_known")
    bag_sizes = bags.select(
        "record_id", "bag_length", F.size("bag").alias("term_count")
    )
    known_occurrences = fill_null(F.sum("occurrences"), 0)
    return (
        bag_sizes.unionByName(known_terms, allowMissingColumns=True)
        .groupBy("record_id", "bag_length")
        .agg(
            known_occurrences.alias("known_occurrences"),
            F.count("term").alias("known_terms"),
            (F.max("term_count") - F.count("term")).alias("unknown_terms"),
            F.try_divide(known_occurrences, "bag_length").alias("coverage"),
        )
    )
