"""Jobs that train, refresh and inspect the subsystem classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.records import is_labelled, label
from pigeonhole.operators.bags import (
    build_token_bags,
    build_token_lists,
    build_vocabulary,
)
from pigeonhole.operators.blocks import assign_blocks
from pigeonhole.operators.explanations import top_distinctive_terms, compute_likelihoods
from pigeonhole.operators.features import (
    bag_vocabulary,
    label_id,
    sparse_vectors,
    term_ids,
    term_weights,
)
from pigeonhole.operators.naive_bayes import Model
from pigeonhole.operators.staging import materialize
from pigeonhole.operators.tickets import build_ticket_history
from pigeonhole.sources.model_store import (
    FROM_ISSUES_TAG,
    FROM_STORED_TABLE_TAG,
    load_model,
    refresh_model,
    train_model,
)
from pigeonhole.sources.tables import (
    read_issue_table,
    read_labelled_issues,
    read_issues,
    read_table,
)
from pigeonhole.sources.workspace import Version, get_dataset, resolve_workspace_folder

MODEL_DATASET = "subsystem_model"
# Stores the baseline model when saving it to MODEL_DATASET would replace the active model.
BASELINE_DATASET = "baseline_model"


def train_on_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    project: str | None = None,
    stored: str | None = None,
) -> Model:
    """Train a model on the labelled records from :func:`read_issue_table` and activate it."""
    issues = read_issue_table(spark, data_dir, workspace, project, stored)
    return train_model(
        get_dataset(spark, workspace, MODEL_DATASET, project),
        issues.filter(is_labelled()).select("*", label()),
        # Without a workspace, later jobs cannot locate the model to refresh it.
        refreshable=bool(workspace),
        origin=FROM_STORED_TABLE_TAG if stored else FROM_ISSUES_TAG,
    )


def get_or_train_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    project: str | None = None,
    stored: str | None = None,
) -> Model:
    """Return the workspace's active model, training and saving one if none exists."""
    model_dataset = get_dataset(spark, workspace, MODEL_DATASET, project)
    if model_dataset.exists():
        return load_model(model_dataset)
    return train_on_issues(spark, data_dir, workspace, project, stored)


def get_or_train_baseline_version(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> Version:
    """Return the latest model version trained only on the issues table, without the update feed.

    Trains and saves one if none exists.
    """
    model_dataset = get_dataset(spark, workspace, MODEL_DATASET)
    for version in reversed(model_dataset.versions()):
        if version.has_tag(FROM_ISSUES_TAG):
            return version
    if model_dataset.exists():
        model_dataset = get_dataset(spark, workspace, BASELINE_DATASET)
    if not model_dataset.exists():
        train_model(
            model_dataset,
            read_labelled_issues(spark, data_dir),
            refreshable=bool(workspace),
        )
    return model_dataset.latest()


def model_size_columns(model: Model) -> dict[str, Column]:
    """Return a single model's ``train_issues`` and ``vocabulary_size`` as literals (0 if empty)."""
    names = ("train_issues", "vocabulary_size")
    sizes = model.labels.select(*names).first() or (0, 0)
    return {name: F.lit(size).cast("bigint") for name, size in zip(names, sizes)}


def train_subsystem_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    project: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Train the classifier on all labelled issues, save it, and return its weights.

    Returns one row per observed (label, term) pair. The new model replaces the workspace's previous
    model only after it is fully written.

    Args:
        project: Train only on this project and save the model under that project.
        stored: Workspace dataset to train on, such as ``crawled_issues``.
    """
    model = train_on_issues(spark, data_dir, workspace, project, stored)
    return compute_likelihoods(model).select(
        "label", "term", "weight_sum", "log_likelihood", "log_prior"
    )


def refresh_subsystem_model(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally refresh the saved model with the current version of every ticket.

    Only tickets that were added, edited, relabelled or superseded are tokenized. The old model
    stays active until the new one is complete. Returns per-label statistics for the new model.
    """
    workspace = resolve_workspace_folder(spark, workspace)
    get_or_train_model(spark, data_dir, workspace)
    updates = read_table(spark, data_dir, "issue_updates")
    ticket_versions = build_ticket_history(read_issues(spark, data_dir), updates)
    history = ticket_versions.filter(is_labelled()).select("*", label())
    model_dataset = get_dataset(spark, workspace, MODEL_DATASET)
    labels = refresh_model(model_dataset, history.filter("is_current"), history).labels
    return labels.select(
        "label",
        "issue_count",
        "term_count",
        "total_weight",
        "log_prior",
        "vocabulary_size",
    )


def label_priors(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List the model's labels with their ids, sizes, priors and unseen-term likelihoods.

    Returns one row per label. Ids start at 0 and are ordered by label name.
    """
    return get_or_train_model(spark, data_dir, workspace).labels.select(
        "label",
        label_id(),
        "issue_count",
        "log_prior",
        "total_weight",
        "unseen_log_likelihood",
    )


def top_terms_per_subsystem(
    spark: SparkSession, data_dir: str, workspace: str | None = None, count: int = 20
) -> DataFrame:
    """List the model's most distinctive terms for each subsystem.

    A term's ``margin`` is its log likelihood under the label minus the mean under all other labels.
    A single-label model has no distinctive terms.
    """
    terms = top_distinctive_terms(get_or_train_model(spark, data_dir, workspace), count)
    return terms.select("label", "term_rank", "term", "margin", "ctf")


def term_dictionary(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build and publish the training vocabulary, with a dense id and counts for each term.

    ``ctf`` is a term's weighted occurrence count in the labelled issues, and ``issue_count`` is its
    document frequency. Ids are contiguous but can differ between runs.
    """
    terms = term_ids(
        build_vocabulary(build_token_lists(read_labelled_issues(spark, data_dir)))
    )
    return get_dataset(spark, workspace, "term_dictionary").publish(terms)


def _build_training_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_blocks(
        build_token_bags(read_labelled_issues(spark, data_dir), "record_id", "label")
    )


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training issue's terms by term frequency and rarity across the corpus.

    Returns one row per labelled record and distinct term. The classifier sums these weights by label.
    """
    bags = _build_training_bags(spark, data_dir)
    weights = term_weights(bags, materialize(bag_vocabulary(bags)))
    return weights.select("record_id", "term", "label", "occurrences", "ctf", "weight")


def training_vectors(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the training set as labelled sparse vectors, along with its term and label dictionaries.

    Returns one row per labelled record, with its ``term_ids`` in ascending order and their training
    ``weights``. Both arrays are empty for an empty bag.
    """
    bags = _build_training_bags(spark, data_dir)
    with get_dataset(spark, workspace, "training_vectors").new_version() as version:
        terms = version.write(term_ids(bag_vocabulary(bags)), "terms")
        labels = version.write(
            bags.select("label").distinct().select("*", label_id()), "labels"
        )
        return version.write(sparse_vectors(bags, terms, labels))
